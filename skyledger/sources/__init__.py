"""Readers for the archive's Parquet tables and for directories of incoming CSV files."""
