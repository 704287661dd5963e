"""Structured Streaming jobs that incrementally update tables as deliveries arrive."""
