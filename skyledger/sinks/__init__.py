"""Output sinks: dated snapshots, per-city CSV exports and tables that support upserts."""
