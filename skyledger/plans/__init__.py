"""End-to-end batch jobs that read an input and persist an output. Each job is safe to rerun."""
