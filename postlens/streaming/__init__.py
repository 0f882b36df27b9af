"""Structured Streaming jobs that update output store tables with exactly-once semantics."""
