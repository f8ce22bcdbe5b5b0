"""Incremental ingest of arriving feed files with Structured Streaming."""
