"""Incremental ingestion and merges with Structured Streaming."""
