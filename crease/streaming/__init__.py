"""Continuous ingest of landing match files with Structured Streaming."""
