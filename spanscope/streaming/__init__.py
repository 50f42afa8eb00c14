"""Structured Streaming jobs: ingestion, live timelines and graphs, arrival monitoring."""
