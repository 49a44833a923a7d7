"""Structured Streaming versions of the ingest, refresh and scoring jobs."""
