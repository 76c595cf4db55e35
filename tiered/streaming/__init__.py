"""Structured Streaming jobs: checkpointed ingest, deduplication and running reports."""
