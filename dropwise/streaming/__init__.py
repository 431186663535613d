"""Structured Streaming jobs: the continuous ingest, de-duplication and rolling reports."""
