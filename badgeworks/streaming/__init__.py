"""Structured Streaming jobs: continuous ingest, live window summaries,
live gap alerts and rate limiting."""
