"""Structured Streaming jobs: CDC, keyword counts, event cells, sessions and ingestion."""
