"""Structured Streaming jobs: restartable ingest of sale messages and continuously updated results."""
