"""Structured Streaming jobs: continuous page ingestion and posting state."""
