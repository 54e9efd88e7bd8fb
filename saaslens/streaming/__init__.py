"""Structured Streaming jobs: ingestion with quarantine or strict stops, and windowed counts."""
