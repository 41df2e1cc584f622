"""Structured Streaming jobs: continuous feed ingest and incrementally maintained reports."""
