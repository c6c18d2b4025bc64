"""Structured Streaming jobs: running counters, hourly windows and deduplication."""
