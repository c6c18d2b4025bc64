"""Declared schemas, table scans, validated ingestion and batch loading."""
