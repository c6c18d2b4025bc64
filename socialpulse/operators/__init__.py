"""Reusable building blocks: per-user and per-photo profiles, distributed ranking,
audits, graph algorithms."""
