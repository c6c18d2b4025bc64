"""The analyses: functions from a :class:`SocialTables` bundle to a result DataFrame.

Each module keeps, beside an analysis, a DuckDB query stating the same result in the
plain join-then-count form (constants ending in ``_SQL``), used by the tests as an
independent check.
"""
