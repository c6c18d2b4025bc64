"""Scanning the social tables under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from socialpulse.sources.schemas import ATTRIBUTE_SCHEMAS, SCHEMAS

READABLE = {**SCHEMAS, **ATTRIBUTE_SCHEMAS}


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``location/name.parquet`` under its declared schema.

    The schema is given, never inferred, so a scan touches no data until an action runs
    and Catalyst can prune columns and push filters into the Parquet reader.
    """
    return spark.read.schema(READABLE[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


@dataclass
class SocialTables:
    """The bundle of social tables that the analyses read, each loaded on first use."""

    spark: SparkSession | None = None
    location: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "SocialTables":
        """A bundle of given DataFrames, for in-memory or already loaded tables."""
        return cls(frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.spark is None or self.location is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.frames[name] = scan_table(self.spark, self.location, name)
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in READABLE:
            return self.table(name)
        raise AttributeError(name)

    @property
    def distinct_users(self) -> DataFrame:
        """One row per user id: rows repeated with the same id are copies and count once.

        Repeats are whole-row copies, so a plain ``distinct`` (a hash aggregate with
        map-side combining) gives one row per id; ``audit_unique`` reports any id that
        still repeats.
        """
        return self.table("users").distinct()


def load_tables(spark: SparkSession, location: str) -> SocialTables:
    """The social tables stored as Parquet under ``location``."""
    return SocialTables(spark=spark, location=location)
