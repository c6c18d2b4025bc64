"""Appends, upserts, new-user registration, report export and relabelling outputs."""

from __future__ import annotations

from socialpulse.plans import interactions
from socialpulse.sources.schemas import SCHEMAS
from socialpulse.sources.tables import SocialTables

LOAD = "2025-02-01 00:00:00"


def _likes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["likes"])


def test_relabel_writes_a_new_location_and_leaves_source(spark, tmp_path):
    source = str(tmp_path / "ui")
    spark.createDataFrame([(1, "a", "Like"), (2, "b", "Comments")], SCHEMAS["user_interactions"]).write.parquet(source)
    t = SocialTables.from_frames(user_interactions=spark.read.parquet(source))
    out = str(tmp_path / "relabelled")
    result = interactions.relabel_interactions(t, out)
    assert sorted(tuple(r) for r in result.collect()) == [(1, "a", "❤️"), (2, "b", "Comments")]
    assert sorted(tuple(r) for r in spark.read.parquet(source).collect()) == [(1, "a", "Like"), (2, "b", "Comments")]
