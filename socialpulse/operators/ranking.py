"""Ranks with gaps after ties, computed without gathering all rows into one task.

``RANK() OVER (ORDER BY score DESC)`` over a whole table runs in a single partition in
Spark.  Instead, the rank of a row is 1 plus the number of rows with a strictly higher
score, derived from a histogram of scores: one row per distinct score (with its
frequency) is far smaller than the table, and the histogram is cut into contiguous
score buckets so that running sums are themselves partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the score; a bucket spans about 2 % of the score range.
_BUCKETS_PER_OCTAVE = 32


def _score_bucket(score: Column) -> Column:
    """A bucket number that never decreases as the score grows (log-spaced)."""
    magnitude = F.floor(F.log2(F.abs(score) + F.lit(1.0)) * F.lit(_BUCKETS_PER_OCTAVE)).cast("long")
    return F.when(score >= 0, magnitude).otherwise(-magnitude - F.lit(1))


def rank_descending(
    df: DataFrame, score: str, name: str = "rank", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name``: 1 + rows of the same partition with a higher ``score`` (non-null)."""
    keys = list(partition_by)
    hist = (
        df.groupBy(*keys, score)
        .agg(F.count(F.lit(1)).alias("_freq"))
        .withColumn("_bucket", _score_bucket(F.col(score)))
    )
    per_bucket = hist.groupBy(*keys, "_bucket").agg(F.sum("_freq").alias("_bucket_freq"))
    higher_buckets = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bucket = per_bucket.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_freq").over(higher_buckets), F.lit(0)).alias("_above")
    )
    higher_in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *keys,
        score,
        "_bucket",
        F.coalesce(F.sum("_freq").over(higher_in_bucket), F.lit(0)).alias("_within"),
    ).join(per_bucket, [*keys, "_bucket"])
    ranks = ranks.select(*keys, score, (F.lit(1) + F.col("_above") + F.col("_within")).cast("long").alias(name))
    return df.join(ranks, [*keys, score], "inner")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``: each partition keeps its own top ``k`` before one merge."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, score: str, name: str) -> DataFrame:
    """Rank rows of an already small frame (such as a top-k) by ``score`` descending."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(score).desc())).cast("long"))
