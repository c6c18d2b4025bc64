"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    spread_by: Column | None = None,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    A large group is first cut into ``spread`` sub-groups by a hash of ``spread_by``;
    each keeps its own first ``k`` rows, and only those candidates meet in the final
    ranking.  The global first ``k`` of a group are always among its sub-groups' first
    ``k``, so the result is exact while no task sorts more than one sub-group.
    """
    keys = list(group)
    if spread_by is not None and spread > 1:
        sub = F.pmod(F.hash(spread_by), F.lit(spread))
        first = Window.partitionBy(*keys, sub.alias("_sub")).orderBy(*order)
        df = df.withColumn("_sub", sub).withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k)
        df = df.drop("_sub", "_rn")
    final = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(final).cast("long")).where(F.col(rank_name) <= k)
