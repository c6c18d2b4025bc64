"""One row per key, chosen without sorting a key's rows in one task.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` puts every row of a key into one
task; a key holding a large share of a table would then be sorted by a single executor.
Here each row gets a row id at the scan, the winner of each key is the minimum of
``(order columns, all columns, row id)`` (a partial aggregate, combined map-side), and
the winners are found again by joining on the row id, a key that never repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each row with an id; call it on a scan so that the id is the same on a retry."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def winning_row_ids(df: DataFrame, keys: Sequence[Column], order_by: Sequence[str]) -> DataFrame:
    """``ROW_ID`` of the first row of each key: earliest ``order_by`` (nulls last), then by
    every column, then by row id.  ``df`` must carry :data:`ROW_ID`."""
    parts = []
    for i, name in enumerate(order_by):
        parts += [F.col(name).isNull().alias(f"_n{i}"), F.col(name).alias(f"_o{i}")]
    parts += [F.col(c).alias(f"_c{i}") for i, c in enumerate(df.columns) if c != ROW_ID]
    parts.append(F.col(ROW_ID))
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(F.col(f"_best.{ROW_ID}").alias(ROW_ID))


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str] = ()) -> DataFrame:
    """The first row of each key by ``order_by`` ascending with nulls last (ties by every column).

    The whole row is the aggregate's value, so the result does not depend on the order in
    which ``df`` delivers its rows.
    """
    ranks = [part for i, c in enumerate(order_by) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"o{i}"))]
    row = F.struct(*(F.col(c) for c in df.columns))
    named = [F.col(k).alias(f"k{i}") if isinstance(k, str) else k.alias(f"k{i}") for i, k in enumerate(keys)]
    return df.groupBy(*named).agg(F.min(F.struct(*ranks, row.alias("row"))).alias("first")).select("first.row.*")
