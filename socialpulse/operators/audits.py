"""Constraint audits: the declared keys, required columns, bounds and references,
checked as Spark jobs that count violations instead of rejecting writes.

Each audit aggregates first and compares aggregates, so even a key held by a third of a
table costs one partial count per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.sources.schemas import FOREIGN_KEYS, LENGTH_BOUNDS, SCHEMAS, UNIQUE_KEYS, required_columns
from socialpulse.sources.tables import SocialTables


def _key_column(df: DataFrame, name: str):
    """String keys compare lower-cased; other keys as stored."""
    column = F.col(name)
    return F.lower(column) if isinstance(df.schema[name].dataType, T.StringType) else column


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_unique(t: SocialTables) -> DataFrame:
    """Rows beyond the first of each key value, per declared key; a null key is one value."""
    frames = []
    for table, key in UNIQUE_KEYS:
        df = t.table(table)
        groups = df.groupBy(*[_key_column(df, c).alias(c) for c in key]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("rule"), "violations"
            )
        )
    return _union(frames)


AUDIT_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{','.join(key)}' AS rule, "
    f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM "
    f"(SELECT count(*) AS n FROM {table} GROUP BY "
    + ", ".join(f"lower({c})" if c in ("tag_name", "username") else c for c in key)
    + ") g"
    for table, key in UNIQUE_KEYS
)


def audit_not_null(t: SocialTables) -> DataFrame:
    """Nulls in every required column, counted in one pass per table."""
    frames = []
    for table in SCHEMAS:
        columns = required_columns(table)
        counts = t.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(
            counts.unpivot([], columns, "column_name", "violations").select(
                F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long")
            )
        )
    return _union(frames)


AUDIT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {table}"
    for table in SCHEMAS
    for c in required_columns(table)
)


def audit_foreign_keys(t: SocialTables) -> DataFrame:
    """Child rows whose non-null reference names no parent row, per declared reference."""
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        per_value = (
            t.table(child).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("ref")).agg(
                F.count(F.lit(1)).alias("n")
            )
        )
        parents = t.table(parent).select(F.col("id").alias("ref"))
        orphans = per_value.join(parents, "ref", "left_anti")
        frames.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"),
                "violations",
            )
        )
    return _union(frames)


AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS violations FROM {child} c "
    f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})"
    for child, column, parent in FOREIGN_KEYS
)


def audit_lengths(t: SocialTables) -> DataFrame:
    """Values longer than their declared bound, in Unicode code points."""
    frames = []
    for table, column, bound in LENGTH_BOUNDS:
        frames.append(
            t.table(table)
            .agg(F.count_if(F.length(column) > bound).cast("long").alias("violations"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(bound).cast("long").alias("max_length"),
                "violations",
            )
        )
    return _union(frames)


AUDIT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({bound} AS BIGINT) AS max_length, "
    f"CAST(count(*) FILTER (WHERE length({column}) > {bound}) AS BIGINT) AS violations FROM {table}"
    for table, column, bound in LENGTH_BOUNDS
)


def duplicate_rows(t: SocialTables) -> DataFrame:
    """User rows repeated on (lower-cased username, id), as the established duplicate check groups them."""
    return (
        t.users.groupBy(F.lower("username").alias("username"), "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


DUPLICATE_ROWS_SQL = """
SELECT lower(username) AS username, id, CAST(count(*) AS BIGINT) AS n FROM users GROUP BY 1, 2 HAVING count(*) > 1
"""


def duplicate_natural_keys(t: SocialTables) -> DataFrame:
    """Usernames shared, ignoring case, by more than one user row."""
    return (
        t.users.where(F.col("username").isNotNull())
        .groupBy(F.lower("username").alias("username"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("n_ids"))
        .where(F.col("n") > 1)
    )


DUPLICATE_NATURAL_KEYS_SQL = """
SELECT lower(username) AS username, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM users WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def clean_likes(t: SocialTables) -> DataFrame:
    """One like per (user, photo) between known users and photos, with its earliest time.

    Pairs are collapsed first (partial aggregation), so the parent-key checks see each
    pair once.
    """
    pairs = (
        t.likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())
        .groupBy("user_id", "photo_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    users = t.users.select(F.col("id").alias("user_id")).distinct()
    photos = t.photos.select(F.col("id").alias("photo_id"))
    return pairs.join(users, "user_id", "left_semi").join(photos, "photo_id", "left_semi").select(
        "user_id", "photo_id", "created_at"
    )


CLEAN_LIKES_SQL = """
SELECT user_id, photo_id, min(created_at) AS created_at FROM likes
WHERE user_id IN (SELECT id FROM users) AND photo_id IN (SELECT id FROM photos) GROUP BY 1, 2
"""
