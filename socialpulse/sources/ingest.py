"""Validated loading: typed clean tables, a quarantine of rejected rows, and counts.

A row is rejected by the first rule it fails, checked in this order:

1. ``null``: a required (non-timestamp) column is null;
2. ``length``: a bounded string is longer than its declared bound;
3. ``orphan``: a reference names no accepted row of its parent table, parents being
   validated first (users, tags, photos, then the rest);
4. ``duplicate``: another remaining row holds the same key (the id; the likes, follows
   and photo_tags pairs; the lower-cased tag name) and comes first, by earliest time
   (nulls last), then smallest id.  The first row of a key is found by a partial
   aggregate and a join on row ids, so a key with very many rows is never sorted in one
   task (:mod:`socialpulse.operators.dedup`).

Every output is written with ``overwrite``, so a rerun after a stop rewrites the same
tables and never appends a second copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.operators.dedup import ROW_ID, winning_row_ids, with_row_id
from socialpulse.sources.schemas import FOREIGN_KEYS, LENGTH_BOUNDS, SCHEMAS, TIME_COLUMN, required_columns
from socialpulse.session import checkpoint_dir
from socialpulse.sources.tables import SocialTables

LOAD_ORDER = ("users", "tags", "photos", "comments", "likes", "follows", "photo_tags", "user_interactions")
# Tables that other tables reference; their accepted ids decide the orphan rule.
PARENT_TABLES = ("users", "tags", "photos")

# Keys whose repeats are rejected as duplicates, per table; string keys compare lower-cased.
DEDUP_KEYS: dict[str, list[tuple[str, ...]]] = {
    "users": [("id",)],
    "photos": [("id",)],
    "comments": [("id",)],
    "likes": [("user_id", "photo_id")],
    "follows": [("follower_id", "followee_id")],
    "tags": [("id",), ("tag_name",)],
    "photo_tags": [("photo_id", "tag_id")],
    "user_interactions": [("id",)],
}


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def validate_table(name: str, df: DataFrame, accepted_ids: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a column ``reason``: null for an accepted row, else the first rule it fails.

    ``accepted_ids`` maps each parent table to a one-column (``id``) frame of its accepted keys.
    """
    df = with_row_id(df)
    null_failed = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(name)])
    bounds = [(c, n) for table, c, n in LENGTH_BOUNDS if table == name]
    length_failed = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in bounds], F.lit(False))
    marked = df
    orphan_flags = []
    for child, column, parent in FOREIGN_KEYS:
        if child != name:
            continue
        flag = f"_has_{column}"
        parents = accepted_ids[parent].select(F.col("id").alias(column), F.lit(True).alias(flag))
        marked = marked.join(parents, column, "left")
        orphan_flags.append(F.col(flag).isNull())
    orphan_failed = reduce(lambda a, b: a | b, orphan_flags, F.lit(False))
    marked = marked.withColumn(
        "reason", _first_failure([("null", null_failed), ("length", length_failed), ("orphan", orphan_failed)])
    )
    ts = TIME_COLUMN[name]
    candidates = marked.where(F.col("reason").isNull()).select(*df.columns)
    duplicate_flags = []
    for i, key in enumerate(DEDUP_KEYS[name]):
        parts = [F.lower(F.col(c)) if c == "tag_name" else F.col(c) for c in key]
        winners = winning_row_ids(candidates, parts, [ts] if ts else []).withColumn(f"_won{i}", F.lit(True))
        marked = marked.join(winners, ROW_ID, "left")
        duplicate_flags.append(F.col(f"_won{i}").isNull())
    duplicate = reduce(lambda a, b: a | b, duplicate_flags)
    marked = marked.withColumn("reason", F.when(F.col("reason").isNull() & duplicate, "duplicate").otherwise(F.col("reason")))
    return marked.select(*[c for c in df.columns if c != ROW_ID], "reason")


def validate_tables(t: SocialTables) -> dict[str, DataFrame]:
    """Every table with its ``reason`` column, children checked against accepted parents.

    The parents (users, tags, photos) are validated once and checkpointed to the shared
    checkpoint folder; their children, and their own counts, read them back instead of
    validating them again inside every child's plan.  The children stay lazy.
    """
    validated: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        checked = validate_table(name, t.table(name), accepted)
        if name in PARENT_TABLES:
            checkpoint_dir(checked.sparkSession)
            checked = checked.checkpoint()
            accepted[name] = checked.where(F.col("reason").isNull()).select("id")
        validated[name] = checked
    return validated


def ingest_rejection_reasons(t: SocialTables) -> DataFrame:
    """Rejected rows per table and first failed rule."""
    frames = [
        df.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "reason", "rows"
        )
        for name, df in validate_tables(t).items()
    ]
    return reduce(DataFrame.unionByName, frames)


def ingest_social_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the raw tables under ``source`` into ``target``/clean and ``target``/quarantine.

    Parents are written before their children, and children are checked against the
    written parents, so each validation runs once.  Returns one row per table:
    ``table_name, rows_read, rows_written, rows_quarantined``.
    """
    raw = SocialTables(spark=spark, location=source)
    accepted: dict[str, DataFrame] = {}
    report = []
    for name in LOAD_ORDER:
        validated = validate_table(name, raw.table(name), accepted).persist(StorageLevel.MEMORY_AND_DISK)
        clean_path, quarantine_path = f"{target}/clean/{name}", f"{target}/quarantine/{name}"
        validated.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        validated.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), *raw.table(name).columns, "reason"
        ).write.mode("overwrite").parquet(quarantine_path)
        validated.unpersist()
        clean = spark.read.schema(SCHEMAS[name]).parquet(clean_path)
        if name in PARENT_TABLES:
            accepted[name] = clean.select("id")
        quarantine = spark.read.parquet(quarantine_path)
        report.append(
            raw.table(name)
            .agg(F.count(F.lit(1)).alias("rows_read"))
            .withColumn("table_name", F.lit(name))
            .join(clean.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name)), "table_name")
            .join(
                quarantine.agg(F.count(F.lit(1)).alias("rows_quarantined")).withColumn("table_name", F.lit(name)),
                "table_name",
            )
        )
    return reduce(DataFrame.unionByName, report).select("table_name", "rows_read", "rows_written", "rows_quarantined")


def _validation_ctes_sql() -> str:
    """DuckDB CTEs ``<table>_v`` holding each table's rows with their rejection reason."""
    ctes = []
    for name in LOAD_ORDER:
        columns = [f.name for f in SCHEMAS[name].fields]
        checks = [("null", " OR ".join(f"{c} IS NULL" for c in required_columns(name)))]
        bounds = [f"length({c}) > {n}" for table, c, n in LENGTH_BOUNDS if table == name]
        if bounds:
            checks.append(("length", " OR ".join(bounds)))
        refs = [
            f"{column} NOT IN (SELECT id FROM {parent}_ok)" for child, column, parent in FOREIGN_KEYS if child == name
        ]
        if refs:
            checks.append(("orphan", " OR ".join(refs)))
        first = "CASE " + " ".join(f"WHEN {cond} THEN '{reason}'" for reason, cond in checks) + " END"
        ts = TIME_COLUMN[name]
        order = ", ".join(([f"{ts} ASC NULLS LAST"] if ts else []) + [f"{c} ASC NULLS LAST" for c in columns])
        dups = " OR ".join(
            "row_number() OVER (PARTITION BY r IS NULL, "
            + ", ".join(f"lower({c})" if c == "tag_name" else c for c in key)
            + f" ORDER BY {order}) > 1"
            for key in DEDUP_KEYS[name]
        )
        ctes.append(f"{name}_0 AS (SELECT *, {first} AS r FROM {name})")
        ctes.append(
            f"{name}_v AS (SELECT *, CASE WHEN r IS NULL AND ({dups}) THEN 'duplicate' ELSE r END AS reason FROM {name}_0)"
        )
        if name in PARENT_TABLES:
            ctes.append(f"{name}_ok AS (SELECT id FROM {name}_v WHERE reason IS NULL)")
    return "WITH " + ",\n".join(ctes)


INGEST_REJECTION_REASONS_SQL = (
    _validation_ctes_sql()
    + "\n"
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, reason, CAST(count(*) AS BIGINT) AS rows FROM {name}_v "
        "WHERE reason IS NOT NULL GROUP BY reason"
        for name in LOAD_ORDER
    )
)

INGEST_SOCIAL_TABLES_SQL = (
    _validation_ctes_sql()
    + "\n"
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
        "CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_written, "
        f"CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_quarantined FROM {name}_v"
        for name in LOAD_ORDER
    )
)
