"""Interaction records: label counts, accent-insensitive relabelling, and links to users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.text import fold_label
from socialpulse.sources.tables import SocialTables

HEART = "❤️"


def _label_folds(records: DataFrame, column: str) -> DataFrame:
    """``(column, folded)`` for each distinct non-null label: the Python fold runs per label, not per row."""
    labels = records.where(F.col(column).isNotNull()).select(column).distinct()
    return labels.select(column, fold_label(F.col(column)).alias("folded"))


def interaction_label_counts(t: SocialTables) -> DataFrame:
    """Records per label as typed, beside the label case-folded with accents removed."""
    counts = t.user_interactions.groupBy("engagement_type").agg(F.count(F.lit(1)).alias("n"))
    folds = _label_folds(counts, "engagement_type")
    return counts.join(folds, "engagement_type", "left").select("engagement_type", "folded", "n")


def relabel(records: DataFrame, column: str = "engagement_type", old: str = "like", new: str = HEART) -> DataFrame:
    """Replace every label equal to ``old`` after case folding and accent removal by ``new``.

    White space and other word forms are kept ('Liked' and ' Like' stay); the row count
    and every other column are unchanged.  Labels are folded where they are read, each distinct
    one once per batch, so no row is shuffled.
    """
    return records.withColumn(column, F.when(fold_label(F.col(column)) == old, F.lit(new)).otherwise(F.col(column)))


def relabel_interactions(t: SocialTables, output: str | None = None) -> DataFrame:
    """Interaction records with the label Like replaced by a heart, written to ``output`` if given.

    The source table is only read; the result goes to a new location.
    """
    result = relabel(t.user_interactions.select("id", "username", "engagement_type"))
    if output is None:
        return result
    result.write.mode("errorifexists").parquet(output)
    return result.sparkSession.read.parquet(output)


INTERACTION_LABEL_COUNTS_SQL = """
SELECT engagement_type, strip_accents(lower(engagement_type)) AS folded, CAST(count(*) AS BIGINT) AS n
FROM user_interactions GROUP BY engagement_type
"""

RELABEL_INTERACTIONS_SQL = """
SELECT id, username,
  CASE WHEN strip_accents(lower(engagement_type)) = 'like' THEN '❤️' ELSE engagement_type END AS engagement_type
FROM user_interactions
"""


def _folded_handle(username: Column) -> Column:
    """A handle in lower case without surrounding white space; accents stay."""
    return F.lower(F.btrim(username, F.lit(" \t\n\r\x0B\f")))


def link_interactions(t: SocialTables, output: str) -> DataFrame:
    """Interaction records with the one user whose handle they hold, written to ``output`` and read back.

    A handle is compared exactly; only if no user has it, without regard to case and surrounding white
    space.  ``candidates`` counts the users found and ``match`` names the comparison; records that fit several users
    (``ambiguous``) or none (``unknown``) have no ``user_id``.  Linked records go to ``output/linked=yes``, the
    others to ``output/linked=no``.
    """
    known = t.users.where(F.col("username").isNotNull()).select("id", "username").distinct()

    def owners(name: Column, prefix: str) -> DataFrame:
        found = known.select(name.alias(f"{prefix}_handle"), "id").distinct().groupBy(f"{prefix}_handle")
        return found.agg(F.count(F.lit(1)).alias(f"{prefix}_n"), F.min("id").alias(f"{prefix}_id"))

    exact, folded = owners(F.col("username"), "exact"), owners(_folded_handle(F.col("username")), "folded")
    records = t.user_interactions.select("id", "username", "engagement_type")
    joined = records.join(exact, F.col("username") == F.col("exact_handle"), "left").join(
        folded, F.col("exact_n").isNull() & (_folded_handle(F.col("username")) == F.col("folded_handle")), "left"
    )
    candidates = F.coalesce("exact_n", "folded_n", F.lit(0)).cast("long")
    kind = F.when(F.col("exact_n") == 1, "exact").when(F.col("exact_n") > 1, "ambiguous")
    kind = kind.when(F.col("folded_n") == 1, "folded").when(F.col("folded_n") > 1, "ambiguous").otherwise("unknown")
    linked = joined.select(
        "id",
        "username",
        "engagement_type",
        F.when(candidates == 1, F.coalesce("exact_id", "folded_id")).alias("user_id"),
        candidates.alias("candidates"),
        kind.alias("match"),
    )
    part = F.when(F.col("user_id").isNotNull(), "yes").otherwise("no")
    linked.withColumn("linked", part).write.partitionBy("linked").parquet(output)
    return linked.sparkSession.read.parquet(output).select(linked.columns)


LINK_INTERACTIONS_SQL = """
WITH u AS (SELECT DISTINCT id, username FROM users WHERE username IS NOT NULL),
exact AS (SELECT username AS handle, count(DISTINCT id) AS n, min(id) AS user_id FROM u GROUP BY 1),
folded AS (
  SELECT lower(trim(username, E' \\t\\n\\r\\x0B\\f')) AS handle, count(DISTINCT id) AS n, min(id) AS user_id
  FROM u GROUP BY 1
)
SELECT i.id, i.username, i.engagement_type,
  CASE WHEN coalesce(e.n, f.n) = 1 THEN coalesce(e.user_id, f.user_id) END AS user_id,
  coalesce(e.n, f.n, 0) AS candidates,
  CASE WHEN coalesce(e.n, f.n) > 1 THEN 'ambiguous' WHEN e.n = 1 THEN 'exact' WHEN f.n = 1 THEN 'folded'
    ELSE 'unknown' END AS match
FROM user_interactions i LEFT JOIN exact e ON e.handle = i.username
LEFT JOIN folded f ON f.handle = lower(trim(i.username, E' \\t\\n\\r\\x0B\\f'))
"""
