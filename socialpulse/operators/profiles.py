"""Per-user and per-photo engagement counts.

Every count is aggregated on its own key first (likes per photo, likes per user, ...)
and only then joined, so joins see one row per key: the viral photo and the celebrity
accounts are combined map-side instead of fanning out a join.  The shared frames
``photo_counts`` and ``user_counts`` feed most analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.sources.tables import SocialTables


def rows_per_key(df: DataFrame, key: str, name: str, as_key: str) -> DataFrame:
    """``(as_key, name)``: the number of rows of ``df`` per non-null value of ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(as_key)).agg(F.count(F.lit(1)).alias(name))


def zero_fill_join(base: DataFrame, key: str, parts: Sequence[DataFrame]) -> DataFrame:
    """Left-join each one-row-per-key ``part`` to ``base`` and turn missing counts into 0."""
    out = base
    for part in parts:
        out = out.join(part, key, "left")
        for name in part.columns:
            if name != key:
                out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return out


PHOTO_METRICS = ("likes", "likers", "comments", "commenters", "tags", "tag_rows")


def photo_counts(t: SocialTables, metrics: Sequence[str] = ("likes", "comments")) -> DataFrame:
    """One row per photos row: ``photo_id, user_id, created_dat`` and the chosen ``metrics``.

    likes, comments: rows on the photo; likers, commenters: distinct acting users;
    tags: distinct tag ids on it; tag_rows: its photo_tags rows.  Zero when none.
    """
    unknown = set(metrics) - set(PHOTO_METRICS)
    if unknown:
        raise ValueError(f"unknown photo metrics: {sorted(unknown)}")
    base = t.photos.select(F.col("id").alias("photo_id"), "user_id", "created_dat")
    parts = []
    for table, count_name, distinct_name in (("likes", "likes", "likers"), ("comments", "comments", "commenters")):
        wanted = [m for m in (count_name, distinct_name) if m in metrics]
        if not wanted:
            continue
        src = t.table(table).where(F.col("photo_id").isNotNull())
        aggs = []
        if count_name in wanted:
            aggs.append(F.count(F.lit(1)).alias(count_name))
        if distinct_name in wanted:
            aggs.append(F.count_distinct("user_id").alias(distinct_name))
        parts.append(src.groupBy("photo_id").agg(*aggs))
    if "tags" in metrics or "tag_rows" in metrics:
        aggs = []
        if "tags" in metrics:
            aggs.append(F.count_distinct("tag_id").alias("tags"))
        if "tag_rows" in metrics:
            aggs.append(F.count(F.lit(1)).alias("tag_rows"))
        parts.append(t.photo_tags.where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(*aggs))
    out = zero_fill_join(base, "photo_id", parts)
    return out.select("photo_id", "user_id", "created_dat", *metrics)


USER_METRICS = (
    "posts",
    "likes_given",
    "comments_given",
    "photos_liked",
    "photos_commented",
    "likes_received",
    "comments_received",
    "followers",
    "followings",
    "tags_used",
    "tag_rows_on_posts",
)


def user_counts(t: SocialTables, metrics: Sequence[str]) -> DataFrame:
    """One row per distinct user: ``user_id, username, created_at`` and the chosen ``metrics``.

    posts: photos owned; likes_given, comments_given: rows the user acted in;
    photos_liked, photos_commented: distinct photos among those; likes_received,
    comments_received: rows on the user's photos, whoever acted; followers, followings:
    follows rows naming the user as followee or follower; tags_used: distinct tag ids on
    the user's photos; tag_rows_on_posts: photo_tags rows on the user's photos.
    Rows are counted as they stand, repeats included; zero when none.
    """
    unknown = set(metrics) - set(USER_METRICS)
    if unknown:
        raise ValueError(f"unknown user metrics: {sorted(unknown)}")
    base = t.distinct_users.select(F.col("id").alias("user_id"), "username", "created_at")
    parts = []
    if "posts" in metrics:
        parts.append(rows_per_key(t.photos, "user_id", "posts", "user_id"))
    for table, count_name, distinct_name in (
        ("likes", "likes_given", "photos_liked"),
        ("comments", "comments_given", "photos_commented"),
    ):
        aggs = []
        if count_name in metrics:
            aggs.append(F.count(F.lit(1)).alias(count_name))
        if distinct_name in metrics:
            aggs.append(F.count_distinct("photo_id").alias(distinct_name))
        if aggs:
            parts.append(t.table(table).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs))
    received = [m for m in ("likes_received", "comments_received", "tag_rows_on_posts") if m in metrics]
    if received:
        photo_metric = {"likes_received": "likes", "comments_received": "comments", "tag_rows_on_posts": "tag_rows"}
        per_photo = photo_counts(t, [photo_metric[m] for m in received])
        parts.append(
            per_photo.groupBy("user_id").agg(*[F.sum(photo_metric[m]).alias(m) for m in received])
        )
    if "followers" in metrics:
        parts.append(rows_per_key(t.follows, "followee_id", "followers", "user_id"))
    if "followings" in metrics:
        parts.append(rows_per_key(t.follows, "follower_id", "followings", "user_id"))
    if "tags_used" in metrics:
        owner_tags = t.photo_tags.select("photo_id", "tag_id").where(F.col("tag_id").isNotNull()).distinct().join(
            t.photos.select(F.col("id").alias("photo_id"), "user_id"), "photo_id"
        )
        parts.append(owner_tags.groupBy("user_id").agg(F.count_distinct("tag_id").alias("tags_used")))
    out = zero_fill_join(base, "user_id", parts)
    return out.select("user_id", "username", "created_at", *metrics)
