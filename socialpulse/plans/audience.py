"""Whom users and hashtags reach, when that audience is active, and what users care about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.numeric import half_up_ratio
from socialpulse.sources.tables import SocialTables


def clean_users(t: SocialTables) -> DataFrame:
    """One row per user, with a missing handle or sign-up time filled.

    A missing handle becomes ``user_<id>``, a missing time the user's first post, like, comment
    or follow; ``created_at_filled`` tells where.  Users without any of these keep a null.
    Only the activity of users who lack a time is aggregated.
    """
    lacking = t.distinct_users.where("created_at IS NULL").select(F.col("id").alias("user_id"))
    times = (
        t.photos.select("user_id", F.col("created_dat").alias("at"))
        .unionAll(t.likes.select("user_id", "created_at"))
        .unionAll(t.comments.select("user_id", "created_at"))
        .unionAll(t.follows.select("follower_id", "created_at"))
    )
    first = times.join(lacking, "user_id", "left_semi").groupBy("user_id").agg(F.min("at").alias("first_at"))
    return t.distinct_users.join(first, F.col("id") == F.col("user_id"), "left").select(
        "id",
        F.coalesce("username", F.concat(F.lit("user_"), F.col("id").cast("string"))).alias("username"),
        F.coalesce("created_at", "first_at").alias("created_at"),
        (F.col("created_at").isNull() & F.col("first_at").isNotNull()).alias("created_at_filled"),
    )


CLEAN_USERS_SQL = """
WITH a AS (
  SELECT user_id, created_dat AS seen FROM photos UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM comments UNION ALL SELECT follower_id, created_at FROM follows
), f AS (SELECT user_id, min(seen) AS first_at FROM a GROUP BY 1)
SELECT u.id, coalesce(u.username, 'user_' || u.id) AS username, coalesce(u.created_at, f.first_at) AS created_at,
  u.created_at IS NULL AND f.first_at IS NOT NULL AS created_at_filled
FROM (SELECT DISTINCT id, username, created_at FROM users) u LEFT JOIN f ON f.user_id = u.id
"""


def tag_follower_reach(t: SocialTables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct followers of the users who posted with each tag.

    Each followed user gets one HyperLogLog sketch of their followers, and the sketches of a
    tag's posters are merged: an account's followers are counted once, not once per tag.
    """
    followers = (
        t.follows.where("follower_id <> followee_id")
        .groupBy(F.col("followee_id").alias("user_id"))
        .agg(F.hll_sketch_agg("follower_id", F.lit(lg_config_k)).alias("sketch"))
    )
    owners = t.photos.select(F.col("id").alias("photo_id"), "user_id")
    posters = t.photo_tags.join(owners, "photo_id").select("tag_id", "user_id").distinct()
    reached = posters.join(followers, "user_id").groupBy("tag_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return t.tags.join(reached, F.col("id") == F.col("tag_id"), "left").select(
        F.col("id").alias("tag_id"),
        "tag_name",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("reach"),
    )


TAG_FOLLOWER_REACH_SQL = """
SELECT t.id AS tag_id, t.tag_name, CAST(count(DISTINCT f.follower_id) AS DOUBLE) AS reach
FROM tags t LEFT JOIN photo_tags pt ON pt.tag_id = t.id LEFT JOIN photos p ON p.id = pt.photo_id
LEFT JOIN follows f ON f.followee_id = p.user_id AND f.follower_id <> f.followee_id
GROUP BY t.id, t.tag_name
"""


def user_tag_interests(t: SocialTables, k: int = 3) -> DataFrame:
    """The ``k`` tags whose photos each user liked or commented on most, ties to the smaller tag id.

    Nearly all pairs of user and photo, and of user and tag, are different: rows are dealt out before they are
    grouped, so that no task holds the pairs of a whole file.  A photo's tags travel as one array, and the
    likes of a viral photo stream past it unsorted.
    """
    # A partition's pairs fit few bytes on the way, but many more while they are grouped: more partitions than usual.
    parts = 4 * int(t.likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    engaged = t.likes.select("user_id", "photo_id").unionAll(t.comments.select("user_id", "photo_id"))
    engaged = engaged.where("user_id IS NOT NULL AND photo_id IS NOT NULL").repartition(parts, "user_id", "photo_id").distinct()
    tagged = t.photo_tags.groupBy("photo_id").agg(F.collect_set("tag_id").alias("tag_ids"))
    counts = (
        engaged.join(tagged.hint("shuffle_hash"), "photo_id")
        .select("user_id", "tag_ids")
        .repartition(parts, "user_id")
        .select("user_id", F.explode("tag_ids").alias("tag_id"))
        .groupBy("user_id", "tag_id")
        .agg(F.count(F.lit(1)).alias("photos"))
        .join(t.tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
    )
    # A user has at most one row per tag here.
    order = Window.partitionBy("user_id").orderBy(F.desc("photos"), "tag_id")
    ranked = counts.withColumn("interest_rank", F.row_number().over(order)).where(F.col("interest_rank") <= k)
    return ranked.select("user_id", F.col("interest_rank").cast("long").alias("interest_rank"), "tag_id", "tag_name", "photos")


USER_TAG_INTERESTS_SQL = """
WITH e AS (SELECT user_id, photo_id FROM likes UNION SELECT user_id, photo_id FROM comments),
c AS (
  SELECT e.user_id, t.id AS tag_id, t.tag_name, count(*) AS photos
  FROM e JOIN (SELECT DISTINCT photo_id, tag_id FROM photo_tags) pt ON pt.photo_id = e.photo_id JOIN tags t ON t.id = pt.tag_id
  GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY photos DESC, tag_id) AS interest_rank FROM c)
SELECT user_id, interest_rank, tag_id, tag_name, photos FROM r WHERE interest_rank <= 3
"""


def audience_active_hour(t: SocialTables) -> DataFrame:
    """For each posting user, the hour of day at which their followers like and comment most.

    Every user's activity is first counted into 24 numbers, so that a follow edge meets one
    row, and the sums over a celebrity's followers are taken before rows are exchanged.
    """
    at = F.col("created_at")
    hours = [F.count_if(F.hour(at) == h).alias(f"h{h}") for h in range(24)]
    active = t.likes.select("user_id", at).unionAll(t.comments.select("user_id", at)).where("created_at IS NOT NULL")
    active = active.groupBy(F.col("user_id").alias("follower_id")).agg(*hours)
    posting = t.photos.join(t.users, F.col("user_id") == t.users["id"], "left_semi").select("user_id").distinct()
    edges = t.follows.where("follower_id <> followee_id").select("follower_id", F.col("followee_id").alias("user_id"))
    sums = [F.coalesce(F.sum(f"h{h}"), F.lit(0)) for h in range(24)]
    per_user = (
        edges.distinct()
        .join(posting, "user_id", "left_semi")
        .join(active, "follower_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("followers"), F.array(*sums).alias("hours"))
    )
    most = F.array_max("hours")
    total = F.aggregate("hours", F.lit(0).cast("long"), lambda a, b: a + b)
    return per_user.where(most > 0).select(
        "user_id",
        "followers",
        (F.array_position("hours", most) - 1).alias("best_hour"),
        most.alias("engagements"),
        half_up_ratio(most, total, 4).alias("share"),
    )


AUDIENCE_ACTIVE_HOUR_SQL = """
WITH f AS (
  SELECT DISTINCT followee_id AS user_id, follower_id FROM follows WHERE follower_id <> followee_id
    AND followee_id IN (SELECT user_id FROM photos) AND followee_id IN (SELECT id FROM users)
), a AS (SELECT user_id, created_at FROM likes UNION ALL SELECT user_id, created_at FROM comments),
h AS (
  SELECT f.user_id, hour(a.created_at) AS best_hour, count(*) AS n
  FROM f JOIN a ON a.user_id = f.follower_id WHERE a.created_at IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id) AS total,
    row_number() OVER (PARTITION BY user_id ORDER BY n DESC, best_hour) AS k FROM h
)
SELECT r.user_id, (SELECT count(*) FROM f WHERE f.user_id = r.user_id) AS followers, r.best_hour, r.n AS engagements,
  floor(r.n * 10000 / r.total + 0.5) / 10000 AS share
FROM r WHERE k = 1
"""
