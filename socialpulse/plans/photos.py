"""Per-photo engagement, posting-time performance and early traction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.calendar import post_hour, post_weekday, seconds_between
from socialpulse.functions.numeric import half_up_ratio
from socialpulse.functions.numeric import half_up_ratio_sql as _half_up_sql
from socialpulse.operators.profiles import photo_counts, zero_fill_join
from socialpulse.operators.ranking import top_k
from socialpulse.sources.tables import SocialTables



def photo_engagement_profile(t: SocialTables) -> DataFrame:
    """One row per photo: owner, posting time, likes, likers, comments, commenters, tags."""
    return photo_counts(t, ["likes", "likers", "comments", "commenters", "tags"])


PHOTO_ENGAGEMENT_PROFILE_SQL = """
SELECT p.id AS photo_id, p.user_id, p.created_dat,
  CAST((SELECT count(*) FROM likes l WHERE l.photo_id = p.id) AS BIGINT) AS likes,
  CAST((SELECT count(DISTINCT user_id) FROM likes l WHERE l.photo_id = p.id) AS BIGINT) AS likers,
  CAST((SELECT count(*) FROM comments c WHERE c.photo_id = p.id) AS BIGINT) AS comments,
  CAST((SELECT count(DISTINCT user_id) FROM comments c WHERE c.photo_id = p.id) AS BIGINT) AS commenters,
  CAST((SELECT count(DISTINCT tag_id) FROM photo_tags pt WHERE pt.photo_id = p.id) AS BIGINT) AS tags
FROM photos p
"""


def avg_tags_per_post(t: SocialTables) -> DataFrame:
    """Mean photo_tags rows per photo over all photos, untagged photos counting 0."""
    per_photo = photo_counts(t, ["tag_rows"])
    return per_photo.agg(
        half_up_ratio(F.sum("tag_rows"), F.count(F.lit(1)), 4).alias("avg_tags_per_post")
    )


AVG_TAGS_PER_POST_SQL = f"""
WITH c AS (SELECT p.id, (SELECT count(*) FROM photo_tags pt WHERE pt.photo_id = p.id) AS n FROM photos p)
SELECT {_half_up_sql('sum(n)', 'count(*)', 4)} AS avg_tags_per_post FROM c
"""


def top_photos_by_engagement(t: SocialTables, k: int = 100) -> DataFrame:
    """The ``k`` photos with the most likes plus comments, ties broken by photo id."""
    scored = photo_counts(t, ["likes", "comments"]).select(
        "photo_id", "user_id", "likes", "comments", (F.col("likes") + F.col("comments")).alias("engagement")
    )
    return top_k(scored, k, [F.col("engagement").desc(), F.col("photo_id").asc()])


TOP_PHOTOS_BY_ENGAGEMENT_SQL = """
WITH c AS (
  SELECT p.id AS photo_id, p.user_id,
    CAST((SELECT count(*) FROM likes l WHERE l.photo_id = p.id) AS BIGINT) AS likes,
    CAST((SELECT count(*) FROM comments c WHERE c.photo_id = p.id) AS BIGINT) AS comments
  FROM photos p
)
SELECT *, likes + comments AS engagement FROM c ORDER BY engagement DESC, photo_id LIMIT 100
"""


def posting_time_engagement(t: SocialTables, basis: str = "as_written") -> DataFrame:
    """Photos, likes and comments by posting hour and weekday (1 = Sunday).

    ``basis='as_written'`` keeps the established report: only photos with both a like and a
    comment, with liked photos in place of likes and distinct comments.  ``'received'``
    counts every photo and all likes and comments rows on it.  Per-photo counts are taken
    first, so a viral photo never multiplies its likes by its comments.
    """
    per_photo = photo_counts(t, ["likes", "comments"])
    slot = [post_hour(F.col("created_dat")).alias("post_hour"), post_weekday(F.col("created_dat")).alias("post_day")]
    if basis == "as_written":
        engaged = per_photo.where((F.col("likes") > 0) & (F.col("comments") > 0))
        return engaged.groupBy(*slot).agg(
            F.count(F.lit(1)).alias("total_photos_posted"),
            F.count(F.lit(1)).alias("total_likes_received"),
            F.sum("comments").alias("total_comments_made"),
        )
    if basis == "received":
        return per_photo.groupBy(*slot).agg(
            F.count(F.lit(1)).alias("total_photos_posted"),
            F.sum("likes").alias("total_likes_received"),
            F.sum("comments").alias("total_comments_made"),
        )
    raise ValueError("basis must be 'as_written' or 'received'")


POSTING_TIME_ENGAGEMENT_SQL = """
SELECT CAST(hour(p.created_dat) AS BIGINT) AS post_hour, CAST(dayofweek(p.created_dat) + 1 AS BIGINT) AS post_day,
  CAST(count(DISTINCT p.id) AS BIGINT) AS total_photos_posted,
  CAST(count(DISTINCT l.photo_id) AS BIGINT) AS total_likes_received,
  CAST(count(DISTINCT c.id) AS BIGINT) AS total_comments_made
FROM photos p JOIN likes l ON l.photo_id = p.id JOIN comments c ON c.photo_id = p.id
GROUP BY 1, 2
"""

POSTING_TIME_ENGAGEMENT_RECEIVED_SQL = """
SELECT CAST(hour(p.created_dat) AS BIGINT) AS post_hour, CAST(dayofweek(p.created_dat) + 1 AS BIGINT) AS post_day,
  CAST(count(*) AS BIGINT) AS total_photos_posted,
  CAST(sum((SELECT count(*) FROM likes l WHERE l.photo_id = p.id)) AS BIGINT) AS total_likes_received,
  CAST(sum((SELECT count(*) FROM comments c WHERE c.photo_id = p.id)) AS BIGINT) AS total_comments_made
FROM photos p GROUP BY 1, 2
"""


def _photo_times(t: SocialTables) -> DataFrame:
    return t.photos.where(F.col("created_dat").isNotNull()).select(
        F.col("id").alias("photo_id"), "user_id", "created_dat"
    )


def _reactions(df: DataFrame) -> DataFrame:
    """``(photo_id, ts, _n)``: reaction rows collapsed per photo and instant."""
    return (
        df.where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("photo_id", F.col("created_at").alias("ts"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def first_day_likes(t: SocialTables, hours: int = 24) -> DataFrame:
    """Likes each dated photo drew in its first ``hours``, beside its total likes."""
    photos = _photo_times(t)
    end = F.col("created_dat") + F.make_dt_interval(hours=F.lit(hours))
    early = (
        _reactions(t.likes)
        .join(photos.select("photo_id", "created_dat"), "photo_id")
        .where((F.col("ts") >= F.col("created_dat")) & (F.col("ts") < end))
        .groupBy("photo_id")
        .agg(F.sum("_n").alias("first_day_likes"))
    )
    totals = t.likes.where(F.col("photo_id").isNotNull()).groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("total_likes")
    )
    return zero_fill_join(photos.select("photo_id", "user_id"), "photo_id", [early, totals])


FIRST_DAY_LIKES_SQL = """
SELECT p.id AS photo_id, p.user_id,
  CAST((SELECT count(*) FROM likes l WHERE l.photo_id = p.id AND l.created_at >= p.created_dat
        AND l.created_at < p.created_dat + INTERVAL 24 HOUR) AS BIGINT) AS first_day_likes,
  CAST((SELECT count(*) FROM likes l WHERE l.photo_id = p.id) AS BIGINT) AS total_likes
FROM photos p WHERE p.created_dat IS NOT NULL
"""


def like_decay_by_age(t: SocialTables) -> DataFrame:
    """How attention fades: likes by the photo's age, in whole days, when they arrived.

    For every dated like at or after its photo's posting time, the age is the number of
    whole days between the two.  Per age: likes, photos liked at that age, and the share
    of all such likes that arrived at that age or younger (rounded half up to 6 places).
    Likes are collapsed per photo and instant before they meet the photos (a viral photo
    is one hot key; adaptive execution splits its join partition), and counted per photo
    and age before the ages are summed.  The running share is a window over the distinct
    ages, a number bounded by the time span of the data in days.  Returns
    ``days_since_post, likes, photos, cumulative_share``.
    """
    photos = _photo_times(t)
    age = seconds_between(F.col("created_dat"), F.col("ts"))
    per_photo_age = (
        _reactions(t.likes)
        .join(photos.select("photo_id", "created_dat"), "photo_id")
        .where(F.col("ts") >= F.col("created_dat"))
        .groupBy("photo_id", F.floor(age / 86_400).cast("long").alias("days_since_post"))
        .agg(F.sum("_n").alias("likes"))
    )
    per_age = per_photo_age.groupBy("days_since_post").agg(
        F.sum("likes").cast("long").alias("likes"), F.count(F.lit(1)).alias("photos")
    )
    younger = Window.orderBy("days_since_post").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_age.select(
        "days_since_post",
        "likes",
        "photos",
        half_up_ratio(F.sum("likes").over(younger), F.sum("likes").over(everything), 6).alias("cumulative_share"),
    )


LIKE_DECAY_BY_AGE_SQL = f"""
WITH r AS (
  SELECT l.photo_id,
    CAST(floor((epoch_us(l.created_at) - epoch_us(p.created_dat)) / 86400000000) AS BIGINT) AS d
  FROM likes l JOIN photos p ON p.id = l.photo_id
  WHERE p.created_dat IS NOT NULL AND l.created_at IS NOT NULL AND l.created_at >= p.created_dat
), g AS (SELECT d, count(*) AS likes, count(DISTINCT photo_id) AS photos FROM r GROUP BY d),
c AS (SELECT *, sum(likes) OVER (ORDER BY d) AS upto, sum(likes) OVER () AS total FROM g)
SELECT d AS days_since_post, CAST(likes AS BIGINT) AS likes, CAST(photos AS BIGINT) AS photos,
  {_half_up_sql('upto', 'total', 6)} AS cumulative_share
FROM c
"""


def time_to_first_engagement(t: SocialTables) -> DataFrame:
    """How long each dated photo waited for its first like or comment at or after posting."""
    photos = _photo_times(t)
    reactions = (
        t.likes.select("photo_id", "created_at")
        .unionByName(t.comments.select("photo_id", "created_at"))
        .where(F.col("photo_id").isNotNull() & F.col("created_at").isNotNull())
        .select("photo_id", F.col("created_at").alias("ts"))
        .distinct()
    )
    first = (
        reactions.join(photos.select("photo_id", "created_dat"), "photo_id")
        .where(F.col("ts") >= F.col("created_dat"))
        .groupBy("photo_id")
        .agg(F.min("ts").alias("first_at"))
    )
    out = photos.join(first, "photo_id", "left")
    wait = seconds_between(F.col("created_dat"), F.col("first_at"))
    return out.select(
        "photo_id", "user_id", "first_at", F.floor(wait).cast("long").alias("wait_seconds")
    )


TIME_TO_FIRST_ENGAGEMENT_SQL = """
WITH r AS (SELECT photo_id, created_at FROM likes UNION ALL SELECT photo_id, created_at FROM comments),
f AS (
  SELECT p.id AS photo_id, p.user_id, p.created_dat,
    (SELECT min(r.created_at) FROM r WHERE r.photo_id = p.id AND r.created_at >= p.created_dat) AS first_at
  FROM photos p WHERE p.created_dat IS NOT NULL
)
SELECT photo_id, user_id, first_at,
  CAST(floor((epoch_us(first_at) - epoch_us(created_dat)) / 1000000) AS BIGINT) AS wait_seconds
FROM f
"""


def engagement_by_tag_count(t: SocialTables) -> DataFrame:
    """Average likes and comments per photo, by the number of distinct tags on the photo."""
    per_photo = photo_counts(t, ["likes", "comments", "tags"])
    return per_photo.groupBy(F.col("tags").alias("n_tags")).agg(
        F.count(F.lit(1)).alias("photos"),
        half_up_ratio(F.sum("likes"), F.count(F.lit(1)), 4).alias("avg_likes"),
        half_up_ratio(F.sum("comments"), F.count(F.lit(1)), 4).alias("avg_comments"),
    )


ENGAGEMENT_BY_TAG_COUNT_SQL = f"""
WITH c AS (
  SELECT p.id,
    (SELECT count(DISTINCT tag_id) FROM photo_tags pt WHERE pt.photo_id = p.id) AS n_tags,
    (SELECT count(*) FROM likes l WHERE l.photo_id = p.id) AS likes,
    (SELECT count(*) FROM comments c WHERE c.photo_id = p.id) AS comments
  FROM photos p
)
SELECT CAST(n_tags AS BIGINT) AS n_tags, CAST(count(*) AS BIGINT) AS photos,
  {_half_up_sql('sum(likes)', 'count(*)', 4)} AS avg_likes,
  {_half_up_sql('sum(comments)', 'count(*)', 4)} AS avg_comments
FROM c GROUP BY 1
"""


def daily_engagement_series(t: SocialTables) -> DataFrame:
    """Per UTC day: new photos, likes, comments, follows and distinct active users."""
    sources = [
        ("new_photos", t.photos, "created_dat", "user_id"),
        ("likes", t.likes, "created_at", "user_id"),
        ("comments", t.comments, "created_at", "user_id"),
        ("follows", t.follows, "created_at", "follower_id"),
    ]
    events = None
    for name, df, ts, actor in sources:
        part = df.where(F.col(ts).isNotNull()).select(
            F.to_date(F.col(ts)).alias("day"),
            F.col(actor).alias("actor"),
            *[F.lit(1 if other == name else 0).alias(other) for other, *_ in sources],
        )
        events = part if events is None else events.unionByName(part)
    counts = events.groupBy("day").agg(*[F.sum(name).cast("long").alias(name) for name, *_ in sources])
    active = (
        events.where(F.col("actor").isNotNull())
        .groupBy("day")
        .agg(F.count_distinct("actor").alias("active_users"))
    )
    return zero_fill_join(counts, "day", [active]).select(
        "day", "new_photos", "likes", "comments", "follows", "active_users"
    )


DAILY_ENGAGEMENT_SERIES_SQL = """
WITH e AS (
  SELECT CAST(created_dat AS DATE) AS day, user_id AS actor, 1 AS p, 0 AS l, 0 AS c, 0 AS f
    FROM photos WHERE created_dat IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), user_id, 0, 1, 0, 0 FROM likes WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), user_id, 0, 0, 1, 0 FROM comments WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(created_at AS DATE), follower_id, 0, 0, 0, 1 FROM follows WHERE created_at IS NOT NULL
)
SELECT day, CAST(sum(p) AS BIGINT) AS new_photos, CAST(sum(l) AS BIGINT) AS likes,
  CAST(sum(c) AS BIGINT) AS comments, CAST(sum(f) AS BIGINT) AS follows,
  CAST(count(DISTINCT actor) AS BIGINT) AS active_users
FROM e GROUP BY day
"""


def approx_like_count_quantiles(t: SocialTables, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of likes per photo (zero for unliked photos).

    ``percentile_approx`` merges bounded-size summaries built per partition; its rank
    error is about 1 / ``accuracy`` of the number of photos.
    """
    per_photo = photo_counts(t, ["likes"])
    values = per_photo.agg(F.percentile_approx("likes", list(quantiles), accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "likes")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("likes").cast("long").alias("likes"),
    )


def _distinct_estimate(column: str, lg_config_k: int) -> Column:
    """HyperLogLog estimate of distinct values (Apache DataSketches).

    Small groups stay in the sketch's exact coupon-list mode, so a photo with a handful
    of likers is counted without register collisions; large groups switch to 2^k
    registers, a relative standard error near 1.04 / sqrt(2^k) (0.8 % for k = 14).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def approx_distinct_likers_per_photo(t: SocialTables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users who liked each photo id seen in likes."""
    return (
        t.likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("photo_id")
        .agg(_distinct_estimate("user_id", lg_config_k).alias("likers"))
    )


def approx_daily_active_users(t: SocialTables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users who liked or commented on each UTC day."""
    actions = (
        t.likes.select("user_id", "created_at")
        .unionByName(t.comments.select("user_id", "created_at"))
        .where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    )
    return actions.groupBy(F.to_date("created_at").alias("day")).agg(
        _distinct_estimate("user_id", lg_config_k).alias("active_users")
    )
