"""Per-user activity, engagement rates, rankings and segments.

"Given" engagement is what a user did (likes and comments rows with their user_id);
"received" engagement is what happened on the photos they own, whoever acted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.calendar import month_start
from socialpulse.functions.numeric import half_up_ratio
from socialpulse.functions.numeric import half_up_ratio_sql as _half_up_sql
from socialpulse.operators.profiles import rows_per_key, user_counts, zero_fill_join
from socialpulse.operators.ranking import rank_descending, rank_within, top_k
from socialpulse.sources.tables import SocialTables

# Distinct users, as every DuckDB statement below starts from them.
_USERS_SQL = "(SELECT DISTINCT id, username, created_at FROM users)"



def user_activity(t: SocialTables) -> DataFrame:
    """Posts, likes given and comments given for every user, zero-filled."""
    return user_counts(t, ["posts", "likes_given", "comments_given"]).select(
        "user_id",
        "username",
        F.col("posts").alias("num_posts"),
        F.col("likes_given").alias("num_likes"),
        F.col("comments_given").alias("num_comments"),
    )


USER_ACTIVITY_SQL = f"""
SELECT u.id AS user_id, u.username,
       CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS num_posts,
       CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS num_likes,
       CAST((SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS num_comments
FROM {_USERS_SQL} u
"""


def _engagement_frame(t: SocialTables, basis: str) -> DataFrame:
    """``user_id, username, posts, likes, comments`` given or received by every user."""
    if basis == "given":
        likes, comments = "likes_given", "comments_given"
    elif basis == "received":
        likes, comments = "likes_received", "comments_received"
    else:
        raise ValueError("basis must be 'given' or 'received'")
    return user_counts(t, ["posts", likes, comments]).select(
        "user_id", "username", "posts", F.col(likes).alias("likes"), F.col(comments).alias("comments")
    )


def top_engagement_rate(t: SocialTables, k: int = 10, basis: str = "given") -> DataFrame:
    """The ``k`` posting users with the highest (likes + comments) per photo posted, ranked.

    ``basis='given'`` counts what the user did; ``'received'`` counts what their photos drew.
    The rank counts every poster with a higher rate, and since the output is the head of
    the rate order, ranking the ``k`` rows alone gives the same numbers.
    """
    posters = _engagement_frame(t, basis).where(F.col("posts") > 0)
    scored = posters.select(
        F.col("user_id").alias("id"),
        "username",
        F.col("posts").alias("total_posts"),
        F.col("likes").alias("total_likes"),
        F.col("comments").alias("total_comments"),
        (F.col("likes") + F.col("comments")).alias("total_engagement"),
        half_up_ratio(F.col("likes") + F.col("comments"), F.col("posts"), 4).alias("engagement_rate"),
    )
    head = top_k(scored, k, [F.col("engagement_rate").desc(), F.col("id").asc()])
    return rank_within(head, "engagement_rate", "engagement_rank")


def _top_engagement_rate_sql(basis: str, k: int = 10) -> str:
    if basis == "given":
        likes = "(SELECT count(*) FROM likes l WHERE l.user_id = u.id)"
        comments = "(SELECT count(*) FROM comments c WHERE c.user_id = u.id)"
    else:
        likes = "(SELECT count(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id)"
        comments = "(SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id)"
    return f"""
WITH c AS (
  SELECT u.id, u.username,
         CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS total_posts,
         CAST({likes} AS BIGINT) AS total_likes,
         CAST({comments} AS BIGINT) AS total_comments
  FROM {_USERS_SQL} u
), r AS (
  SELECT *, total_likes + total_comments AS total_engagement,
         {_half_up_sql('total_likes + total_comments', 'total_posts', 4)} AS engagement_rate
  FROM c WHERE total_posts > 0
)
SELECT id, username, total_posts, total_likes, total_comments, total_engagement, engagement_rate,
       CAST(rank() OVER (ORDER BY engagement_rate DESC) AS BIGINT) AS engagement_rank
FROM r ORDER BY engagement_rate DESC, id LIMIT {k}
"""


TOP_ENGAGEMENT_RATE_SQL = _top_engagement_rate_sql("given")
TOP_ENGAGEMENT_RATE_RECEIVED_SQL = _top_engagement_rate_sql("received")


def avg_engagement_per_post(t: SocialTables, basis: str = "given") -> DataFrame:
    """(likes + comments) per photo posted for every user; 0 for users without posts."""
    frame = _engagement_frame(t, basis)
    rate = half_up_ratio(F.col("likes") + F.col("comments"), F.col("posts"), 4)
    return frame.select(
        "user_id",
        "username",
        F.col("posts").alias("num_posts"),
        F.col("likes").alias("num_likes"),
        F.col("comments").alias("num_comments"),
        F.when(F.col("posts") == 0, F.lit(0.0)).otherwise(rate).alias("avg_engagement_rate"),
    )


def _avg_engagement_sql(basis: str) -> str:
    inner = _top_engagement_rate_sql(basis).split("), r AS")[0].replace("WITH c AS (", "", 1)
    return f"""
WITH c AS ({inner})
SELECT id AS user_id, username, total_posts AS num_posts, total_likes AS num_likes,
       total_comments AS num_comments,
       CASE WHEN total_posts = 0 THEN 0.0
            ELSE {_half_up_sql('total_likes + total_comments', 'total_posts', 4)} END AS avg_engagement_rate
FROM c
"""


AVG_ENGAGEMENT_PER_POST_SQL = _avg_engagement_sql("given")
AVG_ENGAGEMENT_PER_POST_RECEIVED_SQL = _avg_engagement_sql("received")


def follower_counts(t: SocialTables) -> DataFrame:
    """Followers and followings of every user, zero-filled (self-follows count on both sides)."""
    return user_counts(t, ["followers", "followings"]).select(
        F.col("user_id").alias("id"),
        "username",
        F.col("followers").alias("followers_count"),
        F.col("followings").alias("followings_count"),
    )


FOLLOWER_COUNTS_SQL = f"""
SELECT u.id, u.username,
       CAST((SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS followers_count,
       CAST((SELECT count(*) FROM follows f WHERE f.follower_id = u.id) AS BIGINT) AS followings_count
FROM {_USERS_SQL} u
"""


def users_never_liked(t: SocialTables) -> DataFrame:
    """Users with no likes row at all (a like of a missing photo still counts)."""
    likers = t.likes.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return t.distinct_users.select("id", "username").join(likers, "id", "left_anti")


USERS_NEVER_LIKED_SQL = f"""
SELECT u.id, u.username FROM {_USERS_SQL} u
WHERE NOT EXISTS (SELECT 1 FROM likes l WHERE l.user_id = u.id)
"""


def user_totals(t: SocialTables, own_tags: bool = False) -> DataFrame:
    """Likes and comments given, plus a tag-row count for every user.

    With ``own_tags=False`` the tag count is the photo_tags rows whose tag_id equals the
    user's id, the report's long-standing definition; with ``own_tags=True`` it is the
    photo_tags rows on the user's own photos.
    """
    if own_tags:
        counts = user_counts(t, ["likes_given", "comments_given", "tag_rows_on_posts"])
        tag_rows = F.col("tag_rows_on_posts")
    else:
        counts = zero_fill_join(
            user_counts(t, ["likes_given", "comments_given"]),
            "user_id",
            [rows_per_key(t.photo_tags, "tag_id", "tag_rows_by_id", "user_id")],
        )
        tag_rows = F.col("tag_rows_by_id")
    return counts.select(
        F.col("user_id").alias("id"),
        "username",
        F.col("likes_given").alias("total_likes"),
        F.col("comments_given").alias("total_comments"),
        tag_rows.alias("total_photo_tags"),
    )


USER_TOTALS_SQL = f"""
SELECT u.id, u.username,
       CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS total_likes,
       CAST((SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS total_comments,
       CAST((SELECT count(*) FROM photo_tags pt WHERE pt.tag_id = u.id) AS BIGINT) AS total_photo_tags
FROM {_USERS_SQL} u
"""

USER_TOTALS_OWN_TAGS_SQL = f"""
SELECT u.id, u.username,
       CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS total_likes,
       CAST((SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS total_comments,
       CAST((SELECT count(*) FROM photo_tags pt JOIN photos p ON pt.photo_id = p.id
             WHERE p.user_id = u.id) AS BIGINT) AS total_photo_tags
FROM {_USERS_SQL} u
"""


def monthly_engagement_rank(t: SocialTables, month: str = "2024-07", bounded: bool = False) -> DataFrame:
    """Rank every posting user by likes + comments given.

    With ``bounded=False`` the legacy month test is kept: "on or after the month start
    OR on or before the month end" holds for every dated row, so all dated rows count.
    With ``bounded=True`` only rows inside the calendar month count.  Ranks leave gaps
    after ties and are computed from a histogram of totals, never in one task.
    """
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    end = F.add_months(F.lit(f"{month}-01").cast("date"), 1).cast("timestamp_ntz")

    def in_window(df: DataFrame) -> DataFrame:
        ts = F.col("created_at")
        return df.where((ts >= start) & (ts < end)) if bounded else df.where(ts.isNotNull())

    posters = rows_per_key(t.photos, "user_id", "posts", "user_id").select("user_id")
    users = t.distinct_users.select(F.col("id").alias("user_id"), "username").join(posters, "user_id", "left_semi")
    totals = zero_fill_join(
        users,
        "user_id",
        [
            rows_per_key(in_window(t.likes), "user_id", "total_likes", "user_id"),
            rows_per_key(in_window(t.comments), "user_id", "total_comments", "user_id"),
        ],
    ).withColumn("total_engagement", F.col("total_likes") + F.col("total_comments"))
    return rank_descending(totals, "total_engagement", "engagement_rank").select(
        "user_id", "username", "total_likes", "total_comments", "total_engagement", "engagement_rank"
    )


def _monthly_rank_sql(bounded: bool) -> str:
    cond = (
        "created_at >= TIMESTAMP '2024-07-01 00:00:00' AND created_at < TIMESTAMP '2024-08-01 00:00:00'"
        if bounded
        else "(CAST(created_at AS DATE) >= DATE '2024-07-01' OR CAST(created_at AS DATE) <= DATE '2024-07-31')"
    )
    return f"""
WITH c AS (
  SELECT u.id AS user_id, u.username,
         CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id AND {cond}) AS BIGINT) AS total_likes,
         CAST((SELECT count(*) FROM comments c WHERE c.user_id = u.id AND {cond}) AS BIGINT) AS total_comments
  FROM {_USERS_SQL} u WHERE EXISTS (SELECT 1 FROM photos p WHERE p.user_id = u.id)
)
SELECT user_id, username, total_likes, total_comments, total_likes + total_comments AS total_engagement,
       CAST(rank() OVER (ORDER BY total_likes + total_comments DESC) AS BIGINT) AS engagement_rank
FROM c
"""


MONTHLY_ENGAGEMENT_RANK_SQL = _monthly_rank_sql(False)
MONTHLY_ENGAGEMENT_RANK_BOUNDED_SQL = _monthly_rank_sql(True)


def loyal_users(t: SocialTables, k: int = 10) -> DataFrame:
    """The ``k`` posting users who liked or commented on the most distinct photos."""
    counts = user_counts(t, ["posts", "photos_liked", "photos_commented", "followers", "tags_used"]).where(
        F.col("posts") > 0
    )
    scored = counts.select(
        "user_id",
        "username",
        F.col("photos_liked").alias("total_likes"),
        F.col("photos_commented").alias("total_comments"),
        F.col("posts").alias("total_photos_posted"),
        F.col("followers").alias("total_followers"),
        F.col("tags_used").alias("unique_tags_used"),
        (F.col("photos_liked") + F.col("photos_commented")).alias("total_engagement"),
    )
    return top_k(
        scored,
        k,
        [
            F.col("total_engagement").desc(),
            F.col("total_followers").desc(),
            F.col("total_photos_posted").desc(),
            F.col("user_id").asc(),
        ],
    )


LOYAL_USERS_SQL = f"""
WITH c AS (
  SELECT u.id AS user_id, u.username,
    CAST((SELECT count(DISTINCT photo_id) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS total_likes,
    CAST((SELECT count(DISTINCT photo_id) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS total_comments,
    CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS total_photos_posted,
    CAST((SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS total_followers,
    CAST((SELECT count(DISTINCT pt.tag_id) FROM photo_tags pt JOIN photos p ON pt.photo_id = p.id
          WHERE p.user_id = u.id) AS BIGINT) AS unique_tags_used
  FROM {_USERS_SQL} u
)
SELECT *, total_likes + total_comments AS total_engagement FROM c WHERE total_photos_posted > 0
ORDER BY total_engagement DESC, total_followers DESC, total_photos_posted DESC, user_id LIMIT 10
"""


def influencer_candidates(t: SocialTables, k: int = 10, basis: str = "given") -> DataFrame:
    """The ``k`` posting users with followers who score highest per photo posted.

    ``basis='given'`` scores distinct photos the user liked plus distinct photos they
    commented on; ``'received'`` scores likes and comments rows on the user's photos.
    """
    if basis == "given":
        metrics, likes, comments = ["photos_liked", "photos_commented"], "photos_liked", "photos_commented"
    elif basis == "received":
        metrics, likes, comments = ["likes_received", "comments_received"], "likes_received", "comments_received"
    else:
        raise ValueError("basis must be 'given' or 'received'")
    counts = user_counts(t, ["posts", "followers", *metrics]).where((F.col("posts") > 0) & (F.col("followers") > 0))
    scored = counts.select(
        "user_id",
        "username",
        F.col(likes).alias("total_likes"),
        F.col(comments).alias("total_comments"),
        F.col("posts").alias("total_photos_posted"),
        F.col("followers").alias("total_followers"),
        half_up_ratio(F.col(likes) + F.col(comments), F.col("posts"), 4).alias("engagement_rate"),
    )
    return top_k(
        scored,
        k,
        [
            F.col("engagement_rate").desc(),
            F.col("total_followers").desc(),
            F.col("total_photos_posted").desc(),
            F.col("user_id").asc(),
        ],
    )


def _influencer_sql(basis: str) -> str:
    if basis == "given":
        likes = "(SELECT count(DISTINCT photo_id) FROM likes l WHERE l.user_id = u.id)"
        comments = "(SELECT count(DISTINCT photo_id) FROM comments c WHERE c.user_id = u.id)"
    else:
        likes = "(SELECT count(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id)"
        comments = "(SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id)"
    return f"""
WITH c AS (
  SELECT u.id AS user_id, u.username, CAST({likes} AS BIGINT) AS total_likes,
    CAST({comments} AS BIGINT) AS total_comments,
    CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS total_photos_posted,
    CAST((SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS total_followers
  FROM {_USERS_SQL} u
)
SELECT *, {_half_up_sql('total_likes + total_comments', 'total_photos_posted', 4)} AS engagement_rate
FROM c WHERE total_photos_posted > 0 AND total_followers > 0
ORDER BY engagement_rate DESC, total_followers DESC, total_photos_posted DESC, user_id LIMIT 10
"""


INFLUENCER_CANDIDATES_SQL = _influencer_sql("given")
INFLUENCER_CANDIDATES_RECEIVED_SQL = _influencer_sql("received")


def engagement_per_follower(t: SocialTables) -> DataFrame:
    """Likes and comments received per follower, for every posting user with followers.

    Tells accounts whose audience reacts from accounts that only have a large audience.
    Followers are follows rows naming the user as followee, as in ``follower_counts``;
    received likes and comments are rows on the user's photos.  The ratio is rounded
    half up to 4 places.  Each count is a per-user aggregate joined once per user, so a
    celebrity account or a viral photo never fans out a join.
    """
    counts = user_counts(t, ["posts", "followers", "likes_received", "comments_received"]).where(
        (F.col("posts") > 0) & (F.col("followers") > 0)
    )
    return counts.select(
        "user_id",
        "username",
        "posts",
        "followers",
        "likes_received",
        "comments_received",
        half_up_ratio(F.col("likes_received") + F.col("comments_received"), F.col("followers"), 4).alias(
            "engagement_per_follower"
        ),
    )


ENGAGEMENT_PER_FOLLOWER_SQL = f"""
WITH c AS (
  SELECT u.id AS user_id, u.username,
    CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS posts,
    CAST((SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS followers,
    CAST((SELECT count(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT)
      AS likes_received,
    CAST((SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT)
      AS comments_received
  FROM {_USERS_SQL} u
)
SELECT *, {_half_up_sql('likes_received + comments_received', 'followers', 4)} AS engagement_per_follower
FROM c WHERE posts > 0 AND followers > 0
"""


def user_segments(t: SocialTables, low: int = 100, high: int = 150, new_year: int = 2017) -> DataFrame:
    """Label every posting user by engagement given and by sign-up cohort."""
    counts = user_counts(t, ["posts", "likes_given", "comments_given"]).where(F.col("posts") > 0)
    engagement = F.col("likes_given") + F.col("comments_given")
    return counts.select(
        "user_id",
        "username",
        F.col("posts").alias("total_posts"),
        engagement.alias("total_engagement"),
        F.when(engagement > high, "Highly Engaged")
        .when(engagement.between(low, high), "Moderately Engaged")
        .otherwise("Less Engaged")
        .alias("user_category"),
        F.when(F.year("created_at") >= new_year, "New_User").otherwise("Old_User").alias("user_join_status"),
    )


USER_SEGMENTS_SQL = f"""
WITH c AS (
  SELECT u.id AS user_id, u.username, u.created_at,
    CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS total_posts,
    CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id)
       + (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS total_engagement
  FROM {_USERS_SQL} u
)
SELECT user_id, username, total_posts, total_engagement,
  CASE WHEN total_engagement > 150 THEN 'Highly Engaged'
       WHEN total_engagement BETWEEN 100 AND 150 THEN 'Moderately Engaged'
       ELSE 'Less Engaged' END AS user_category,
  CASE WHEN year(created_at) >= 2017 THEN 'New_User' ELSE 'Old_User' END AS user_join_status
FROM c WHERE total_posts > 0
"""


def engagement_by_attribute(t: SocialTables, attributes: DataFrame, by: list[str]) -> DataFrame:
    """Users, posts, likes and comments given, summed per value of per-user attributes.

    ``attributes`` has a ``user_id`` column and the ``by`` columns (one row per user);
    users without attributes fall in the null group.
    """
    counts = user_counts(t, ["posts", "likes_given", "comments_given"]).join(attributes, "user_id", "left")
    return counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("posts").alias("posts"),
        F.sum("likes_given").alias("likes_given"),
        F.sum("comments_given").alias("comments_given"),
    )


def engagement_by_signup_year(t: SocialTables) -> DataFrame:
    """Users, posts, likes and comments given, summed per calendar year of sign-up."""
    years = t.distinct_users.select(F.col("id").alias("user_id"), F.year("created_at").cast("long").alias("signup_year"))
    return engagement_by_attribute(t, years, ["signup_year"])


ENGAGEMENT_BY_SIGNUP_YEAR_SQL = f"""
SELECT CAST(year(u.created_at) AS BIGINT) AS signup_year, CAST(count(*) AS BIGINT) AS users,
  CAST(sum((SELECT count(*) FROM photos p WHERE p.user_id = u.id)) AS BIGINT) AS posts,
  CAST(sum((SELECT count(*) FROM likes l WHERE l.user_id = u.id)) AS BIGINT) AS likes_given,
  CAST(sum((SELECT count(*) FROM comments c WHERE c.user_id = u.id)) AS BIGINT) AS comments_given
FROM {_USERS_SQL} u GROUP BY 1
"""


def engagement_balance(t: SocialTables) -> DataFrame:
    """What each posting user gives against what their photos receive: creator or consumer."""
    counts = user_counts(
        t, ["posts", "likes_given", "comments_given", "likes_received", "comments_received"]
    ).where(F.col("posts") > 0)
    given = F.col("likes_given") + F.col("comments_given")
    received = F.col("likes_received") + F.col("comments_received")
    return counts.select(
        "user_id",
        given.alias("given"),
        received.alias("received"),
        (received - given).alias("balance"),
        F.when(received > given, "creator").when(given > received, "consumer").otherwise("balanced").alias("role"),
    )


ENGAGEMENT_BALANCE_SQL = f"""
WITH c AS (
  SELECT u.id AS user_id,
    CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id)
       + (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS given,
    CAST((SELECT count(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id)
       + (SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT)
       AS received
  FROM {_USERS_SQL} u WHERE EXISTS (SELECT 1 FROM photos p WHERE p.user_id = u.id)
)
SELECT user_id, given, received, received - given AS balance,
  CASE WHEN received > given THEN 'creator' WHEN given > received THEN 'consumer' ELSE 'balanced' END AS role
FROM c
"""


def inactive_users(t: SocialTables) -> DataFrame:
    """Users who never posted, liked, commented or followed anyone (being followed is passive)."""
    actors = (
        t.photos.select(F.col("user_id").alias("id"))
        .unionByName(t.likes.select(F.col("user_id").alias("id")))
        .unionByName(t.comments.select(F.col("user_id").alias("id")))
        .unionByName(t.follows.select(F.col("follower_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return t.distinct_users.select("id", "username", "created_at").join(actors, "id", "left_anti")


INACTIVE_USERS_SQL = f"""
SELECT u.id, u.username, u.created_at FROM {_USERS_SQL} u
WHERE u.id NOT IN (SELECT user_id FROM photos WHERE user_id IS NOT NULL
                   UNION SELECT user_id FROM likes WHERE user_id IS NOT NULL
                   UNION SELECT user_id FROM comments WHERE user_id IS NOT NULL
                   UNION SELECT follower_id FROM follows WHERE follower_id IS NOT NULL)
"""


def new_user_first_week_activity(t: SocialTables, days: int = 7) -> DataFrame:
    """Posts, likes and comments each user made in the ``days`` after signing up.

    Users and actions meet by user and period of ``days`` days (the first days of a user lie in two of them), so that
    the actions of a very active user spread over as many keys as there are periods.
    """
    users = t.distinct_users.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("created_at").alias("signed_up")
    )
    end = F.col("signed_up") + F.make_dt_interval(days=F.lit(days))

    def period(ts: str) -> Column:
        return F.floor(F.unix_date(F.to_date(ts)) / days)

    starts = users.withColumn("period", F.explode(F.array(period("signed_up"), period("signed_up") + 1))).hint("shuffle_hash")

    def early(df: DataFrame, ts: str, name: str) -> DataFrame:
        acts = df.where(F.col(ts).isNotNull() & F.col("user_id").isNotNull())
        acts = acts.select("user_id", F.col(ts).alias("ts"), period(ts).alias("period"))
        joined = acts.join(starts, ["user_id", "period"]).where((F.col("ts") >= F.col("signed_up")) & (F.col("ts") < end))
        return joined.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    out = zero_fill_join(
        users,
        "user_id",
        [
            early(t.photos, "created_dat", "posts"),
            early(t.likes, "created_at", "likes"),
            early(t.comments, "created_at", "comments"),
        ],
    )
    return out.select("user_id", F.col("signed_up").alias("created_at"), "posts", "likes", "comments")


NEW_USER_FIRST_WEEK_ACTIVITY_SQL = f"""
SELECT u.id AS user_id, u.created_at,
  CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id AND p.created_dat >= u.created_at
        AND p.created_dat < u.created_at + INTERVAL 7 DAY) AS BIGINT) AS posts,
  CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id AND l.created_at >= u.created_at
        AND l.created_at < u.created_at + INTERVAL 7 DAY) AS BIGINT) AS likes,
  CAST((SELECT count(*) FROM comments c WHERE c.user_id = u.id AND c.created_at >= u.created_at
        AND c.created_at < u.created_at + INTERVAL 7 DAY) AS BIGINT) AS comments
FROM {_USERS_SQL} u WHERE u.created_at IS NOT NULL
"""


def celebrity_engagement_share(t: SocialTables, k: int = 100) -> DataFrame:
    """The ``k`` users whose photos draw the largest share of all likes and comments."""
    counts = user_counts(t, ["likes_received", "comments_received"]).select(
        "user_id", "username", (F.col("likes_received") + F.col("comments_received")).alias("received")
    )
    head = top_k(counts, k, [F.col("received").desc(), F.col("user_id").asc()])
    # The grand total is a scalar subquery: one value shipped with the plan.
    total = counts.agg(F.sum("received")).scalar()
    return head.select(
        "user_id", "username", "received", half_up_ratio(F.col("received"), total, 6).alias("share")
    )


CELEBRITY_ENGAGEMENT_SHARE_SQL = f"""
WITH r AS (
  SELECT u.id AS user_id, u.username,
    CAST((SELECT count(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id)
       + (SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT)
       AS received
  FROM {_USERS_SQL} u
), t AS (SELECT sum(received) AS total FROM r)
SELECT user_id, username, received, {_half_up_sql('received', 'total', 6)} AS share
FROM r, t ORDER BY received DESC, user_id LIMIT 100
"""


def monthly_rank_all_months(t: SocialTables) -> DataFrame:
    """For every calendar month, rank the users active that month by likes + comments given."""

    def per_month(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(month_start(F.col("created_at")).alias("month"), "user_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    likes = per_month(t.likes, "total_likes")
    comments = per_month(t.comments, "total_comments")
    totals = likes.join(comments, ["month", "user_id"], "full").select(
        "month",
        "user_id",
        F.coalesce("total_likes", F.lit(0)).alias("total_likes"),
        F.coalesce("total_comments", F.lit(0)).alias("total_comments"),
    )
    known = t.distinct_users.select(F.col("id").alias("user_id"))
    totals = totals.join(known, "user_id", "left_semi").withColumn(
        "total_engagement", F.col("total_likes") + F.col("total_comments")
    )
    return rank_descending(totals, "total_engagement", "engagement_rank", partition_by=["month"]).select(
        "month", "user_id", "total_likes", "total_comments", "total_engagement", "engagement_rank"
    )


MONTHLY_RANK_ALL_MONTHS_SQL = f"""
WITH a AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, user_id, 1 AS l, 0 AS c
  FROM likes WHERE created_at IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('month', created_at) AS DATE), user_id, 0, 1 FROM comments WHERE created_at IS NOT NULL
), g AS (
  SELECT month, user_id, CAST(sum(l) AS BIGINT) AS total_likes, CAST(sum(c) AS BIGINT) AS total_comments
  FROM a WHERE user_id IN (SELECT id FROM users) GROUP BY month, user_id
)
SELECT month, user_id, total_likes, total_comments, total_likes + total_comments AS total_engagement,
  CAST(rank() OVER (PARTITION BY month ORDER BY total_likes + total_comments DESC) AS BIGINT) AS engagement_rank
FROM g
"""


def signup_cohort_activity(t: SocialTables) -> DataFrame:
    """Retention by sign-up month: active users of each cohort in each activity month."""
    cohorts = t.distinct_users.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), month_start(F.col("created_at")).alias("cohort_month")
    )
    activity = (
        t.photos.select("user_id", F.col("created_dat").alias("ts"))
        .unionByName(t.likes.select("user_id", F.col("created_at").alias("ts")))
        .unionByName(t.comments.select("user_id", F.col("created_at").alias("ts")))
        .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", month_start(F.col("ts")).alias("activity_month"))
        .distinct()
    )
    active = (
        activity.join(cohorts, "user_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_month").select("cohort_month", "activity_month", "cohort_users", "active_users")


SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH u AS (SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month
           FROM {_USERS_SQL} x WHERE created_at IS NOT NULL),
a AS (
  SELECT user_id, created_dat AS ts FROM photos UNION ALL SELECT user_id, created_at FROM likes
  UNION ALL SELECT user_id, created_at FROM comments
)
SELECT u.cohort_month, CAST(date_trunc('month', a.ts) AS DATE) AS activity_month,
  CAST((SELECT count(*) FROM u u2 WHERE u2.cohort_month = u.cohort_month) AS BIGINT) AS cohort_users,
  CAST(count(DISTINCT u.id) AS BIGINT) AS active_users
FROM u JOIN a ON a.user_id = u.id WHERE a.ts IS NOT NULL GROUP BY 1, 2
"""


def user_engagement_profile(t: SocialTables) -> DataFrame:
    """One row per user with activity given and received, reach and tag use."""
    metrics = [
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
    ]
    return user_counts(t, metrics).select("user_id", "username", *metrics)


USER_ENGAGEMENT_PROFILE_SQL = f"""
SELECT u.id AS user_id, u.username,
  CAST((SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS posts,
  CAST((SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS likes_given,
  CAST((SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS comments_given,
  CAST((SELECT count(DISTINCT photo_id) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS photos_liked,
  CAST((SELECT count(DISTINCT photo_id) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS photos_commented,
  CAST((SELECT count(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT)
    AS likes_received,
  CAST((SELECT count(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT)
    AS comments_received,
  CAST((SELECT count(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS followers,
  CAST((SELECT count(*) FROM follows f WHERE f.follower_id = u.id) AS BIGINT) AS followings,
  CAST((SELECT count(DISTINCT pt.tag_id) FROM photo_tags pt JOIN photos p ON pt.photo_id = p.id
        WHERE p.user_id = u.id) AS BIGINT) AS tags_used
FROM {_USERS_SQL} u
"""


def repeat_commenters(t: SocialTables) -> DataFrame:
    """(user, photo) pairs with two or more comments, with how many and their time span."""
    return (
        t.comments.groupBy("user_id", "photo_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .where(F.col("n") > 1)
    )


REPEAT_COMMENTERS_SQL = """
SELECT user_id, photo_id, CAST(count(*) AS BIGINT) AS n, min(created_at) AS first_at, max(created_at) AS last_at
FROM comments GROUP BY 1, 2 HAVING count(*) > 1
"""


def user_churn_by_month(t: SocialTables) -> DataFrame:
    """Per UTC calendar month: active users, those active again the next month, and the churned rest.

    A user is active in a month with any photos, likes or comments row dated in it; ids
    must be users.  Activity is reduced to distinct (user, month) pairs before the
    next-month lookup, so a prolific account is one row per month.
    """
    known = t.distinct_users.select(F.col("id").alias("user_id"))
    active = (
        t.photos.select("user_id", F.col("created_dat").alias("ts"))
        .unionByName(t.likes.select("user_id", F.col("created_at").alias("ts")))
        .unionByName(t.comments.select("user_id", F.col("created_at").alias("ts")))
        .where(F.col("ts").isNotNull())
        .select("user_id", month_start(F.col("ts")).alias("month"))
        .distinct()
        .join(known, "user_id", "left_semi")
    )
    following = active.select("user_id", F.add_months(F.col("month"), -1).alias("month"), F.lit(1).alias("_again"))
    marked = active.join(following, ["user_id", "month"], "left")
    return marked.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count("_again").alias("retained_next_month"),
        (F.count(F.lit(1)) - F.count("_again")).alias("churned"),
    )


USER_CHURN_BY_MONTH_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM (
    SELECT user_id, created_dat AS ts FROM photos UNION ALL SELECT user_id, created_at FROM likes
    UNION ALL SELECT user_id, created_at FROM comments) x
  WHERE ts IS NOT NULL AND user_id IN (SELECT id FROM users)
)
SELECT month, CAST(count(*) AS BIGINT) AS active_users,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id
        AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))) AS BIGINT) AS retained_next_month,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.user_id = a.user_id
        AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))) AS BIGINT) AS churned
FROM a GROUP BY month
"""
