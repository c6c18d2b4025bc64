"""Whom to engage for a campaign, and which groups of users to address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.numeric import half_up_ratio, half_up_ratio_sql
from socialpulse.functions.text import trimmed_label
from socialpulse.plans.users import engagement_by_attribute
from socialpulse.session import scratch_path
from socialpulse.sources.tables import SocialTables


def influencer_campaign_picks(t: SocialTables, k: int = 10, recounted: int = 100) -> DataFrame:
    """Up to ``k`` posting users chosen one by one, each adding the most followers not yet reached.

    Ties go to the smaller user id, and picking ends when nobody adds a follower.  An audience only
    ever shrinks as followers are reached, so an old count is an upper bound: each step recounts the
    ``recounted`` users with the largest old counts and is done when the best of them beats the next
    bound.  Otherwise all users are counted anew, and the step is repeated on those bounds.
    """
    spark = t.follows.sparkSession
    posting = t.photos.select("user_id").join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi").distinct()
    audiences = (
        t.follows.where("follower_id <> followee_id")
        .select(F.col("followee_id").alias("user_id"), "follower_id")
        .distinct()
        .join(posting, "user_id", "left_semi")
    )
    # In the order of users, so that reading a few audiences skips most of the files; a celebrity's spans several.
    path = scratch_path(spark, "audiences")
    audiences.repartitionByRange("user_id", "follower_id").sortWithinPartitions("user_id").write.parquet(path)
    audiences = spark.read.schema(audiences.schema).parquet(path)

    def new_followers(of: DataFrame, reached_by: list[int]) -> DataFrame:
        reached = audiences.where(F.col("user_id").isin(reached_by)).select("follower_id").distinct()
        return of.join(reached, "follower_id", "left_anti").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))

    def largest(counts: DataFrame) -> list[tuple[int, int]]:
        rows = counts.orderBy(F.desc("n"), "user_id").limit(recounted + 1).collect()
        return [(-row["n"], row["user_id"]) for row in rows]

    picks: list[tuple[int, int, int, int]] = []
    bounds = largest(audiences.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    chosen: list[int] = []
    reach = 0
    exact = True
    while len(picks) < k and bounds:
        if exact:
            best = bounds[0]
        else:
            few = [user for _, user in bounds[:recounted]]
            counts = largest(new_followers(audiences.where(F.col("user_id").isin(few)), chosen))
            best = counts[0] if counts else (0, 0)
            if len(bounds) > recounted and best > bounds[recounted]:
                bounds, exact = largest(new_followers(audiences, chosen)), True
                continue
        if best[0] == 0:
            break
        chosen.append(best[1])
        reach -= best[0]
        picks.append((len(chosen), best[1], -best[0], reach))
        exact = False
    sizes = audiences.where(F.col("user_id").isin(chosen)).groupBy("user_id").agg(F.count(F.lit(1)).alias("followers"))
    picked = spark.createDataFrame(picks, "pick long, user_id long, new_followers long, total_reach long")
    names = t.distinct_users.select(F.col("id").alias("user_id"), "username")
    return (
        names.join(F.broadcast(picked), "user_id")
        .join(sizes, "user_id")
        .select("pick", "user_id", "username", "followers", "new_followers", "total_reach")
    )


def engagement_by_demographics(t: SocialTables, year: int = 2025) -> DataFrame:
    """Users and what they posted, liked and commented, by age group, country and gender.

    ``age_group`` is the age reached in ``year``, rounded down to tens.  Labels are compared without
    surrounding white space and case; missing and empty values form a group of their own.
    """
    age = F.lit(year) - F.col("birth_year")
    attributes = t.user_demographics.select(
        "user_id",
        (age - F.pmod(age, F.lit(10))).alias("age_group"),
        trimmed_label(F.col("country")).alias("country"),
        trimmed_label(F.col("gender")).alias("gender"),
    )
    sums = engagement_by_attribute(t, attributes, ["age_group", "country", "gender"])
    given = F.col("likes_given") + F.col("comments_given")
    return sums.withColumn("engagement_per_user", half_up_ratio(given, F.col("users"), 4))


ENGAGEMENT_BY_DEMOGRAPHICS_SQL = f"""
WITH d AS (
  SELECT user_id, (2025 - birth_year) // 10 * 10 AS age_group,
    nullif(lower(trim(country, E' \\t\\n\\r\\v\\f')), '') AS country, nullif(lower(trim(gender, E' \\t\\n\\r\\v\\f')), '') AS gender
  FROM user_demographics
), c AS (
  SELECT u.id, (SELECT count(*) FROM photos p WHERE p.user_id = u.id) AS posts,
    (SELECT count(*) FROM likes l WHERE l.user_id = u.id) AS likes_given,
    (SELECT count(*) FROM comments c WHERE c.user_id = u.id) AS comments_given
  FROM (SELECT DISTINCT id FROM users) u
), g AS (
  SELECT age_group, country, gender, count(*) AS users, CAST(sum(posts) AS BIGINT) AS posts,
    CAST(sum(likes_given) AS BIGINT) AS likes_given, CAST(sum(comments_given) AS BIGINT) AS comments_given
  FROM c LEFT JOIN d ON d.user_id = c.id GROUP BY 1, 2, 3
)
SELECT *, {half_up_ratio_sql('(likes_given + comments_given)', 'users', 4)} AS engagement_per_user FROM g
"""
