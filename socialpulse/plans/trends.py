"""Days on which a hashtag drew far more likes than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.sources.tables import SocialTables


def median(values: Column) -> Column:
    """The middle of an array of numbers; the mean of the middle two if there are evenly many."""
    ordered = F.sort_array(values)
    middle = (F.size(values) - 1) / 2
    return (F.get(ordered, F.floor(middle).cast("int")) + F.get(ordered, F.ceil(middle).cast("int"))) / F.lit(2.0)


def daily_tag_likes(t: SocialTables) -> DataFrame:
    """``tag_id, day, likes``: likes by day on the photos of each tag; days without likes are left out.

    Likes are counted per photo and day before they meet the tags, so a viral photo brings one
    row a day to the join.
    """
    dated = t.likes.where(F.col("created_at").isNotNull())
    per_photo = dated.groupBy("photo_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    tagged = per_photo.join(t.photo_tags.select("photo_id", "tag_id").distinct(), "photo_id")
    return tagged.groupBy("tag_id", "day").agg(F.sum("n").alias("likes"))


def like_bursts(t: SocialTables, fewest: int = 10, factor: float = 5.0, weeks: int = 8) -> DataFrame:
    """Days with at least ``fewest`` likes that exceed a tag's usual number by over ``factor`` spreads.

    A day is compared with the same weekday in the ``weeks`` before and after it, so far as they lie
    between the first and the last like of all; days without likes count 0.  ``baseline`` is their median
    and ``spread`` the median distance from it, at least 1: a single earlier burst moves neither.
    """
    first, last = (t.likes.agg(end(F.unix_date(F.to_date("created_at")))).scalar() for end in (F.min, F.max))
    days = daily_tag_likes(t).withColumn("day_number", F.unix_date("day"))
    same_weekday = Window.partitionBy("tag_id", F.pmod("day_number", F.lit(7))).orderBy("day_number")
    liked = F.concat(
        F.collect_list("likes").over(same_weekday.rangeBetween(-7 * weeks, -1)),
        F.collect_list("likes").over(same_weekday.rangeBetween(1, 7 * weeks)),
    )
    before = F.least(F.floor((F.col("day_number") - first) / 7), F.lit(weeks))
    after = F.least(F.floor((last - F.col("day_number")) / 7), F.lit(weeks))
    quiet = F.array_repeat(F.lit(0).cast("long"), (before + after).cast("int") - F.size("liked"))
    judged = (
        days.withColumn("liked", liked)
        .where(F.col("likes") >= fewest)
        .withColumn("usual", F.concat("liked", quiet))
        .where(F.size("usual") > 0)
        .withColumn("baseline", median(F.col("usual")))
        .withColumn("spread", F.greatest(median(F.transform("usual", lambda n: F.abs(n - F.col("baseline")))), F.lit(1.0)))
        .where(F.col("likes") - F.col("baseline") > factor * F.col("spread"))
    )
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    return judged.join(names, "tag_id").select("tag_id", "tag_name", "day", "likes", "baseline", "spread")


LIKE_BURSTS_SQL = """
WITH d AS (
  SELECT tag_id, CAST(created_at AS DATE) AS day, count(*) AS likes
  FROM likes JOIN (SELECT DISTINCT photo_id, tag_id FROM photo_tags) USING (photo_id)
  WHERE created_at IS NOT NULL GROUP BY ALL
),
span AS (SELECT CAST(min(created_at) AS DATE) AS first_day, CAST(max(created_at) AS DATE) AS last_day FROM likes),
other AS (
  SELECT d.tag_id, d.day, d.likes, coalesce(o.likes, 0) AS usual
  FROM d CROSS JOIN span CROSS JOIN range(-8, 9) w(week)
  LEFT JOIN d o ON o.tag_id = d.tag_id AND o.day = d.day + CAST(7 * week AS INTEGER)
  WHERE week <> 0 AND d.day + CAST(7 * week AS INTEGER) BETWEEN first_day AND last_day
),
base AS (SELECT *, median(usual) OVER (PARTITION BY tag_id, day) AS baseline FROM other),
judged AS (
  SELECT tag_id, day, likes, baseline, greatest(median(abs(usual - baseline)), 1.0) AS spread
  FROM base GROUP BY ALL
)
SELECT tag_id, tag_name, day, likes, CAST(baseline AS DOUBLE) AS baseline, CAST(spread AS DOUBLE) AS spread
FROM judged JOIN tags ON tags.id = tag_id WHERE likes >= 10 AND likes - baseline > 5 * spread
"""
