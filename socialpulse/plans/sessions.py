"""Like sessions: bursts of a user's likes separated by idle gaps.

A session is a maximal run of one user's like times in which consecutive times are at
most ``gap`` apart.  Sorting each user's whole history in one task would put an account
holding a large share of all likes on a single executor, so sessions are built in two
levels:

1. likes are collapsed to one row per (user, instant) and sessionised within
   (user, hour) chunks, each sorted independently;
2. only the first and the last session of a chunk can continue across a chunk boundary,
   so those boundary sessions (at most two per user and hour: bounded by the time
   span, not by the number of likes) are chained per user, and every chained piece takes
   the start of its chain as its session key.

Pieces are then summed per (user, session key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.calendar import hour_start, seconds_between
from socialpulse.sources.tables import SocialTables


def like_sessions(t: SocialTables, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, likes, duration_seconds`` for every session."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    instants = (
        t.likes.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("created_at").alias("ts"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("chunk", hour_start(F.col("ts")))
    )
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("ts")
    marked = instants.withColumn(
        "_new", F.when(F.lag("ts").over(in_chunk).isNull() | (F.col("ts") > F.lag("ts").over(in_chunk) + gap), 1).otherwise(0)
    ).withColumn("piece", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = marked.groupBy("user_id", "chunk", "piece").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.sum("n").alias("likes")
    )
    last_piece = Window.partitionBy("user_id", "chunk")
    pieces = pieces.withColumn("_last", F.max("piece").over(last_piece))
    boundary = pieces.where((F.col("piece") == 1) | (F.col("piece") == F.col("_last"))).select(
        "user_id", "chunk", "piece", "start", "end"
    )
    along_user = Window.partitionBy("user_id").orderBy("start")
    chained = boundary.withColumn(
        "_new", F.when(F.lag("end").over(along_user).isNull() | (F.col("start") > F.lag("end").over(along_user) + gap), 1).otherwise(0)
    ).withColumn("_chain", F.sum("_new").over(along_user.rowsBetween(Window.unboundedPreceding, 0)))
    keys = chained.withColumn("key", F.min("start").over(Window.partitionBy("user_id", "_chain"))).select(
        "user_id", "chunk", "piece", "key"
    )
    keyed = pieces.join(keys, ["user_id", "chunk", "piece"], "left").withColumn("key", F.coalesce("key", "start"))
    sessions = keyed.groupBy("user_id", "key").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("likes").alias("likes")
    )
    seconds = seconds_between(F.col("session_start"), F.col("session_end"))
    return sessions.select(
        "user_id", "session_start", "session_end", "likes", F.floor(seconds).cast("long").alias("duration_seconds")
    )


LIKE_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, created_at AS ts, count(*) AS n FROM likes
  WHERE created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(n) AS BIGINT) AS likes,
  CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000) AS BIGINT) AS duration_seconds
FROM g GROUP BY user_id, sid
"""
