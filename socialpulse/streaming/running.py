"""Running engagement counters over the likes, comments and follows streams.

Each job reads its tables as file streams, keeps its aggregate in the state store
(checkpointed with the offsets), and writes every micro-batch's output to its own
``batch=<id>`` folder of the sink.  A micro-batch that is replayed after a failure
overwrites its own folder, so a restart from the checkpoint never counts a row twice.
The current state of a counter is the latest row per key across batch folders
(:func:`latest_state`); an append-only job's result is the union of its folders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.functions.calendar import seconds_between
from socialpulse.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class StreamSource:
    """Parquet files of one table arriving in ``folder``; ``pattern`` selects them by name."""

    table: str
    folder: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[self.table])
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.pattern and is_folder(spark, f"{self.folder}/{self.pattern}"):
            return reader.parquet(f"{self.folder}/{self.pattern}")
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        return reader.parquet(self.folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system holds it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def table_source(location: str, table: str, max_files_per_trigger: int | None = None) -> StreamSource:
    """The stream of ``location/<table>.parquet`` (a folder of part files or a single file)."""
    return StreamSource(table, location, f"{table}.parquet", max_files_per_trigger)


#: Partitions of the state of hourly windows: with a lateness bound only the last few are open.
WINDOW_PARTITIONS = 4


def _write_batches(sink: str, reduce: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def run_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str,
    reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    state_partitions: int | None = None,
) -> None:
    """Process everything available now, then stop; rerunning resumes from ``checkpoint``.

    ``reduce`` is applied to every micro-batch before it is written.  A new stream keeps its state in
    ``state_partitions`` partitions (default: the session's shuffle partitions); each is a task of every micro-batch.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(_write_batches(sink, reduce))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf, setting = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(setting)
    try:
        # A stream copies the session's settings when it starts.
        conf.set(setting, state_partitions or usual)
        query = writer.start()
    finally:
        conf.set(setting, usual)
    query.awaitTermination()


def _sink_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(sink)


def latest_state(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row per key over all batch folders of an update-mode sink."""
    rows = _sink_rows(spark, sink, schema)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def appended_rows(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Every row of an append-mode sink."""
    return _sink_rows(spark, sink, schema).drop("batch")


def _per_key_counts(parts: list[tuple[DataFrame, str, str]], names: list[str]) -> DataFrame:
    """Union of ``(stream, key column, counter name)`` as one row per event, summed per key."""
    events = None
    for stream, key, counter in parts:
        part = stream.select(F.col(key).alias("key"), *[F.lit(1 if n == counter else 0).alias(n) for n in names])
        events = part if events is None else events.unionByName(part)
    return events.groupBy("key").agg(*[F.sum(n).cast("long").alias(n) for n in names])


def stream_user_activity(
    spark: SparkSession, likes: StreamSource, comments: StreamSource, sink: str, checkpoint: str
) -> DataFrame:
    """Running likes and comments given per user; returns the state after all rows arrived."""
    counts = _per_key_counts(
        [(likes.read(spark), "user_id", "likes"), (comments.read(spark), "user_id", "comments")], ["likes", "comments"]
    ).withColumnRenamed("key", "user_id")
    run_stream(counts, sink, checkpoint, "update")
    return latest_state(spark, sink, ["user_id"], "user_id bigint, likes bigint, comments bigint")


def stream_photo_engagement(
    spark: SparkSession, likes: StreamSource, comments: StreamSource, sink: str, checkpoint: str
) -> DataFrame:
    """Running likes and comments per photo; returns the state after all rows arrived."""
    counts = _per_key_counts(
        [(likes.read(spark), "photo_id", "likes"), (comments.read(spark), "photo_id", "comments")],
        ["likes", "comments"],
    ).withColumnRenamed("key", "photo_id")
    run_stream(counts, sink, checkpoint, "update")
    return latest_state(spark, sink, ["photo_id"], "photo_id bigint, likes bigint, comments bigint")


def stream_follower_counts(spark: SparkSession, follows: StreamSource, sink: str, checkpoint: str) -> DataFrame:
    """Running followers and followings per user id from the follows stream."""
    edges = follows.read(spark)
    counts = _per_key_counts(
        [(edges, "followee_id", "followers"), (edges, "follower_id", "followings")], ["followers", "followings"]
    ).withColumnRenamed("key", "user_id")
    run_stream(counts, sink, checkpoint, "update")
    return latest_state(spark, sink, ["user_id"], "user_id bigint, followers bigint, followings bigint")


def stream_hourly_likes(
    spark: SparkSession, likes: StreamSource, sink: str, checkpoint: str, lateness: str | None = None
) -> DataFrame:
    """Likes per event-time hour [h, h + 1 hour).

    Without ``lateness`` every window stays open, so a late row is still counted in its
    own hour.  With a ``lateness`` bound (such as ``'1 day'``) the watermark trails the
    latest event time by that much: windows that end behind it are closed and leave the
    state, and a row is dropped when it is older than the watermark reached by the
    previous micro-batch.  The few open windows then stay in few partitions, so that many small
    micro-batches do not run hundreds of empty tasks each.
    """
    stream = likes.read(spark).where(F.col("created_at").isNotNull())
    event_time = "created_at"
    if lateness:
        # Watermarks need a zoned timestamp; the stored UTC wall time is read in the UTC session zone.
        stream = stream.withColumn("event_time", F.col("created_at").cast("timestamp"))
        stream = stream.withWatermark("event_time", lateness)
        event_time = "event_time"
    counts = stream.groupBy(F.window(event_time, "1 hour")).agg(F.count(F.lit(1)).alias("likes"))
    counts = counts.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "likes")
    run_stream(counts, sink, checkpoint, "update", state_partitions=WINDOW_PARTITIONS if lateness else None)
    return latest_state(spark, sink, ["window_start"], "window_start timestamp_ntz, likes bigint")


def stream_dedup_likes(spark: SparkSession, likes: StreamSource, sink: str, checkpoint: str) -> DataFrame:
    """One row per (user, photo) pair, each pair emitted once across batches and restarts."""
    stream = likes.read(spark).dropDuplicates(["user_id", "photo_id"])
    run_stream(stream, sink, checkpoint, "append")
    return appended_rows(spark, sink, "user_id bigint, photo_id bigint, created_at timestamp_ntz")


def _earliest_reactions(rows: DataFrame) -> DataFrame:
    """The first reaction of each photo in ``rows``: a like before a comment of the same time, then the smaller user."""
    first = F.struct("reacted_at", (F.col("reaction") == "comment").alias("later"), "user_id", "reaction", "owner_id", "created_dat")
    earliest = rows.groupBy("photo_id").agg(F.min(first).alias("first"))
    return earliest.select("photo_id", *(f"first.{name}" for name in ("owner_id", "reaction", "user_id", "reacted_at", "created_dat")))


def stream_first_reaction(
    spark: SparkSession,
    photos: StreamSource,
    likes: StreamSource,
    comments: StreamSource,
    sink: str,
    checkpoint: str,
    lateness: str | None = None,
) -> DataFrame:
    """The first like or comment within 24 hours of posting, per photo, from three streams joined by time.

    Photos and reactions meet by photo and calendar day, so that a viral photo's reactions spread over
    as many keys as it has days.  Each micro-batch writes the earliest reaction it found per photo; the earliest of all
    batches counts, so the order of arrival changes nothing.  Without ``lateness`` every row is kept to
    meet those still to come; with a bound (such as ``'30 days'``) rows leave the state once nothing so
    late is awaited, and later ones are dropped.
    """

    def timed(stream: DataFrame, time: str, name: str) -> DataFrame:
        if not lateness:
            return stream
        # Watermarks need a zoned timestamp; the stored UTC wall time is read in the UTC session zone.
        return stream.withColumn(name, F.col(time).cast("timestamp")).withWatermark(name, lateness)

    def day(time: str) -> Column:
        # Declared never null in every micro-batch: state written under one schema is not read under another.
        return F.coalesce(F.unix_date(F.to_date(time)), F.lit(0))

    posted = photos.read(spark).where(F.col("created_dat").isNotNull())
    posted = posted.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id"), "created_dat")
    posted = timed(posted, "created_dat", "posted_time")
    posted = posted.withColumn("day", F.explode(F.array(day("created_dat"), day("created_dat") + 1)))
    reactions = None
    for source, kind in ((likes, "like"), (comments, "comment")):
        part = source.read(spark).select("photo_id", "user_id", F.col("created_at").alias("reacted_at"), F.lit(kind).alias("reaction"))
        reactions = part if reactions is None else reactions.unionByName(part)
    reactions = timed(reactions.where(F.col("reacted_at").isNotNull()), "reacted_at", "reaction_time")
    reactions = reactions.withColumn("day", day("reacted_at"))
    start, end = ("posted_time", "reaction_time") if lateness else ("created_dat", "reacted_at")
    in_time = F.expr(f"{end} >= {start} AND {end} < {start} + INTERVAL 24 HOURS")
    joined = posted.join(
        reactions.withColumnsRenamed({"photo_id": "reacted_photo", "day": "reacted_day"}),
        (F.col("photo_id") == F.col("reacted_photo")) & (F.col("day") == F.col("reacted_day")) & in_time,
    ).select("photo_id", "owner_id", "reaction", "user_id", "reacted_at", "created_dat")
    run_stream(joined, sink, checkpoint, "append", _earliest_reactions)
    schema = "photo_id bigint, owner_id bigint, reaction string, user_id bigint, reacted_at timestamp_ntz, created_dat timestamp_ntz"
    waited = F.floor(seconds_between(F.col("created_dat"), F.col("reacted_at"))).cast("long")
    return _earliest_reactions(appended_rows(spark, sink, schema)).withColumn("wait_seconds", waited).drop("created_dat")


# Final states stated in DuckDB over the whole tables, for the tests.
STREAM_USER_ACTIVITY_SQL = """
SELECT user_id, CAST(sum(l) AS BIGINT) AS likes, CAST(sum(c) AS BIGINT) AS comments FROM (
  SELECT user_id, 1 AS l, 0 AS c FROM likes UNION ALL SELECT user_id, 0, 1 FROM comments) GROUP BY user_id
"""

STREAM_PHOTO_ENGAGEMENT_SQL = """
SELECT photo_id, CAST(sum(l) AS BIGINT) AS likes, CAST(sum(c) AS BIGINT) AS comments FROM (
  SELECT photo_id, 1 AS l, 0 AS c FROM likes UNION ALL SELECT photo_id, 0, 1 FROM comments) GROUP BY photo_id
"""

STREAM_FOLLOWER_COUNTS_SQL = """
SELECT user_id, CAST(sum(a) AS BIGINT) AS followers, CAST(sum(b) AS BIGINT) AS followings FROM (
  SELECT followee_id AS user_id, 1 AS a, 0 AS b FROM follows
  UNION ALL SELECT follower_id, 0, 1 FROM follows) GROUP BY user_id
"""

STREAM_HOURLY_LIKES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, CAST(count(*) AS BIGINT) AS likes
FROM likes WHERE created_at IS NOT NULL GROUP BY 1
"""

STREAM_FIRST_REACTION_SQL = """
WITH r AS (
  SELECT photo_id, user_id, created_at, 'like' AS reaction FROM likes
  UNION ALL SELECT photo_id, user_id, created_at, 'comment' FROM comments
)
SELECT p.id AS photo_id, p.user_id AS owner_id, r.reaction, r.user_id, r.created_at AS reacted_at,
  CAST(floor((epoch_us(r.created_at) - epoch_us(p.created_dat)) / 1000000) AS BIGINT) AS wait_seconds
FROM photos p JOIN r ON r.photo_id = p.id
  AND r.created_at >= p.created_dat AND r.created_at < p.created_dat + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY r.created_at, r.reaction DESC, r.user_id) = 1
"""
