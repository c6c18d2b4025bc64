"""Streams fed file by file: restarts count no row twice, and the watermark drops late rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from socialpulse.streaming import running
from tests.network import ts

LIKES = pa.schema([("user_id", pa.int64()), ("photo_id", pa.int64()), ("created_at", pa.timestamp("us"))])
COMMENTS = pa.schema(
    [("id", pa.int64()), ("comment_text", pa.string()), ("user_id", pa.int64()), ("photo_id", pa.int64()),
     ("created_at", pa.timestamp("us"))]
)


def _drop_file(spark, folder, name, rows, schema=LIKES):
    """Write one arriving file; later files get later modification times."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}.parquet"
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)
    stamp = 1_700_000_000 + len(os.listdir(folder))
    os.utime(path, (stamp, stamp))


def _source(folder):
    return running.StreamSource("likes", folder, "*.parquet", max_files_per_trigger=1)


def test_restart_counts_each_row_once(spark, tmp_path):
    incoming, sink, checkpoint = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _drop_file(spark, incoming, "b1", [(1, 10, ts("01-01 10:00")), (1, 11, ts("01-01 10:10")), (2, 10, None)])
    empty = str(tmp_path / "comments")
    _drop_file(spark, empty, "c0", [(1, "hi", 2, 10, ts("01-01"))], COMMENTS)
    comments = running.StreamSource("comments", empty, "*.parquet")
    first = {r["user_id"]: r["likes"] for r in running.stream_user_activity(spark, _source(incoming), comments, sink, checkpoint).collect()}
    assert first == {1: 2, 2: 1}
    again = {r["user_id"]: r["likes"] for r in running.stream_user_activity(spark, _source(incoming), comments, sink, checkpoint).collect()}
    assert again == first
    _drop_file(spark, incoming, "b2", [(1, 12, ts("01-02 09:00")), (3, 10, ts("01-02 09:30"))])
    after = {r["user_id"]: r["likes"] for r in running.stream_user_activity(spark, _source(incoming), comments, sink, checkpoint).collect()}
    assert after == {1: 3, 2: 1, 3: 1}


def test_dedup_emits_each_pair_once_across_restarts(spark, tmp_path):
    incoming, sink, checkpoint = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _drop_file(spark, incoming, "b1", [(1, 10, ts("01-01")), (1, 10, ts("01-02")), (2, 10, None)])
    running.stream_dedup_likes(spark, _source(incoming), sink, checkpoint)
    _drop_file(spark, incoming, "b2", [(1, 10, ts("01-03")), (2, 11, ts("01-03"))])
    rows = running.stream_dedup_likes(spark, _source(incoming), sink, checkpoint).collect()
    assert sorted((r["user_id"], r["photo_id"]) for r in rows) == [(1, 10), (2, 10), (2, 11)]


def test_late_rows_kept_without_bound_and_dropped_with_one(spark, tmp_path):
    incoming = str(tmp_path / "in")
    _drop_file(spark, incoming, "b1", [(1, 10, ts("01-10 10:05"))])
    _drop_file(spark, incoming, "b2", [(2, 10, ts("01-12 08:00"))])
    _drop_file(spark, incoming, "b3", [(5, 10, ts("01-12 08:30"))])
    _drop_file(spark, incoming, "b4", [(3, 10, ts("01-10 10:30")), (4, 10, ts("01-11 23:00"))])
    open_windows = running.stream_hourly_likes(spark, _source(incoming), str(tmp_path / "s1"), str(tmp_path / "c1"))
    assert {r["window_start"]: r["likes"] for r in open_windows.collect()} == {
        ts("01-10 10:00"): 2,
        ts("01-12 08:00"): 2,
        ts("01-11 23:00"): 1,
    }
    bounded = running.stream_hourly_likes(
        spark, _source(incoming), str(tmp_path / "s2"), str(tmp_path / "c2"), lateness="1 day"
    )
    assert {r["window_start"]: r["likes"] for r in bounded.collect()} == {
        ts("01-10 10:00"): 1,
        ts("01-12 08:00"): 2,
        ts("01-11 23:00"): 1,
    }


def test_first_reaction_is_the_same_in_any_order_and_after_a_restart(spark, tmp_path):
    photo_schema = pa.schema([("id", pa.int64()), ("image_url", pa.string()), ("user_id", pa.int64()), ("created_dat", pa.timestamp("us"))])
    photos = [(10, "https://example.com/p", 1, ts("01-01 23:00")), (11, "https://example.com/p", 1, None), (12, "https://example.com/p", 2, ts("01-05"))]
    early = [(3, 10, ts("01-02 08:00:09")), (4, 10, ts("01-01 22:59")), (5, 11, ts("01-01")), (5, 12, ts("01-06"))]
    late = [(6, 10, ts("01-02 07:00:05")), (2, 12, ts("01-05 00:00"))]
    comments = [(1, "hi", 1, 10, ts("01-02 07:00:05")), (2, "hi", 1, 12, ts("01-05 00:00"))]

    def source(table):
        return running.StreamSource(table, str(tmp_path / table), "*.parquet", max_files_per_trigger=1)

    def result():
        streams = (source(table) for table in ("photos", "likes", "comments"))
        rows = running.stream_first_reaction(spark, *streams, str(tmp_path / "sink"), str(tmp_path / "ck"), lateness).collect()
        return {row["photo_id"]: tuple(row)[1:] for row in rows}

    lateness = None
    _drop_file(spark, str(tmp_path / "likes"), "b1", early)
    _drop_file(spark, str(tmp_path / "comments"), "b1", comments[:1], COMMENTS)
    _drop_file(spark, str(tmp_path / "photos"), "b1", photos[1:], photo_schema)
    assert result() == {}
    _drop_file(spark, str(tmp_path / "photos"), "b2", photos[:1], photo_schema)
    assert result() == {10: (1, "comment", 1, ts("01-02 07:00:05"), 28805)}
    _drop_file(spark, str(tmp_path / "likes"), "b2", late)
    _drop_file(spark, str(tmp_path / "comments"), "b2", comments[1:], COMMENTS)
    final = {10: (1, "like", 6, ts("01-02 07:00:05"), 28805), 12: (2, "like", 2, ts("01-05 00:00"), 0)}
    assert result() == final and result() == final


def test_bounded_windows_keep_their_state_in_few_partitions(spark, tmp_path):
    incoming, sink, checkpoint = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _drop_file(spark, incoming, "b1", [(1, 10, ts("01-01 10:00")), (2, 10, ts("01-01 10:30"))])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    rows = running.stream_hourly_likes(spark, _source(incoming), sink, checkpoint, lateness="1 day").collect()
    assert [row["likes"] for row in rows] == [2]
    partitions = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
    assert len(partitions) == running.WINDOW_PARTITIONS < int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
