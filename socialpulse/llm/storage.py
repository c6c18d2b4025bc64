"""Files of our own formats in the shared folder, written and read by Spark tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from socialpulse.session import scratch_path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system behind ``path`` (local, HDFS, S3, GCS, ...) and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """A fresh file name in ``folder``, with its file system and the path in it.

    Every attempt of a task writes a file of its own; only the files that the successful
    attempt reports are ever read, so a lost executor leaves no half-written data behind.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = open_store(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, store, inner


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the shared folder and read back, its lineage cut."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str, columns: str) -> DataFrame:
    """The table ``name`` stored under ``root``, of which only ``columns`` (a DDL list) are read."""
    return spark.read.schema(columns).parquet(f"{root.rstrip('/')}/{name}.parquet")
