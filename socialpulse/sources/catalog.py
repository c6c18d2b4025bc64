"""Publishing the social tables in a catalog database, where reports read them by name."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.sources.loading import align_to_schema, default_timestamps
from socialpulse.sources.schemas import SCHEMAS, TIME_COLUMN


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, load_time: str) -> None:
    """Publish ``tables`` (name to rows) in the catalog's ``database`` under their declared types.

    An omitted timestamp column is filled with ``load_time``; supplied times are rounded half up to
    whole seconds and explicit nulls stay null.  Every run writes a table's rows to a new folder and
    then points the table at it: readers see the old rows or the new ones, never a mix, and a
    rerun, also one after a stop, leaves the same tables.  Folders of earlier runs stay for readers that
    are still on them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    for name, rows in tables.items():
        column = TIME_COLUMN[name]
        rows = default_timestamps(rows, column, load_time) if column else rows
        folder = f"{home}/{name}-{uuid.uuid4().hex[:12]}"
        align_to_schema(rows, SCHEMAS[name]).write.parquet(folder)
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=folder, source="parquet", schema=SCHEMAS[name])


def published_times(spark: SparkSession, database: str) -> DataFrame:
    """Rows of every social table in ``database``, read by name, and the range of its timestamps.

    Tables without a timestamp column have null for all about times.
    """
    parts = []
    for name, column in TIME_COLUMN.items():
        at = F.col(column) if column else F.lit(None).cast("timestamp_ntz")
        parts.append(
            spark.table(f"`{database}`.`{name}`").agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                (F.count_if(at.isNull()) if column else F.lit(None).cast("long")).alias("null_times"),
                F.min(at).alias("first_time"),
                F.max(at).alias("last_time"),
            )
        )
    return reduce(DataFrame.unionAll, parts)
