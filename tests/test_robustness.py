"""Results that must not depend on the session's zone, row order, file layout or step limits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from socialpulse.operators.graph import connected_components, pagerank
from socialpulse.streaming.running import table_source


def test_long_chain_is_one_component(spark):
    chain = [1, *range(130, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in chain], "node long")
    assert {row["label"] for row in connected_components(nodes, edges).collect()} == {1}


def test_pagerank_short_of_convergence_fails(spark):
    edges = spark.createDataFrame([(i, (i * 7 + 1) % 50) for i in range(50)] + [(i, 0) for i in range(1, 40)], "src long, dst long")
    nodes = spark.range(50).select(F.col("id").alias("node"))
    with pytest.raises(RuntimeError, match="max_iterations=6"):
        pagerank(nodes, edges.distinct().where("src <> dst"), tolerance=1e-12, max_iterations=6)


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_tables_stored_as_folders(spark, tmp_path, files):
    rows = spark.range(30).select(
        F.col("id").alias("user_id"), F.col("id").alias("photo_id"), F.lit(None).cast("timestamp_ntz").alias("created_at")
    )
    rows.repartition(files).write.parquet(str(tmp_path / "likes.parquet"))
    stream = table_source(str(tmp_path), "likes").read(spark)
    name = f"likes_{files}"
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(name).count() == 30
