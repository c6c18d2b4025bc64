"""Distributed rank, per-group top-k and consecutive ids against direct computations."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from socialpulse.operators.ranking import rank_descending
from socialpulse.operators.topk import top_k_per_group


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5000)), min_size=1, max_size=300))
def test_rank_descending_counts_higher_scores(spark, rows):
    df = spark.createDataFrame([(i, g, s) for i, (g, s) in enumerate(rows)], "id bigint, g bigint, score bigint")
    got = {r["id"]: r["rk"] for r in rank_descending(df, "score", "rk", partition_by=["g"]).collect()}
    for i, (g, s) in enumerate(rows):
        assert got[i] == 1 + sum(1 for g2, s2 in rows if g2 == g and s2 > s)


def test_rank_descending_global_with_doubles(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0.0, 0.5, 1.25, 3.0, 1e6]) * rng.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, score double")
    got = {r["id"]: r["rk"] for r in rank_descending(df, "score", "rk").collect()}
    assert all(got[i] == 1 + sum(1 for _, s2 in rows if s2 > s) for i, s in rows)


def test_top_k_per_group_is_exact(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 3), f"w{rng.randint(1, 200)}", rng.randint(1, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g bigint, word string, n bigint").groupBy("g", "word").agg(F.sum("n").alias("n"))
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("word").asc()], 5, spread_by=F.col("word"), spread=7)
    got = sorted((r["g"], r["rank"], r["word"]) for r in got.collect())
    totals = {}
    for g, w, n in rows:
        totals[(g, w)] = totals.get((g, w), 0) + n
    expected = []
    for g in sorted({g for g, _ in totals}):
        words = sorted(((-n, w) for (g2, w), n in totals.items() if g2 == g))[:5]
        expected += [(g, i + 1, w) for i, (_, w) in enumerate(words)]
    assert got == sorted(expected)
