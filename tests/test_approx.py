"""Sketch-based queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from socialpulse.functions.text import word_occurrences
from socialpulse.plans import hashtags, keywords, photos
from socialpulse.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_distinct_likers_within_five_percent(t):
    exact = {r[0]: r[1] for r in t.likes.groupBy("photo_id").agg(F.count_distinct("user_id")).collect()}
    got = {r[0]: r[1] for r in photos.approx_distinct_likers_per_photo(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_daily_active_users_within_five_percent(t):
    both = t.likes.select("user_id", "created_at").unionByName(t.comments.select("user_id", "created_at"))
    exact = {
        r[0]: r[1]
        for r in both.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at"))
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    got = {r[0]: r[1] for r in photos.approx_daily_active_users(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_engagers_per_tag_within_five_percent(t):
    links = t.photo_tags.join(t.tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
    reactions = t.likes.select("photo_id", "user_id").unionByName(t.comments.select("photo_id", "user_id"))
    exact = {
        r[0]: r[1]
        for r in links.join(reactions, "photo_id")
        .groupBy("tag_id", "tag_name")
        .agg(F.count_distinct("user_id"))
        .select("tag_name", "count(DISTINCT user_id)")
        .collect()
    }
    got = {r[0]: r[1] for r in hashtags.approx_distinct_engagers_per_tag(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_like_quantiles_within_rank_band(t):
    counts = sorted(r["likes"] for r in photos.photo_engagement_profile(t).select("likes").collect())
    n = len(counts)
    for row in photos.approx_like_count_quantiles(t).collect():
        target = row["q"] * n
        ranks = [i + 1 for i, v in enumerate(counts) if v == row["likes"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_frequent_keywords_cover_the_heavy_hitters(t):
    counts = {r[0]: r[1] for r in word_occurrences(t.comments).groupBy("word").count().collect()}
    total = sum(counts.values())
    got = {r["word"]: r["n"] for r in keywords.approx_top_keywords(t).collect()}
    assert {w for w, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.005 * total and abs(n - counts[w]) <= 0.001 * total for w, n in got.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tag_audience_overlap_matches_exact_sets(spark, scale):
    import pyarrow.parquet as pq

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)

    def table(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pandas()

    tags = table("tags")
    names = {}
    for tag_id, tag_name in zip(tags["id"], tags["tag_name"]):
        names.setdefault(tag_id, set()).add(tag_name)
    links = table("photo_tags").dropna(subset=["photo_id"]).drop_duplicates()
    engaged = {}
    for frame in (table("likes"), table("comments")):
        frame = frame.dropna(subset=["photo_id", "user_id"])
        for photo, user in zip(frame["photo_id"], frame["user_id"]):
            engaged.setdefault(int(photo), set()).add(int(user))
    audience = {}
    for photo, tag in zip(links["photo_id"], links["tag_id"]):
        if tag in names and int(photo) in engaged:
            for name in names[tag]:
                audience.setdefault((int(tag), name), set()).update(engaged[int(photo)])
    k = 20
    top = sorted(audience, key=lambda key: (-len(audience[key]), key[0]))[:k]
    expected = {}
    for i, x in enumerate(top):
        for y in top[i + 1 :]:
            shared = len(audience[x] & audience[y])
            expected[(x[1], y[1])] = (len(audience[x]), len(audience[y]), shared, shared / len(audience[x] | audience[y]))
    got = {
        (r["tag_a"], r["tag_b"]): (r["audience_a"], r["audience_b"], r["shared_audience"], r["jaccard"])
        for r in hashtags.tag_audience_overlap(load_tables(spark, folder), k=k).collect()
    }
    assert len(expected) == k * (k - 1) // 2
    assert set(got) == set(expected)
    for key, want in expected.items():
        for g, e in zip(got[key], want):
            assert abs(g - e) <= max(0.02 * e, 1.0 if e >= 1 else 0.02)
