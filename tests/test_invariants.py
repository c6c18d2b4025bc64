"""Totals that must agree however the analyses slice them, and independence from partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from socialpulse.plans import users
from socialpulse.sources.tables import SocialTables, load_tables


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_given_and_received_likes_sum_to_the_likes_of_known_parties(t):
    profile = users.user_engagement_profile(t).agg(F.sum("likes_given"), F.sum("likes_received")).first()
    known_users = t.distinct_users.select(F.col("id").alias("user_id"))
    given = t.likes.join(known_users, "user_id", "left_semi").count()
    owners = t.photos.join(known_users, "user_id", "left_semi").select(F.col("id").alias("photo_id"))
    received = t.likes.join(owners, "photo_id", "left_semi").count()
    assert (profile[0], profile[1]) == (given, received)


def test_followers_and_followings_match_edges_between_known_users(t):
    counts = users.follower_counts(t).agg(F.sum("followers_count"), F.sum("followings_count")).first()
    known = t.distinct_users.select("id")
    followers = t.follows.join(known.withColumnRenamed("id", "followee_id"), "followee_id", "left_semi").count()
    followings = t.follows.join(known.withColumnRenamed("id", "follower_id"), "follower_id", "left_semi").count()
    assert (counts[0], counts[1]) == (followers, followings)


def test_repartitioned_input_gives_the_same_ranks(t):
    shuffled = SocialTables.from_frames(**{n: t.table(n).repartition(13) for n in ("users", "photos", "likes", "comments")})
    a = sorted(tuple(r) for r in users.monthly_engagement_rank(t).collect())
    b = sorted(tuple(r) for r in users.monthly_engagement_rank(shuffled).collect())
    assert a == b
