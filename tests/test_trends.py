"""Bursts, topics, suggestions and links on rows in which the right answer was planted or worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from socialpulse.operators import topic_model
from socialpulse.plans import follows, interactions, topics, trends
from tests.network import network, ts

MONDAY = datetime(2024, 1, 1)


def likes_on(photo: int, day: int, n: int) -> list[tuple]:
    return [(user, photo, MONDAY + timedelta(days=day, minutes=user)) for user in range(n)]


def test_planted_burst_is_found_and_quiet_series_is_clean(spark):
    steady = [row for day in range(120) for row in likes_on(10, day, 12 + day % 3)]
    # Photo 11 has no like but on three days: one burst, one day just below ten, one without anything to compare.
    rare = likes_on(11, 60, 10) + likes_on(11, 70, 9) + likes_on(11, 60, 2)
    # A weekly peak is usual for its weekday.
    weekly = [row for week in range(17) for row in likes_on(13, 7 * week + 5, 40)]
    t = network(
        spark,
        likes=steady + likes_on(10, 50, 30) + rare + weekly + [(1, 11, None)],
        photo_tags=[(10, 1), (10, 1), (11, 2), (13, 3)],
    )
    found = {(row["tag_name"], row["day"]): (row["likes"], row["baseline"], row["spread"]) for row in trends.like_bursts(t).collect()}
    assert found == {
        ("sun", date(2024, 2, 20)): (44, 13.0, 1.0),
        ("food", date(2024, 3, 1)): (12, 0.0, 1.0),
    }


def test_a_day_without_others_to_compare_is_no_burst(spark):
    t = network(spark, likes=likes_on(10, 0, 50))
    assert trends.like_bursts(t).count() == 0
    assert trends.like_bursts(network(spark, likes=[])).count() == 0


def test_planted_topics_are_found_again(spark):
    dice = random.Random(3)
    themes = [[f"{name}{i}" for i in range(12)] for name in ("sea", "cake", "bike")]
    texts = ["The " + ", ".join(dice.choices(themes[i % 3], k=12)) + "!" for i in range(900)]
    rows = [(i, text, 1, 10, None) for i, text in enumerate([*texts, None, "", "the and of", "single"])]
    found = topics.comment_topics(network(spark, comments=rows), k=3, terms=8).collect()
    words = {topic: {row["word"] for row in found if row["topic"] == topic} for topic in range(3)}
    kinds = {frozenset(word.rstrip("0123456789") for word in own) for own in words.values()}
    assert kinds == {frozenset({"sea"}), frozenset({"cake"}), frozenset({"bike"})}
    assert sum(row["comments"] for row in found if row["rank"] == 1) == 900
    assert topics.comment_topics(network(spark, comments=[(1, "only once", 1, 10, None)])).count() == 0


def test_texts_inferred_together_get_the_topics_they_get_alone():
    dice = np.random.default_rng(4)
    likely, prior = np.vstack([dice.dirichlet(np.full(30, 0.2), 3).T + 1e-6, np.ones(3)]), np.array([0.5, 0.8, 1.1])
    texts = [dice.integers(0, 30, n).tolist() for n in [1, 9, 2, 2, 40, 7]]
    (cells, present), = topic_model.blocks(pa.array(texts, pa.list_(pa.int32())), 30)
    together, parts = topic_model.infer(cells, present, likely, prior, dice)
    assert sorted(present.sum(axis=0)) == sorted(map(len, texts))
    assert not parts[:, present == 0].any()
    for column, length in enumerate(present.sum(axis=0).astype(int)):
        words, weights = likely[cells[:length, column]], together[:, column]
        assert sorted(cells[:length, column]) in [sorted(text) for text in texts]
        # The weights are where the plain rule for one text no longer changes them.
        theta = np.exp(topic_model.digamma(weights))
        assert np.allclose(prior + theta * (words / (words @ theta)[:, None]).sum(axis=0), weights, atol=5e-3)
        assert np.isclose(weights.sum(), prior.sum() + length)


def test_handles_link_exactly_first(spark, tmp_path):
    t = network(
        spark,
        users=[(1, "Ana", None), (1, "Ana", None), (2, "ANA", None), (3, " bo", None), (4, "cy", None), (5, "cy", None), (6, None, None), (7, "", None)],
        user_interactions=[(i, name, "Like") for i, name in enumerate(["Ana", "ana", "BO\n", "cy", "Cy", "ána", None, "", " "])],
    )
    output = str(tmp_path / "links")
    rows = {row["id"]: (row["user_id"], row["candidates"], row["match"]) for row in interactions.link_interactions(t, output).collect()}
    several, nobody = (None, 2, "ambiguous"), (None, 0, "unknown")
    assert rows == {
        0: (1, 1, "exact"), 1: several, 2: (3, 1, "folded"), 3: several, 4: several, 5: nobody, 6: nobody, 7: (7, 1, "exact"), 8: (7, 1, "folded"),
    }
    assert {row["id"] for row in spark.read.parquet(f"{output}/linked=yes").collect()} == {0, 2, 7, 8}


def test_reactions_count_as_a_followers_from_the_follow_on(spark):
    t = network(spark, follows=[(2, 1, ts("07-08 12:00")), (2, 1, ts("07-20")), (3, 1, ts("07-10")), (4, 1, None), (1, 2, ts("07-09"))])
    rows = {row["user_id"]: tuple(row)[1:] for row in follows.engagement_from_followers(t).collect()}
    # On user 1's photos: user 2 liked and commented before following and commented after, 3 liked and commented after, 4 has no date.
    assert rows[1] == pytest.approx((6, 3, 0.5))
    assert rows[2] == pytest.approx((3, 2, 2 / 3))
    assert rows[3] == (2, 0, 0)
