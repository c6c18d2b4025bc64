"""Campaign picks, demographics, triangles, hashtag sets and copied comments, by hand and by brute force."""

from __future__ import annotations

import re

import pytest

from socialpulse.plans import campaigns, follows, hashtags
from socialpulse.sources.schemas import ATTRIBUTE_SCHEMAS, SCHEMAS
from socialpulse.sources.tables import SocialTables, load_tables
from tests.conftest import data_root, duck
from tests.network import network


def greedy_picks(folder: str, k: int) -> list[tuple]:
    """One pick after another, each by counting every audience anew."""
    rows = duck(folder).execute(
        "SELECT DISTINCT followee_id, follower_id FROM follows WHERE followee_id <> follower_id "
        "AND followee_id IN (SELECT user_id FROM photos) AND followee_id IN (SELECT id FROM users)"
    )
    audiences: dict[int, set[int]] = {}
    for user, follower in rows.fetchall():
        audiences.setdefault(user, set()).add(follower)
    reached: set[int] = set()
    picks = []
    while len(picks) < k:
        fresh, user = min((-len(audience - reached), user) for user, audience in audiences.items())
        if fresh == 0:
            break
        reached |= audiences[user]
        picks.append((len(picks) + 1, user, len(audiences[user]), -fresh, len(reached)))
    return picks


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("recounted", [1, 100])
def test_picks_equal_plain_greedy(spark, scale, recounted):
    folder = f"{data_root()}/{scale}"
    found = campaigns.influencer_campaign_picks(load_tables(spark, folder), recounted=recounted)
    rows = found.select("pick", "user_id", "followers", "new_followers", "total_reach").collect()
    assert sorted(map(tuple, rows)) == greedy_picks(folder, 10)


def test_picks_end_when_nobody_adds_a_follower(spark):
    # User 2's only follower already follows user 1; user 4 has not posted, user 3 has no followers.
    t = network(spark, follows=[(2, 1, None), (3, 1, None), (3, 2, None), (1, 1, None), (9, 4, None), (3, 1, None)])
    assert [tuple(row) for row in campaigns.influencer_campaign_picks(t).collect()] == [(1, 1, "ana", 2, 2, 2)]
    assert campaigns.influencer_campaign_picks(network(spark, follows=[])).count() == 0


def test_demographics_by_hand(spark):
    people = [(1, 1998, " US\n", "Female"), (2, 2005, "us", "female "), (3, 1995, "us", "FEMALE"), (4, None, " ", ""), (99, 1990, "fr", "male")]
    frames = {name: network(spark).table(name) for name in SCHEMAS}
    frames["user_demographics"] = spark.createDataFrame(people, ATTRIBUTE_SCHEMAS["user_demographics"])
    found = campaigns.engagement_by_demographics(SocialTables.from_frames(**frames))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        (20, "us", "female", 2, 3, 3, 3, 3.0),
        (30, "us", "female", 1, 1, 1, 2, 3.0),
        (None, None, None, 3, 1, 2, 0, 0.6667),
    ]


def test_triangles_by_hand(spark):
    edges = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (4, 4), (5, 77)]
    t = network(spark, follows=[(a, b, None) for a, b in edges])
    found = {row["user_id"]: tuple(row)[1:] for row in follows.follow_triangles(t).collect()}
    assert found == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, 1 / 3), 4: (1, 0, None), 5: (0, 0, None), 6: (0, 0, None)}


def test_hashtag_sets_by_hand(spark):
    tags = [(i, f"t{i}", None) for i in range(1, 6)]
    carried = {10: [1, 2, 3, 4], 11: [1, 2, 3, 4], 12: [1, 2, 3, 4, 5], 13: [1, 2, 5], 14: [1, 2, 5, 99], 15: [5]}
    rows = [(photo, tag) for photo, own in carried.items() for tag in own] + [(10, 1)]
    found = hashtags.frequent_hashtag_sets(network(spark, tags=tags, photo_tags=rows)).collect()
    assert sorted(tuple(row) for row in found) == [
        ("1,2,3", "t1,t2,t3", 3, 3), ("1,2,3,4", "t1,t2,t3,t4", 4, 3), ("1,2,4", "t1,t2,t4", 3, 3),
        ("1,2,5", "t1,t2,t5", 3, 3), ("1,3,4", "t1,t3,t4", 3, 3), ("2,3,4", "t2,t3,t4", 3, 3),
    ]
    assert hashtags.frequent_hashtag_sets(network(spark, photo_tags=[])).count() == 0


def plain_copies(rows: list[tuple[int, str | None]]) -> dict[int, dict[int, float]]:
    """Every earlier comment that each comment is alike to by 0.6 or more."""
    kinds = []
    found = {}
    for comment, text in sorted(rows, key=lambda row: row[0]):
        words = re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").lower())
        pairs = set(zip(words, words[1:])) or set(words)
        if pairs:
            alike = {other: len(pairs & theirs) / len(pairs | theirs) for other, theirs in kinds}
            found[comment] = {other: share for other, share in alike.items() if share >= 0.6}
            kinds.append((comment, pairs))
    return {comment: others for comment, others in found.items() if others}
