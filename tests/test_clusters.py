"""Audience segments recover groups of users whose activity clearly differs."""

from __future__ import annotations

import math

from socialpulse.plans.clusters import FEATURES, user_activity_clusters
from tests.network import network, ts


def _three_groups(spark, with_odd_users=True):
    # Made-up users: 1-10 never act, 11-20 like every photo, 21-30 post five photos each
    # and follow the next poster in a ring; users 31-33 sit between the groups (one like,
    # one post, one follow of user 31).
    idle, likers, posters = range(1, 11), range(11, 21), range(21, 31)
    users = [(u, f"user{u}", ts("2020-01-01")) for u in range(1, 34 if with_odd_users else 31)]
    photos = [(1000 + 10 * u + i, f"https://example.com/p/{u}/{i}", u, ts("03-01")) for u in posters for i in range(5)]
    likes = [(u, p[0], ts("03-05")) for u in likers for p in photos]
    follows = [(u, 21 + (u - 20) % 10, ts("03-01")) for u in posters]
    if with_odd_users:
        photos.append((5000, "https://example.com/p/32", 32, ts("03-02")))
        likes.append((31, 5000, ts("03-06")))
        follows.append((33, 31, ts("03-01")))
    t = network(spark, users=users, photos=photos, likes=likes, comments=[], follows=follows)
    return t, {"idle": set(idle), "likers": set(likers), "posters": set(posters)}


def test_clusters_recover_separated_groups(spark):
    # Each group is one point in feature space; k-means|| starts from three distinct
    # points, which can only be the three groups, so any seed gives one cluster per group.
    t, groups = _three_groups(spark, with_odd_users=False)
    rows = user_activity_clusters(t, k=3).collect()
    assigned = {r["user_id"]: r["cluster"] for r in rows}
    assert set(assigned) == set(range(1, 31))
    assert all(0 <= c < 3 for c in assigned.values())
    labels = {name: {assigned[u] for u in members} for name, members in groups.items()}
    assert all(len(found) == 1 for found in labels.values())
    assert len(set.union(*labels.values())) == 3


def test_cluster_features_are_log_counts(spark):
    t, _ = _three_groups(spark)
    rows = {r["user_id"]: r for r in user_activity_clusters(t, k=3).collect()}
    expected = {
        15: {"likes_given": 50},
        25: {"posts": 5, "likes_received": 50, "followers": 1, "followings": 1},
        1: {},
        31: {"likes_given": 1, "followers": 1},
        32: {"posts": 1, "likes_received": 1},
        33: {"followings": 1},
    }
    for user, counts in expected.items():
        for feature in FEATURES:
            assert math.isclose(rows[user][f"log_{feature}"], math.log1p(counts.get(feature, 0)), abs_tol=1e-12)
