"""Every analysis on the hand-worked network, as written and in its corrected form."""

from __future__ import annotations

import pytest

from socialpulse.operators import audits
from socialpulse.plans import follows, hashtags, photos, users
from tests.network import network, ts


@pytest.fixture(scope="module")
def t(spark):
    return network(spark)


def by_key(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_user_activity(t):
    got = by_key(users.user_activity(t), "user_id", "num_posts", "num_likes", "num_comments")
    assert got == {1: (2, 2, 1), 2: (1, 1, 2), 3: (1, 1, 2), 4: (0, 2, 0), 5: (1, 0, 0), 6: (0, 0, 0)}


def test_avg_tags_per_post(t):
    assert photos.avg_tags_per_post(t).collect()[0][0] == 0.8


def test_top_engagement_rate_given_and_received(t):
    given = by_key(users.top_engagement_rate(t), "id", "engagement_rate", "engagement_rank")
    assert given == {2: (3.0, 1), 3: (3.0, 1), 1: (1.5, 3), 5: (0.0, 4)}
    received = by_key(users.top_engagement_rate(t, basis="received"), "id", "engagement_rate", "engagement_rank")
    assert received == {1: (3.0, 1), 2: (3.0, 1), 3: (2.0, 3), 5: (0.0, 4)}


def test_top_engagement_rate_cuts_at_k_after_id_order(t):
    rows = users.top_engagement_rate(t, k=1).collect()
    assert [(r["id"], r["engagement_rank"]) for r in rows] == [(2, 1)]


def test_follower_counts(t):
    got = by_key(users.follower_counts(t), "id", "followers_count", "followings_count")
    assert got == {1: (3, 2), 2: (1, 1), 4: (1, 1), 3: (0, 1), 5: (0, 0), 6: (0, 0)}


def test_avg_engagement_per_post_zero_without_posts(t):
    given = by_key(users.avg_engagement_per_post(t), "user_id", "avg_engagement_rate")
    assert given == {1: (1.5,), 2: (3.0,), 3: (3.0,), 4: (0.0,), 5: (0.0,), 6: (0.0,)}
    received = by_key(users.avg_engagement_per_post(t, basis="received"), "user_id", "avg_engagement_rate")
    assert received == {1: (3.0,), 2: (3.0,), 3: (2.0,), 4: (0.0,), 5: (0.0,), 6: (0.0,)}


def test_users_never_liked(t):
    assert sorted(r["id"] for r in users.users_never_liked(t).collect()) == [5, 6]


def test_user_totals_by_tag_id_and_own_tags(t):
    assert by_key(users.user_totals(t), "id", "total_photo_tags") == {1: (3,), 2: (1,), 3: (0,), 4: (0,), 5: (0,), 6: (0,)}
    own = by_key(users.user_totals(t, own_tags=True), "id", "total_photo_tags")
    assert own == {1: (3,), 2: (0,), 3: (1,), 4: (0,), 5: (0,), 6: (0,)}


def test_monthly_engagement_rank_as_written_and_bounded(t):
    written = by_key(users.monthly_engagement_rank(t), "user_id", "total_engagement", "engagement_rank")
    assert written == {1: (3, 1), 2: (3, 1), 3: (3, 1), 5: (0, 4)}
    bounded = by_key(users.monthly_engagement_rank(t, bounded=True), "user_id", "total_engagement", "engagement_rank")
    assert bounded == {2: (3, 1), 1: (2, 2), 3: (2, 2), 5: (0, 4)}


def test_hashtag_avg_likes(t):
    assert by_key(hashtags.hashtag_avg_likes(t), "tag_name", "avg_likes") == {"food": (3.0,), "sun": (1.67,)}


def test_follow_backs(t):
    rows = [tuple(r) for r in follows.follow_backs(t).collect()]
    assert rows == [(2, 1, ts("07-02"), ts("07-01"))]


def test_loyal_users_order(t):
    rows = users.loyal_users(t).collect()
    assert [(r["user_id"], r["total_engagement"]) for r in rows] == [(1, 3), (3, 3), (2, 2), (5, 0)]


def test_hashtag_engagement_as_written_and_received(t):
    written = by_key(hashtags.hashtag_engagement(t), "tag_name", "total_photos", "total_engagement", "engagement_rate")
    assert written == {"sun": (3, 3, 1.0), "food": (1, 1, 1.0)}
    received = hashtags.hashtag_engagement(t, basis="received").collect()
    assert [(r[0], r[1], r[2], r[3]) for r in received] == [("food", 1, 5, 5.0), ("sun", 3, 8, 2.6667)]


def test_posting_time_engagement_as_written_and_received(t):
    def key(df):
        return {(r[0], r[1]): (r[2], r[3], r[4]) for r in df.collect()}

    assert key(photos.posting_time_engagement(t)) == {(9, 1): (1, 1, 2), (18, 2): (1, 1, 2)}
    assert key(photos.posting_time_engagement(t, basis="received")) == {
        (0, 7): (1, 2, 0),
        (9, 1): (2, 3, 3),
        (18, 2): (1, 1, 2),
        (23, 7): (1, 0, 0),
    }


def test_influencer_candidates_given_and_received(t):
    given = users.influencer_candidates(t).collect()
    assert [(r["user_id"], r["engagement_rate"]) for r in given] == [(2, 2.0), (1, 1.5)]
    received = users.influencer_candidates(t, basis="received").collect()
    assert [(r["user_id"], r["engagement_rate"]) for r in received] == [(1, 3.0), (2, 3.0)]


def test_user_segments_labels(t):
    got = by_key(users.user_segments(t), "user_id", "user_category", "user_join_status")
    assert got == {
        1: ("Less Engaged", "Old_User"),
        2: ("Less Engaged", "New_User"),
        3: ("Less Engaged", "Old_User"),
        5: ("Less Engaged", "Old_User"),
    }


def test_duplicate_checks(t):
    assert audits.duplicate_rows(t).count() == 0
    assert [tuple(r) for r in audits.duplicate_natural_keys(t).collect()] == [("ana", 2, 2)]
