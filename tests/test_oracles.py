"""Each analysis against its DuckDB statement, on the smallest tables and on the dirty copy."""

from __future__ import annotations

import os

import pytest

from socialpulse.operators import audits
from socialpulse.plans import campaigns, follows, hashtags, interactions, keywords, photos, sessions, trends, users
from socialpulse.sources import ingest
from socialpulse.sources.tables import load_tables
from socialpulse.streaming import running
from tests.conftest import assert_same, duck

CASES = [
    (users.user_activity, {}, users.USER_ACTIVITY_SQL),
    (users.top_engagement_rate, {}, users.TOP_ENGAGEMENT_RATE_SQL),
    (users.top_engagement_rate, {"basis": "received"}, users.TOP_ENGAGEMENT_RATE_RECEIVED_SQL),
    (users.avg_engagement_per_post, {}, users.AVG_ENGAGEMENT_PER_POST_SQL),
    (users.avg_engagement_per_post, {"basis": "received"}, users.AVG_ENGAGEMENT_PER_POST_RECEIVED_SQL),
    (users.follower_counts, {}, users.FOLLOWER_COUNTS_SQL),
    (users.users_never_liked, {}, users.USERS_NEVER_LIKED_SQL),
    (users.user_totals, {}, users.USER_TOTALS_SQL),
    (users.user_totals, {"own_tags": True}, users.USER_TOTALS_OWN_TAGS_SQL),
    (users.monthly_engagement_rank, {}, users.MONTHLY_ENGAGEMENT_RANK_SQL),
    (users.monthly_engagement_rank, {"bounded": True}, users.MONTHLY_ENGAGEMENT_RANK_BOUNDED_SQL),
    (users.loyal_users, {}, users.LOYAL_USERS_SQL),
    (users.influencer_candidates, {}, users.INFLUENCER_CANDIDATES_SQL),
    (users.influencer_candidates, {"basis": "received"}, users.INFLUENCER_CANDIDATES_RECEIVED_SQL),
    (users.user_segments, {}, users.USER_SEGMENTS_SQL),
    (users.engagement_by_signup_year, {}, users.ENGAGEMENT_BY_SIGNUP_YEAR_SQL),
    (users.engagement_balance, {}, users.ENGAGEMENT_BALANCE_SQL),
    (users.inactive_users, {}, users.INACTIVE_USERS_SQL),
    (users.new_user_first_week_activity, {}, users.NEW_USER_FIRST_WEEK_ACTIVITY_SQL),
    (users.celebrity_engagement_share, {}, users.CELEBRITY_ENGAGEMENT_SHARE_SQL),
    (users.monthly_rank_all_months, {}, users.MONTHLY_RANK_ALL_MONTHS_SQL),
    (users.signup_cohort_activity, {}, users.SIGNUP_COHORT_ACTIVITY_SQL),
    (users.user_engagement_profile, {}, users.USER_ENGAGEMENT_PROFILE_SQL),
    (users.repeat_commenters, {}, users.REPEAT_COMMENTERS_SQL),
    (users.user_churn_by_month, {}, users.USER_CHURN_BY_MONTH_SQL),
    (users.engagement_per_follower, {}, users.ENGAGEMENT_PER_FOLLOWER_SQL),
    (hashtags.hashtag_pair_lift, {}, hashtags.HASHTAG_PAIR_LIFT_SQL),
    (sessions.like_sessions, {}, sessions.LIKE_SESSIONS_SQL),
    (photos.photo_engagement_profile, {}, photos.PHOTO_ENGAGEMENT_PROFILE_SQL),
    (photos.avg_tags_per_post, {}, photos.AVG_TAGS_PER_POST_SQL),
    (photos.top_photos_by_engagement, {}, photos.TOP_PHOTOS_BY_ENGAGEMENT_SQL),
    (photos.posting_time_engagement, {}, photos.POSTING_TIME_ENGAGEMENT_SQL),
    (photos.posting_time_engagement, {"basis": "received"}, photos.POSTING_TIME_ENGAGEMENT_RECEIVED_SQL),
    (photos.first_day_likes, {}, photos.FIRST_DAY_LIKES_SQL),
    (photos.time_to_first_engagement, {}, photos.TIME_TO_FIRST_ENGAGEMENT_SQL),
    (photos.engagement_by_tag_count, {}, photos.ENGAGEMENT_BY_TAG_COUNT_SQL),
    (photos.daily_engagement_series, {}, photos.DAILY_ENGAGEMENT_SERIES_SQL),
    (hashtags.hashtag_avg_likes, {}, hashtags.HASHTAG_AVG_LIKES_SQL),
    (hashtags.hashtag_engagement, {}, hashtags.HASHTAG_ENGAGEMENT_SQL),
    (hashtags.hashtag_engagement, {"basis": "received"}, hashtags.HASHTAG_ENGAGEMENT_RECEIVED_SQL),
    (hashtags.tag_cooccurrence, {}, hashtags.TAG_COOCCURRENCE_SQL),
    (hashtags.hashtag_best_posting_hour, {}, hashtags.HASHTAG_BEST_POSTING_HOUR_SQL),
    (hashtags.hashtag_trend_monthly, {}, hashtags.HASHTAG_TREND_MONTHLY_SQL),
    (hashtags.comment_keywords_by_tag, {}, hashtags.COMMENT_KEYWORDS_BY_TAG_SQL),
    (keywords.popular_keywords, {}, keywords.POPULAR_KEYWORDS_SQL),
    (hashtags.frequent_hashtag_sets, {}, hashtags.FREQUENT_HASHTAG_SETS_SQL),
    (follows.follow_triangles, {}, follows.FOLLOW_TRIANGLES_SQL),
    (campaigns.engagement_by_demographics, {}, campaigns.ENGAGEMENT_BY_DEMOGRAPHICS_SQL),
    (follows.engagement_from_followers, {}, follows.ENGAGEMENT_FROM_FOLLOWERS_SQL),
    (trends.like_bursts, {}, trends.LIKE_BURSTS_SQL),
    (follows.follow_backs, {}, follows.FOLLOW_BACKS_SQL),
    (follows.follow_reciprocity, {}, follows.FOLLOW_RECIPROCITY_SQL),
    (follows.follow_back_latency, {}, follows.FOLLOW_BACK_LATENCY_SQL),
    (follows.follower_growth_monthly, {}, follows.FOLLOWER_GROWTH_MONTHLY_SQL),
    (photos.like_decay_by_age, {}, photos.LIKE_DECAY_BY_AGE_SQL),
    (audits.audit_unique, {}, audits.AUDIT_UNIQUE_SQL),
    (audits.audit_not_null, {}, audits.AUDIT_NOT_NULL_SQL),
    (audits.audit_foreign_keys, {}, audits.AUDIT_FOREIGN_KEYS_SQL),
    (audits.audit_lengths, {}, audits.AUDIT_LENGTHS_SQL),
    (audits.duplicate_rows, {}, audits.DUPLICATE_ROWS_SQL),
    (audits.duplicate_natural_keys, {}, audits.DUPLICATE_NATURAL_KEYS_SQL),
    (audits.clean_likes, {}, audits.CLEAN_LIKES_SQL),
    (interactions.interaction_label_counts, {}, interactions.INTERACTION_LABEL_COUNTS_SQL),
    (interactions.relabel_interactions, {}, interactions.RELABEL_INTERACTIONS_SQL),
    (ingest.ingest_rejection_reasons, {}, ingest.INGEST_REJECTION_REASONS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("fn,kwargs,sql", CASES, ids=[f"{c[0].__name__}{'-' + '-'.join(map(str, c[1].values())) if c[1] else ''}" for c in CASES])
def test_matches_duckdb(spark, folder, fn, kwargs, sql):
    assert_same(fn(load_tables(spark, folder), **kwargs), duck(folder), sql)


def test_ingest_counts_and_rerun(spark, folder, tmp_path):
    target = str(tmp_path / "load")
    report = ingest.ingest_social_tables(spark, folder, target)
    assert_same(report, duck(folder), ingest.INGEST_SOCIAL_TABLES_SQL)
    first = sorted(tuple(r) for r in report.collect())
    rerun = sorted(tuple(r) for r in ingest.ingest_social_tables(spark, folder, target).collect())
    assert rerun == first
    for row in first:
        assert row[1] == row[2] + row[3]
    quarantine = spark.read.parquet(f"{target}/quarantine/likes")
    assert {"table_name", "reason"} <= set(quarantine.columns)


def test_linked_interactions_match_duckdb(spark, folder, tmp_path):
    linked = interactions.link_interactions(load_tables(spark, folder), str(tmp_path / "links"))
    assert_same(linked, duck(folder), interactions.LINK_INTERACTIONS_SQL)


def test_streams_match_duckdb(spark, folder, tmp_path):
    likes, comments = running.table_source(folder, "likes"), running.table_source(folder, "comments")
    con = duck(folder)
    got = running.stream_user_activity(spark, likes, comments, str(tmp_path / "a"), str(tmp_path / "ca"))
    assert_same(got, con, running.STREAM_USER_ACTIVITY_SQL)
    got = running.stream_photo_engagement(spark, likes, comments, str(tmp_path / "b"), str(tmp_path / "cb"))
    assert_same(got, con, running.STREAM_PHOTO_ENGAGEMENT_SQL)
    got = running.stream_hourly_likes(spark, likes, str(tmp_path / "c"), str(tmp_path / "cc"))
    assert_same(got, con, running.STREAM_HOURLY_LIKES_SQL)
    got = running.stream_follower_counts(
        spark, running.table_source(folder, "follows"), str(tmp_path / "d"), str(tmp_path / "cd")
    )
    assert_same(got, con, running.STREAM_FOLLOWER_COUNTS_SQL)
    photos = running.table_source(folder, "photos")
    got = running.stream_first_reaction(spark, photos, likes, comments, str(tmp_path / "e"), str(tmp_path / "ce"))
    assert_same(got, con, running.STREAM_FIRST_REACTION_SQL)
