"""Runnable jobs: each reads the social tables stored as Parquet under ``root`` and returns
its result as a DataFrame.  Jobs whose purpose includes writing (loads, profiles, reports,
streams) write below the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socialpulse.operators import audits
from socialpulse.plans import audience, campaigns, clusters, copies, follows, hashtags, interactions, keywords, photos, sessions, suggestions, topics, trends, users
from socialpulse.session import scratch_path
from socialpulse.sources import ingest, loading
from socialpulse.sources.tables import load_tables
from socialpulse.streaming import running


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Loading and data quality.
def ingest_social_tables(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_social_tables(spark, root, scratch_path(spark, "ingest"))


def ingest_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_rejection_reasons(load_tables(spark, root))


def relabel_interactions(spark: SparkSession, root: str) -> DataFrame:
    return interactions.relabel_interactions(load_tables(spark, root), scratch_path(spark, "relabel_interactions"))


def export_report(spark: SparkSession, root: str) -> DataFrame:
    return loading.export_report(users.user_activity(load_tables(spark, root)), scratch_path(spark, "export_report"))


def clean_likes(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, audits.clean_likes(load_tables(spark, root)), "clean_likes")


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_unique(load_tables(spark, root))


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_not_null(load_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_foreign_keys(load_tables(spark, root))


def audit_lengths(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_lengths(load_tables(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_rows(load_tables(spark, root))


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_natural_keys(load_tables(spark, root))


# Shared profiles.
def user_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, users.user_engagement_profile(load_tables(spark, root)), "user_engagement_profile")


def photo_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, photos.photo_engagement_profile(load_tables(spark, root)), "photo_engagement_profile")


# User analyses.
def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return users.user_activity(load_tables(spark, root))


def top_engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    return users.top_engagement_rate(load_tables(spark, root))


def top_engagement_rate_received(spark: SparkSession, root: str) -> DataFrame:
    return users.top_engagement_rate(load_tables(spark, root), basis="received")


def follower_counts(spark: SparkSession, root: str) -> DataFrame:
    return users.follower_counts(load_tables(spark, root))


def avg_engagement_per_post(spark: SparkSession, root: str) -> DataFrame:
    return users.avg_engagement_per_post(load_tables(spark, root))


def avg_engagement_per_post_received(spark: SparkSession, root: str) -> DataFrame:
    return users.avg_engagement_per_post(load_tables(spark, root), basis="received")


def users_never_liked(spark: SparkSession, root: str) -> DataFrame:
    return users.users_never_liked(load_tables(spark, root))


def user_totals(spark: SparkSession, root: str) -> DataFrame:
    return users.user_totals(load_tables(spark, root))


def user_totals_own_tags(spark: SparkSession, root: str) -> DataFrame:
    return users.user_totals(load_tables(spark, root), own_tags=True)


def monthly_engagement_rank(spark: SparkSession, root: str) -> DataFrame:
    return users.monthly_engagement_rank(load_tables(spark, root))


def monthly_engagement_rank_bounded(spark: SparkSession, root: str) -> DataFrame:
    return users.monthly_engagement_rank(load_tables(spark, root), bounded=True)


def loyal_users(spark: SparkSession, root: str) -> DataFrame:
    return users.loyal_users(load_tables(spark, root))


def influencer_candidates(spark: SparkSession, root: str) -> DataFrame:
    return users.influencer_candidates(load_tables(spark, root))


def influencer_candidates_received(spark: SparkSession, root: str) -> DataFrame:
    return users.influencer_candidates(load_tables(spark, root), basis="received")


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return users.user_segments(load_tables(spark, root))


def engagement_by_signup_year(spark: SparkSession, root: str) -> DataFrame:
    return users.engagement_by_signup_year(load_tables(spark, root))


def engagement_balance(spark: SparkSession, root: str) -> DataFrame:
    return users.engagement_balance(load_tables(spark, root))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    return users.inactive_users(load_tables(spark, root))


def new_user_first_week_activity(spark: SparkSession, root: str) -> DataFrame:
    return users.new_user_first_week_activity(load_tables(spark, root))


def celebrity_engagement_share(spark: SparkSession, root: str) -> DataFrame:
    return users.celebrity_engagement_share(load_tables(spark, root))


def monthly_rank_all_months(spark: SparkSession, root: str) -> DataFrame:
    return users.monthly_rank_all_months(load_tables(spark, root))


def signup_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return users.signup_cohort_activity(load_tables(spark, root))


def repeat_commenters(spark: SparkSession, root: str) -> DataFrame:
    return users.repeat_commenters(load_tables(spark, root))


def user_activity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.user_activity_clusters(load_tables(spark, root))


# Photo and posting-time analyses.
def avg_tags_per_post(spark: SparkSession, root: str) -> DataFrame:
    return photos.avg_tags_per_post(load_tables(spark, root))


def top_photos_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    return photos.top_photos_by_engagement(load_tables(spark, root))


def posting_time_engagement(spark: SparkSession, root: str) -> DataFrame:
    return photos.posting_time_engagement(load_tables(spark, root))


def posting_time_engagement_received(spark: SparkSession, root: str) -> DataFrame:
    return photos.posting_time_engagement(load_tables(spark, root), basis="received")


def first_day_likes(spark: SparkSession, root: str) -> DataFrame:
    return photos.first_day_likes(load_tables(spark, root))


def time_to_first_engagement(spark: SparkSession, root: str) -> DataFrame:
    return photos.time_to_first_engagement(load_tables(spark, root))


def engagement_by_tag_count(spark: SparkSession, root: str) -> DataFrame:
    return photos.engagement_by_tag_count(load_tables(spark, root))


def daily_engagement_series(spark: SparkSession, root: str) -> DataFrame:
    return photos.daily_engagement_series(load_tables(spark, root))


def approx_like_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return photos.approx_like_count_quantiles(load_tables(spark, root))


def approx_distinct_likers_per_photo(spark: SparkSession, root: str) -> DataFrame:
    return photos.approx_distinct_likers_per_photo(load_tables(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return photos.approx_daily_active_users(load_tables(spark, root))


# Hashtags and keywords.
def hashtag_avg_likes(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_avg_likes(load_tables(spark, root))


def hashtag_engagement(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_engagement(load_tables(spark, root))


def hashtag_engagement_received(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_engagement(load_tables(spark, root), basis="received")


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.tag_cooccurrence(load_tables(spark, root))


def hashtag_best_posting_hour(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_best_posting_hour(load_tables(spark, root))


def hashtag_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_trend_monthly(load_tables(spark, root))


def comment_keywords_by_tag(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.comment_keywords_by_tag(load_tables(spark, root))


def approx_distinct_engagers_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.approx_distinct_engagers_per_tag(load_tables(spark, root))


def tag_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.tag_audience_overlap(load_tables(spark, root))


def follower_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    return follows.follower_growth_monthly(load_tables(spark, root))


def like_decay_by_age(spark: SparkSession, root: str) -> DataFrame:
    return photos.like_decay_by_age(load_tables(spark, root))


def engagement_per_follower(spark: SparkSession, root: str) -> DataFrame:
    return users.engagement_per_follower(load_tables(spark, root))


def popular_keywords(spark: SparkSession, root: str) -> DataFrame:
    return keywords.popular_keywords(load_tables(spark, root))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return keywords.approx_top_keywords(load_tables(spark, root))


def interaction_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return interactions.interaction_label_counts(load_tables(spark, root))


# Follow graph.
def follow_backs(spark: SparkSession, root: str) -> DataFrame:
    return follows.follow_backs(load_tables(spark, root))


def follow_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    return follows.follow_reciprocity(load_tables(spark, root))


def follow_back_latency(spark: SparkSession, root: str) -> DataFrame:
    return follows.follow_back_latency(load_tables(spark, root))


def follower_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return follows.follower_pagerank(load_tables(spark, root))


def follow_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return follows.follow_graph_components(load_tables(spark, root))


# Streams: each run takes a fresh sink and checkpoint; rerunning a job on the same
# folders resumes from its checkpoint.
def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_user_activity(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "stream_user_activity")
    return running.stream_user_activity(
        spark, running.table_source(root, "likes"), running.table_source(root, "comments"), sink, checkpoint
    )


def stream_photo_engagement(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "stream_photo_engagement")
    return running.stream_photo_engagement(
        spark, running.table_source(root, "likes"), running.table_source(root, "comments"), sink, checkpoint
    )


def stream_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "stream_follower_counts")
    return running.stream_follower_counts(spark, running.table_source(root, "follows"), sink, checkpoint)


def stream_hourly_likes(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "stream_hourly_likes")
    return running.stream_hourly_likes(spark, running.table_source(root, "likes"), sink, checkpoint)


def stream_hourly_likes_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Hourly likes read one file at a time; rows more than a day behind the files before are dropped."""
    sink, checkpoint = _stream_folders(spark, "stream_hourly_likes_watermarked")
    source = running.table_source(root, "likes", max_files_per_trigger=1)
    return running.stream_hourly_likes(spark, source, sink, checkpoint, lateness="1 day")


def stream_dedup_likes(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "stream_dedup_likes")
    return running.stream_dedup_likes(spark, running.table_source(root, "likes"), sink, checkpoint)


def stream_first_reaction(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_folders(spark, "stream_first_reaction")
    sources = (running.table_source(root, table) for table in ("photos", "likes", "comments"))
    return running.stream_first_reaction(spark, *sources, sink, checkpoint)


def user_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    return users.user_churn_by_month(load_tables(spark, root))


def hashtag_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.hashtag_pair_lift(load_tables(spark, root))


def like_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.like_sessions(load_tables(spark, root))


# Audiences and interests.
def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, audience.clean_users(load_tables(spark, root)), "clean_users")


def tag_follower_reach(spark: SparkSession, root: str) -> DataFrame:
    return audience.tag_follower_reach(load_tables(spark, root))


def user_tag_interests(spark: SparkSession, root: str) -> DataFrame:
    return audience.user_tag_interests(load_tables(spark, root))


def audience_active_hour(spark: SparkSession, root: str) -> DataFrame:
    return audience.audience_active_hour(load_tables(spark, root))


def follow_triangles(spark: SparkSession, root: str) -> DataFrame:
    return follows.follow_triangles(load_tables(spark, root))


def follow_communities(spark: SparkSession, root: str) -> DataFrame:
    return follows.follow_communities(load_tables(spark, root))


# Campaigns, content themes and spam.
def influencer_campaign_picks(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.influencer_campaign_picks(load_tables(spark, root))


def engagement_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.engagement_by_demographics(load_tables(spark, root))


def frequent_hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    return hashtags.frequent_hashtag_sets(load_tables(spark, root))


def copied_comments(spark: SparkSession, root: str) -> DataFrame:
    return copies.copied_comments(load_tables(spark, root))


def like_bursts(spark: SparkSession, root: str) -> DataFrame:
    return trends.like_bursts(load_tables(spark, root))


def comment_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics.comment_topics(load_tables(spark, root))


def photo_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.photo_suggestions(load_tables(spark, root))


def link_interactions(spark: SparkSession, root: str) -> DataFrame:
    return interactions.link_interactions(load_tables(spark, root), scratch_path(spark, "link_interactions"))


def engagement_from_followers(spark: SparkSession, root: str) -> DataFrame:
    return follows.engagement_from_followers(load_tables(spark, root))
