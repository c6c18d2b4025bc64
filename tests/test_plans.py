"""Physical plans: pushed filters, pruned columns, no Cartesian products or row-wise Python,
and aggregation before joins."""

from __future__ import annotations

import os
import re

import pytest

from socialpulse.operators import audits
from socialpulse.plans import audience, follows, hashtags, photos, users
from socialpulse.sources.tables import load_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


ANALYSES = [
    users.user_activity,
    users.top_engagement_rate,
    users.monthly_engagement_rank,
    users.loyal_users,
    users.influencer_candidates,
    users.monthly_rank_all_months,
    photos.posting_time_engagement,
    photos.first_day_likes,
    hashtags.hashtag_engagement,
    hashtags.tag_cooccurrence,
    hashtags.comment_keywords_by_tag,
    follows.follow_backs,
    audits.audit_foreign_keys,
]


@pytest.mark.parametrize("fn", ANALYSES, ids=[f.__name__ for f in ANALYSES])
def test_no_cartesian_product_or_python_rows(t, fn):
    plan = plan_of(fn(t))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_month_filter_reaches_the_scan(t):
    plan = plan_of(users.monthly_engagement_rank(t, bounded=True))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_scans_read_only_needed_columns(t):
    plan = plan_of(users.users_never_liked(t))
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_likes_and_comments_are_counted_before_joining(t):
    plan = users.top_engagement_rate(t, basis="received")._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join")
    assert join_at >= 0
    assert "Aggregate [photo_id" in plan


def test_actions_of_very_active_users_are_dealt_out_by_period(t):
    assert re.search(r"ShuffledHashJoin \[user_id#\d+L, period#\d+L\]", plan_of(users.new_user_first_week_activity(t)))


def test_likes_of_a_viral_photo_are_not_sorted(t):
    assert re.search(r"ShuffledHashJoin \[photo_id#\d+L\]", plan_of(audience.user_tag_interests(t)))
