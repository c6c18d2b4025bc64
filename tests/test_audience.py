"""Audience analyses against DuckDB, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from socialpulse.plans import audience
from socialpulse.sources.tables import load_tables
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (audience.clean_users, audience.CLEAN_USERS_SQL),
        (audience.user_tag_interests, audience.USER_TAG_INTERESTS_SQL),
        (audience.audience_active_hour, audience.AUDIENCE_ACTIVE_HOUR_SQL),
    ],
)
def test_same_as_sql(spark, scale, job, sql):
    folder = f"{data_root()}/{scale}"
    assert_same(job(load_tables(spark, folder)), duck(folder), sql)


def test_reach_is_close_to_the_exact_count(spark):
    folder = f"{data_root()}/sf0.01"
    exact = {row[0]: row[2] for row in duck(folder).execute(audience.TAG_FOLLOWER_REACH_SQL).fetchall()}
    found = {row["tag_id"]: row["reach"] for row in audience.tag_follower_reach(load_tables(spark, folder)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[tag] - exact[tag]) <= 0.05 * exact[tag] for tag in exact)
