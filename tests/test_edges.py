"""Boundary cases: segment thresholds, null times, relabelling variants, empty tables."""

from __future__ import annotations

from socialpulse.plans import follows, hashtags, interactions, photos, users
from socialpulse.sources.schemas import SCHEMAS
from socialpulse.sources.tables import SocialTables
from tests.network import network, ts


def _likes_for(user_ids_counts):
    rows, photo = [], 1000
    for user, n in user_ids_counts:
        for i in range(n):
            rows.append((user, photo + i, ts("07-02")))
        photo += n
    return rows


def test_segment_thresholds(spark):
    base = [(u, f"u{u}", ts("2018-01-01")) for u in range(1, 5)]
    photos_rows = [(100 + u, "x", u, ts("07-01")) for u in range(1, 5)]
    t = network(
        spark,
        users=base,
        photos=photos_rows,
        likes=_likes_for([(1, 99), (2, 100), (3, 150), (4, 151)]),
        comments=[],
    )
    got = {r["user_id"]: r["user_category"] for r in users.user_segments(t).collect()}
    assert got == {1: "Less Engaged", 2: "Moderately Engaged", 3: "Moderately Engaged", 4: "Highly Engaged"}


def test_null_time_like_counts_in_activity_not_in_month_rank(spark):
    t = network(spark, likes=[(2, 10, None), (2, 12, ts("07-05"))])
    activity = {r["user_id"]: r["num_likes"] for r in users.user_activity(t).collect()}
    assert activity[2] == 2
    ranked = {r["user_id"]: r["total_likes"] for r in users.monthly_engagement_rank(t).collect()}
    assert ranked[2] == 1
    bounded = {r["user_id"]: r["total_likes"] for r in users.monthly_engagement_rank(t, bounded=True).collect()}
    assert bounded[2] == 1


def test_relabel_matches_case_and_accents_only(spark):
    records = spark.createDataFrame(
        [(1, "a", "Like"), (2, "b", "like"), (3, "c", "Liked"), (4, "d", "Comments"), (5, "e", " Like"),
         (6, "f", "Líke"), (7, "g", None), (8, "h", "LIKE")],
        SCHEMAS["user_interactions"],
    )
    got = {r["id"]: r["engagement_type"] for r in interactions.relabel(records).collect()}
    heart = "❤️"
    assert got == {1: heart, 2: heart, 3: "Liked", 4: "Comments", 5: " Like", 6: heart, 7: None, 8: heart}


def test_label_counts_fold(spark):
    records = spark.createDataFrame(
        [(1, "a", "Like"), (2, "b", "LIKE"), (3, "c", "Líke"), (4, "d", " Like"), (5, "e", None), (6, "f", None)],
        SCHEMAS["user_interactions"],
    )
    t = SocialTables.from_frames(user_interactions=records)
    got = {r["engagement_type"]: (r["folded"], r["n"]) for r in interactions.interaction_label_counts(t).collect()}
    assert got == {"Like": ("like", 1), "LIKE": ("like", 1), "Líke": ("like", 1), " Like": (" like", 1), None: (None, 2)}


def test_empty_tables_give_empty_or_null_results(spark):
    empty = {name: [] for name in SCHEMAS}
    t = network(spark, **empty)
    assert photos.avg_tags_per_post(t).collect()[0][0] is None
    assert users.top_engagement_rate(t).count() == 0
    assert users.monthly_engagement_rank(t).count() == 0
    assert hashtags.hashtag_engagement(t, basis="received").count() == 0
    assert follows.follow_backs(t).count() == 0
    assert users.celebrity_engagement_share(t).count() == 0


def test_half_up_rounding_of_exact_halves(spark):
    from pyspark.sql import functions as F

    from socialpulse.functions.numeric import half_up_ratio

    df = spark.createDataFrame([(201, 200), (1, 8), (2, 3), (5, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 0.13, 0.67, None]
