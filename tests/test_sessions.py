"""Like sessions against a direct sessionisation, with sessions spanning many hours."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from socialpulse.plans.sessions import like_sessions
from socialpulse.sources.schemas import SCHEMAS
from socialpulse.sources.tables import SocialTables


def _direct(rows, gap=timedelta(minutes=30)):
    by_user = {}
    for user, _, when in rows:
        if when is not None:
            by_user.setdefault(user, []).append(when)
    out = set()
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for when in times[1:]:
            if when - prev > gap:
                out.add((user, start, prev, count))
                start, count = when, 0
            count += 1
            prev = when
        out.add((user, start, prev, count))
    return out


def test_sessions_match_direct_computation(spark):
    rng = random.Random(11)
    base = datetime(2024, 3, 1, 0, 0, 0)
    rows = []
    for user in (1, 2, 3):
        when = base
        for _ in range(400):
            when += timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45, 120]), seconds=rng.choice([0, 0, 1]))
            rows.append((user, rng.randint(1, 50), when))
            if rng.random() < 0.1:
                rows.append((user, rng.randint(1, 50), when))
    rows.append((4, 1, None))
    likes = spark.createDataFrame(rows, SCHEMAS["likes"])
    got = {(r[0], r[1], r[2], r[3]) for r in like_sessions(SocialTables.from_frames(likes=likes)).collect()}
    assert got == _direct(rows)
    assert max(end - start for _, start, end, _ in got) > timedelta(hours=3)
