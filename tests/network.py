"""A six-user network small enough to work out every analysis by hand.

Dates are in 2024 unless shown; it covers a repeated comment on one photo, quiet photos
(no like, no comment, no tag), a poster with no follower, mutual follows at different
and at equal times, rows either side of the July month bounds and a null sign-up time.
"""

from __future__ import annotations

from datetime import datetime

from socialpulse.sources.schemas import SCHEMAS
from socialpulse.sources.tables import SocialTables


def ts(text: str | None) -> datetime | None:
    if text is None:
        return None
    if text[2] == "-":
        text = f"2024-{text}"
    if len(text) == 10:
        text += " 00:00:00"
    elif len(text) == 16:
        text += ":00"
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def network(spark, **overrides) -> SocialTables:
    rows = {
        "users": [
            (1, "ana", ts("2016-12-31 23:59:59")),
            (2, "bo", ts("2017-01-01")),
            (3, "cy", ts("2016-06-01")),
            (4, "di", ts("2017-03-01")),
            (5, "ed", None),
            (6, "ANA", ts("2017-04-01")),
        ],
        "photos": [
            (10, "https://example.com/p/10", 1, ts("07-07 09:00")),
            (11, "https://example.com/p/11", 1, ts("07-07 09:30")),
            (12, "https://example.com/p/12", 2, ts("07-08 18:00")),
            (13, "https://example.com/p/13", 3, ts("06-01")),
            (14, "https://example.com/p/14", 5, ts("07-13 23:59:59")),
        ],
        "likes": [
            (2, 10, ts("07-08")),
            (3, 10, ts("07-31 23:59:59")),
            (4, 10, ts("08-01")),
            (1, 12, ts("07-09")),
            (1, 13, ts("06-30 23:59:59")),
            (4, 13, ts("07-01")),
        ],
        "comments": [
            (100, "nice shot", 2, 10, ts("07-08")),
            (101, "Nice  shot!", 2, 10, ts("07-09")),
            (102, "wow", 3, 11, ts("07-10")),
            (103, "great light", 3, 12, ts("08-02")),
            (104, "wow\tnice", 1, 12, ts("07-09")),
        ],
        "follows": [
            (1, 2, ts("07-01")),
            (2, 1, ts("07-02")),
            (1, 4, ts("07-03")),
            (4, 1, ts("07-03")),
            (3, 1, ts("07-04")),
        ],
        "tags": [(1, "sun", ts("01-01")), (2, "food", ts("01-01")), (3, "unused", ts("01-01"))],
        "photo_tags": [(10, 1), (10, 2), (11, 1), (13, 1)],
        "user_interactions": [(1, "ana", "Like"), (2, "bo", "Comments")],
    }
    rows.update(overrides)
    return SocialTables.from_frames(
        **{name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    )
