"""Declared schema of the photo-sharing network: columns, keys, bounds and references."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("id", _L), ("username", _S), ("created_at", _TS)),
    "photos": _struct(("id", _L), ("image_url", _S), ("user_id", _L), ("created_dat", _TS)),
    "comments": _struct(("id", _L), ("comment_text", _S), ("user_id", _L), ("photo_id", _L), ("created_at", _TS)),
    "likes": _struct(("user_id", _L), ("photo_id", _L), ("created_at", _TS)),
    "follows": _struct(("follower_id", _L), ("followee_id", _L), ("created_at", _TS)),
    "tags": _struct(("id", _L), ("tag_name", _S), ("created_at", _TS)),
    "photo_tags": _struct(("photo_id", _L), ("tag_id", _L)),
    "user_interactions": _struct(("id", _L), ("username", _S), ("engagement_type", _S)),
}

# Tables about users from other sources; loads and audits do not cover them.
ATTRIBUTE_SCHEMAS: dict[str, T.StructType] = {
    "user_demographics": _struct(("user_id", _L), ("birth_year", _L), ("country", _S), ("gender", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The timestamp column of each table; timestamps are the only nullable columns.
TIME_COLUMN: dict[str, str | None] = {
    "users": "created_at",
    "photos": "created_dat",
    "comments": "created_at",
    "likes": "created_at",
    "follows": "created_at",
    "tags": "created_at",
    "photo_tags": None,
    "user_interactions": None,
}


def required_columns(table: str) -> list[str]:
    """Columns declared NOT NULL: every column except the timestamps."""
    return [f.name for f in SCHEMAS[table].fields if f.name not in ("created_at", "created_dat")]


# Primary and unique keys, as (table, key columns); string keys compare lower-cased.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("users", ("id",)),
    ("photos", ("id",)),
    ("comments", ("id",)),
    ("likes", ("user_id", "photo_id")),
    ("follows", ("follower_id", "followee_id")),
    ("tags", ("id",)),
    ("tags", ("tag_name",)),
    ("photo_tags", ("photo_id", "tag_id")),
    ("user_interactions", ("id",)),
]

# Declared VARCHAR bounds, in Unicode code points.
LENGTH_BOUNDS: list[tuple[str, str, int]] = [
    ("users", "username", 255),
    ("photos", "image_url", 355),
    ("comments", "comment_text", 255),
    ("tags", "tag_name", 255),
    ("user_interactions", "username", 255),
    ("user_interactions", "engagement_type", 255),
]

# Foreign keys as (child table, child column, parent table); parents are keyed by id.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("photos", "user_id", "users"),
    ("comments", "user_id", "users"),
    ("likes", "user_id", "users"),
    ("follows", "follower_id", "users"),
    ("follows", "followee_id", "users"),
    ("comments", "photo_id", "photos"),
    ("likes", "photo_id", "photos"),
    ("photo_tags", "photo_id", "photos"),
    ("photo_tags", "tag_id", "tags"),
]
