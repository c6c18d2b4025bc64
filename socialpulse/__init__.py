"""Engagement analytics for photo-sharing networks, built on Spark DataFrames.

The package reads the raw social tables (users, photos, likes, comments, follows,
tags, photo_tags, user_interactions), validates and loads them, and computes activity
profiles, engagement rates and rankings, follower statistics, hashtag and posting-time
performance, audience segments and streaming counters.  Every analysis is a function
from DataFrames to a DataFrame made of Spark built-ins, so Catalyst plans it and the
work is partitioned across the cluster.
"""

from socialpulse.sources.tables import SocialTables

__all__ = ["SocialTables"]
