"""The follow graph: degrees, follow-backs, reciprocity, latency, influence, communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.calendar import month_start, seconds_between
from socialpulse.functions.numeric import half_up_ratio
from socialpulse.functions.numeric import half_up_ratio_sql as _half_up_sql
from socialpulse.operators.graph import connected_components, modularity_communities, pagerank, triangles_per_node
from socialpulse.operators.profiles import zero_fill_join
from socialpulse.session import written
from socialpulse.sources.tables import SocialTables


def follow_backs(t: SocialTables) -> DataFrame:
    """Every follows row x→y created strictly after a row y→x: x followed y back.

    An equi-join on the reversed pair with the time order as a residual condition;
    repeated rows match once per pair of rows.
    """
    later = t.follows.select(
        F.col("follower_id").alias("x"), F.col("followee_id").alias("y"), F.col("created_at").alias("followed_back_at")
    )
    earlier = t.follows.select(
        F.col("followee_id").alias("x"),
        F.col("follower_id").alias("y"),
        F.col("created_at").alias("originally_followed_at"),
    )
    return (
        later.join(earlier, ["x", "y"])
        .where(F.col("followed_back_at") > F.col("originally_followed_at"))
        .select(
            F.col("x").alias("followed_back_user"),
            F.col("y").alias("original_follower"),
            "followed_back_at",
            "originally_followed_at",
        )
    )


FOLLOW_BACKS_SQL = """
SELECT a.follower_id AS followed_back_user, a.followee_id AS original_follower,
  a.created_at AS followed_back_at, b.created_at AS originally_followed_at
FROM follows a JOIN follows b ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
WHERE a.created_at > b.created_at
"""


def _distinct_edges(t: SocialTables) -> DataFrame:
    return (
        t.follows.where(F.col("follower_id") != F.col("followee_id"))
        .select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
        .distinct()
    )


def follow_reciprocity(t: SocialTables) -> DataFrame:
    """For each user who follows someone: accounts followed, those following back, and the share."""
    edges = _distinct_edges(t)
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("_back"))
    marked = edges.join(reverse, ["src", "dst"], "left")
    per_user = marked.groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("followings"), F.count("_back").alias("mutual")
    )
    known = t.distinct_users.select(F.col("id").alias("user_id"))
    return per_user.join(known, "user_id", "left_semi").select(
        "user_id", "followings", "mutual", half_up_ratio(F.col("mutual"), F.col("followings"), 4).alias("reciprocity")
    )


FOLLOW_RECIPROCITY_SQL = f"""
WITH e AS (SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows WHERE follower_id <> followee_id),
g AS (
  SELECT e.s AS user_id, count(*) AS followings,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e r WHERE r.s = e.d AND r.d = e.s)) AS mutual
  FROM e WHERE e.s IN (SELECT id FROM users) GROUP BY e.s
)
SELECT user_id, CAST(followings AS BIGINT) AS followings, CAST(mutual AS BIGINT) AS mutual,
  {_half_up_sql('mutual', 'followings', 4)} AS reciprocity FROM g
"""


def follow_back_latency(t: SocialTables) -> DataFrame:
    """Mutual pairs bucketed by whole days between the first edge and the returned edge."""
    edges = (
        t.follows.where((F.col("follower_id") != F.col("followee_id")) & F.col("created_at").isNotNull())
        .groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
        .agg(F.min("created_at").alias("ts"))
    )
    forward = edges.where(F.col("src") < F.col("dst"))
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("ts").alias("ts_back")
    )
    delay = F.abs(seconds_between(F.col("ts"), F.col("ts_back")))
    pairs = forward.join(backward, ["src", "dst"]).where(F.col("ts") != F.col("ts_back"))
    return pairs.groupBy(F.floor(delay / 86_400).cast("long").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("pairs")
    )


FOLLOW_BACK_LATENCY_SQL = """
WITH e AS (
  SELECT follower_id AS s, followee_id AS d, min(created_at) AS ts FROM follows
  WHERE follower_id <> followee_id AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(floor(abs(epoch_us(a.ts) - epoch_us(b.ts)) / 86400000000) AS BIGINT) AS delay_days,
  CAST(count(*) AS BIGINT) AS pairs
FROM e a JOIN e b ON a.s = b.d AND a.d = b.s WHERE a.s < a.d AND a.ts <> b.ts GROUP BY 1
"""


def follower_growth_monthly(t: SocialTables) -> DataFrame:
    """Followers each account gained per calendar month, with its running total.

    A follower counts once per account, in the month of the earliest dated row of the
    edge; self-follows and edges without any dated row are left out.  Edges are first
    reduced to one row each and then counted per account and month (both partial
    aggregates), so the running total is a window over one account's months only: a
    celebrity account contributes one row per month, not one per follower.  Returns
    ``user_id, month, new_followers, followers_to_date``.
    """
    first = (
        t.follows.where((F.col("follower_id") != F.col("followee_id")) & F.col("created_at").isNotNull())
        .groupBy("followee_id", "follower_id")
        .agg(F.min("created_at").alias("first_at"))
    )
    monthly = first.groupBy(F.col("followee_id").alias("user_id"), month_start(F.col("first_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_followers")
    )
    to_date = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "user_id", "month", "new_followers", F.sum("new_followers").over(to_date).alias("followers_to_date")
    )


FOLLOWER_GROWTH_MONTHLY_SQL = """
WITH e AS (
  SELECT followee_id, follower_id, min(created_at) AS first_at FROM follows
  WHERE follower_id <> followee_id AND created_at IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT followee_id AS user_id, CAST(date_trunc('month', first_at) AS DATE) AS month, count(*) AS n
  FROM e GROUP BY 1, 2
)
SELECT user_id, month, CAST(n AS BIGINT) AS new_followers,
  CAST(sum(n) OVER (PARTITION BY user_id ORDER BY month) AS BIGINT) AS followers_to_date
FROM m
"""


def _user_nodes(t: SocialTables) -> DataFrame:
    return t.distinct_users.select(F.col("id").alias("node"))


def _edges_between_users(t: SocialTables, edges: DataFrame) -> DataFrame:
    nodes = _user_nodes(t)
    return edges.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi").join(
        nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )


def follower_pagerank(t: SocialTables, damping: float = 0.85) -> DataFrame:
    """PageRank of every user over distinct follow edges between known users."""
    edges = _edges_between_users(t, _distinct_edges(t))
    ranks = pagerank(_user_nodes(t), edges, damping=damping)
    return ranks.select(F.col("node").alias("user_id"), "pagerank")


def follow_graph_components(t: SocialTables) -> DataFrame:
    """Communities of users joined by follows in either direction, named by their smallest id."""
    edges = t.follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).distinct()
    components = connected_components(_user_nodes(t), _edges_between_users(t, edges))
    return components.select(F.col("node").alias("user_id"), F.col("label").alias("component_id"))


def follow_links(t: SocialTables) -> DataFrame:
    """``low, high``: each pair of users of whom one follows the other, once, the smaller id first."""
    ids = t.users.select("id").distinct()
    ends = t.follows.where("follower_id <> followee_id").select(
        F.least("follower_id", "followee_id").alias("low"), F.greatest("follower_id", "followee_id").alias("high")
    )
    known = ends.distinct().join(ids, F.col("low") == F.col("id"), "left_semi")
    return known.join(ids, F.col("high") == F.col("id"), "left_semi")


def follow_triangles(t: SocialTables) -> DataFrame:
    """For each user, the users linked to them by follows, and how many pairs of those are linked too."""
    links = written(follow_links(t), "follow-links")
    ends = links.select(F.explode(F.array("low", "high")).alias("user_id"))
    parts = [ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))]
    parts.append(triangles_per_node(links).select(F.col("node").alias("user_id"), "triangles"))
    counts = zero_fill_join(t.users.select(F.col("id").alias("user_id")).distinct(), "user_id", parts)
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("links") > 1, F.col("triangles") / pairs))


FOLLOW_TRIANGLES_SQL = """
WITH u AS (SELECT DISTINCT id FROM users), e AS (
  SELECT follower_id AS a, followee_id AS b FROM follows UNION SELECT followee_id, follower_id FROM follows
), l AS (SELECT a, b FROM e WHERE a <> b AND a IN (FROM u) AND b IN (FROM u)),
n AS (SELECT a, count(*) AS links FROM l GROUP BY a),
c AS (SELECT x.a, count(*) AS triangles FROM l x JOIN l y ON y.a = x.b JOIN l z ON z.a = y.b AND z.b = x.a WHERE x.b < y.b GROUP BY x.a)
SELECT u.id AS user_id, coalesce(links, 0) AS links, coalesce(triangles, 0) AS triangles,
  CASE WHEN links > 1 THEN coalesce(triangles, 0) / (links * (links - 1) / 2) END AS clustering
FROM u LEFT JOIN n ON n.a = u.id LEFT JOIN c ON c.a = u.id
"""


def follow_communities(t: SocialTables) -> DataFrame:
    """The circle of users that each user belongs to, named after its smallest user id, and its size.

    Users linked by a follow in either direction are neighbours; one without neighbours is alone.
    """
    found = modularity_communities(written(follow_links(t), "follow-links"))
    sizes = found.groupBy("community").agg(F.min("node").alias("community_id"), F.count(F.lit(1)).alias("members"))
    named = found.join(sizes, "community").select(F.col("node").alias("user_id"), "community_id", "members")
    return t.users.select(F.col("id").alias("user_id")).distinct().join(named, "user_id", "left").select(
        "user_id", F.coalesce("community_id", "user_id").alias("community_id"), F.coalesce("members", F.lit(1)).cast("long").alias("members")
    )


def engagement_from_followers(t: SocialTables) -> DataFrame:
    """Per user, the likes and comments received from others and those by people already following them.

    Only dated reactions and follows count; repeated follows count from the earliest.
    """
    reactions = t.likes.select("user_id", "photo_id", "created_at").unionByName(
        t.comments.select("user_id", "photo_id", "created_at")
    )
    owners = t.photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner_id")).join(
        t.users.select(F.col("id").alias("owner_id")), "owner_id", "left_semi"
    )
    received = reactions.where(F.col("created_at").isNotNull()).join(owners, "photo_id").where("user_id <> owner_id")
    followed = (
        t.follows.where(F.col("created_at").isNotNull())
        .groupBy(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("owner_id"))
        .agg(F.min("created_at").alias("since"))
    )
    counts = (
        received.join(followed, ["user_id", "owner_id"], "left")
        .groupBy(F.col("owner_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("reactions"), F.count_if(F.col("since") <= F.col("created_at")).alias("from_followers"))
    )
    return counts.withColumn("follower_share", F.col("from_followers") / F.col("reactions"))


ENGAGEMENT_FROM_FOLLOWERS_SQL = """
WITH r AS (
  SELECT user_id, photo_id, created_at FROM likes UNION ALL SELECT user_id, photo_id, created_at FROM comments
)
SELECT p.user_id, count(*) AS reactions,
  count(*) FILTER (EXISTS (
    SELECT 1 FROM follows f
    WHERE f.follower_id = r.user_id AND f.followee_id = p.user_id AND f.created_at <= r.created_at
  )) AS from_followers, from_followers / reactions AS follower_share
FROM r JOIN photos p ON p.id = r.photo_id
WHERE r.created_at IS NOT NULL AND r.user_id <> p.user_id AND p.user_id IN (SELECT id FROM users)
GROUP BY p.user_id
"""
