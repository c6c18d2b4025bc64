"""Hashtag performance: usage, likes and engagement per tag, co-occurrence, trends,
best posting hours, comment vocabulary and audience size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.functions.calendar import month_start, post_hour
from socialpulse.functions.numeric import half_up_ratio
from socialpulse.functions.numeric import half_up_ratio_sql as _half_up_sql
from socialpulse.functions.text import word_occurrences
from socialpulse.operators.profiles import photo_counts
from socialpulse.operators.ranking import top_k
from socialpulse.operators.topk import top_k_per_group
from socialpulse.session import written
from socialpulse.sources.tables import SocialTables


def _tag_rows(t: SocialTables) -> DataFrame:
    """photo_tags rows, as they stand, whose tag is a tags row and whose photo is a photos row."""
    tags = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    photos = t.photos.select(F.col("id").alias("photo_id"))
    return t.photo_tags.join(tags, "tag_id").join(photos, "photo_id", "left_semi")


def _tag_photos(t: SocialTables, require_photo: bool = True) -> DataFrame:
    """Distinct ``(photo_id, tag_id, tag_name)`` links to known tags (and known photos)."""
    tags = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    links = t.photo_tags.where(F.col("photo_id").isNotNull()).select("photo_id", "tag_id").distinct().join(tags, "tag_id")
    if require_photo:
        links = links.join(t.photos.select(F.col("id").alias("photo_id")), "photo_id", "left_semi")
    return links


def hashtag_avg_likes(t: SocialTables) -> DataFrame:
    """Likes per distinct photo for each used tag name, rounded half up to 2 places."""
    likes = photo_counts(t, ["likes"]).select("photo_id", "likes")
    rows = _tag_rows(t).join(likes, "photo_id")
    return rows.groupBy("tag_name").agg(
        half_up_ratio(F.sum("likes"), F.count_distinct("photo_id"), 2).alias("avg_likes")
    )


HASHTAG_AVG_LIKES_SQL = f"""
WITH r AS (
  SELECT t.tag_name, pt.photo_id, (SELECT count(*) FROM likes l WHERE l.photo_id = pt.photo_id) AS likes
  FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id JOIN photos p ON p.id = pt.photo_id
)
SELECT tag_name, {_half_up_sql('sum(likes)', 'count(DISTINCT photo_id)', 2)} AS avg_likes FROM r GROUP BY tag_name
"""


def hashtag_engagement(t: SocialTables, k: int = 10, basis: str = "as_written") -> DataFrame:
    """Top ``k`` hashtags with their photos, engagement and engagement per photo.

    ``basis='as_written'`` keeps the established figures: engagement is the tag's rows, so
    the rate is 1 unless rows repeat, and tags rank by rows.  ``'received'`` counts likes
    and comments rows on the tag's distinct photos and ranks tags by that rate.
    """
    if basis == "as_written":
        per_tag = _tag_rows(t).groupBy("tag_id", "tag_name").agg(
            F.count_distinct("photo_id").alias("total_photos"), F.count(F.lit(1)).alias("total_engagement")
        )
        order = [F.col("total_engagement").desc(), F.col("tag_id").asc()]
    elif basis == "received":
        per_photo = photo_counts(t, ["likes", "comments"]).select(
            "photo_id", (F.col("likes") + F.col("comments")).alias("engagement")
        )
        per_tag = (
            _tag_photos(t)
            .join(per_photo, "photo_id")
            .groupBy("tag_id", "tag_name")
            .agg(F.count(F.lit(1)).alias("total_photos"), F.sum("engagement").alias("total_engagement"))
        )
        order = None
    else:
        raise ValueError("basis must be 'as_written' or 'received'")
    scored = per_tag.withColumn(
        "engagement_rate", half_up_ratio(F.col("total_engagement"), F.col("total_photos"), 4)
    )
    if order is None:
        order = [F.col("engagement_rate").desc(), F.col("tag_id").asc()]
    return top_k(scored, k, order).select("tag_name", "total_photos", "total_engagement", "engagement_rate")


HASHTAG_ENGAGEMENT_SQL = f"""
WITH g AS (
  SELECT t.id, t.tag_name, CAST(count(DISTINCT pt.photo_id) AS BIGINT) AS total_photos,
    CAST(count(*) AS BIGINT) AS total_engagement
  FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id JOIN photos p ON p.id = pt.photo_id GROUP BY t.id, t.tag_name
)
SELECT tag_name, total_photos, total_engagement,
  {_half_up_sql('total_engagement', 'total_photos', 4)} AS engagement_rate
FROM g ORDER BY total_engagement DESC, id LIMIT 10
"""

HASHTAG_ENGAGEMENT_RECEIVED_SQL = f"""
WITH tp AS (SELECT DISTINCT pt.photo_id, t.id, t.tag_name FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id
            JOIN photos p ON p.id = pt.photo_id),
g AS (
  SELECT id, tag_name, CAST(count(*) AS BIGINT) AS total_photos,
    CAST(sum((SELECT count(*) FROM likes l WHERE l.photo_id = tp.photo_id)
           + (SELECT count(*) FROM comments c WHERE c.photo_id = tp.photo_id)) AS BIGINT) AS total_engagement
  FROM tp GROUP BY id, tag_name
), r AS (SELECT *, {_half_up_sql('total_engagement', 'total_photos', 4)} AS engagement_rate FROM g)
SELECT tag_name, total_photos, total_engagement, engagement_rate FROM r ORDER BY engagement_rate DESC, id LIMIT 10
"""


def _pair_counts(links: DataFrame) -> DataFrame:
    """``(a, b, photos)``: photos carrying both tag ids a < b, from distinct (photo, tag) links.

    Photos are first grouped by their whole tag set, and pairs are generated once per
    distinct set, weighted by its number of photos: far fewer pairs than one per photo.
    """
    sets = links.groupBy("photo_id").agg(F.array_sort(F.collect_list("tag_id")).alias("tag_set"))
    weighted = sets.where(F.size("tag_set") > 1).groupBy("tag_set").agg(F.count(F.lit(1)).alias("weight"))
    pairs = weighted.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("tag_set"),
                    lambda a, i: F.transform(
                        F.slice(F.col("tag_set"), i + 2, F.size(F.col("tag_set"))),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair"),
        "weight",
    )
    return pairs.groupBy(F.col("pair.a").alias("a"), F.col("pair.b").alias("b")).agg(F.sum("weight").alias("photos"))


def tag_cooccurrence(t: SocialTables) -> DataFrame:
    """Photos carrying each unordered pair of distinct known tags."""
    counts = _pair_counts(_tag_photos(t, require_photo=False))
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    return (
        counts.join(names.withColumnsRenamed({"tag_id": "a", "tag_name": "tag_a"}), "a")
        .join(names.withColumnsRenamed({"tag_id": "b", "tag_name": "tag_b"}), "b")
        .select("tag_a", "tag_b", F.col("photos").cast("long"))
    )


TAG_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT pt.photo_id, t.id, t.tag_name FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, CAST(count(*) AS BIGINT) AS photos
FROM l a JOIN l b ON a.photo_id = b.photo_id AND a.id < b.id GROUP BY a.tag_name, b.tag_name
"""


def hashtag_best_posting_hour(t: SocialTables) -> DataFrame:
    """For each tag, the UTC posting hour whose photos draw the most likes per photo."""
    per_photo = photo_counts(t, ["likes"]).where(F.col("created_dat").isNotNull())
    slots = (
        _tag_photos(t)
        .join(per_photo.select("photo_id", "likes", post_hour(F.col("created_dat")).alias("hour")), "photo_id")
        .groupBy("tag_id", "tag_name", "hour")
        .agg(F.count(F.lit(1)).alias("photos"), F.sum("likes").alias("likes"))
    )
    # At most 24 rows per tag: rank them by likes per photo, earliest hour first on a tie.
    best = slots.withColumn("_rate", F.col("likes") / F.col("photos")).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("tag_id").orderBy(F.col("_rate").desc(), F.col("hour").asc()))
    )
    return best.where(F.col("_rn") == 1).select(
        "tag_name",
        F.col("hour").alias("best_hour"),
        "photos",
        half_up_ratio(F.col("likes"), F.col("photos"), 4).alias("avg_likes"),
    )


HASHTAG_BEST_POSTING_HOUR_SQL = f"""
WITH tp AS (SELECT DISTINCT pt.photo_id, t.id, t.tag_name FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id),
s AS (
  SELECT tp.id, tp.tag_name, CAST(hour(p.created_dat) AS BIGINT) AS hour, count(*) AS photos,
    sum((SELECT count(*) FROM likes l WHERE l.photo_id = p.id)) AS likes
  FROM tp JOIN photos p ON p.id = tp.photo_id WHERE p.created_dat IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY likes::DOUBLE / photos DESC, hour) AS rn FROM s
)
SELECT tag_name, hour AS best_hour, CAST(photos AS BIGINT) AS photos,
  {_half_up_sql('likes', 'photos', 4)} AS avg_likes FROM r WHERE rn = 1
"""


def hashtag_trend_monthly(t: SocialTables) -> DataFrame:
    """Uses of each tag on photos posted in each UTC calendar month."""
    photos = t.photos.where(F.col("created_dat").isNotNull()).select(
        F.col("id").alias("photo_id"), month_start(F.col("created_dat")).alias("month")
    )
    return (
        _tag_photos(t, require_photo=False)
        .join(photos, "photo_id")
        .groupBy("month", "tag_name")
        .agg(F.count(F.lit(1)).alias("photos"))
    )


HASHTAG_TREND_MONTHLY_SQL = """
WITH tp AS (SELECT DISTINCT pt.photo_id, pt.tag_id FROM photo_tags pt)
SELECT CAST(date_trunc('month', p.created_dat) AS DATE) AS month, t.tag_name, CAST(count(*) AS BIGINT) AS photos
FROM tp JOIN photos p ON p.id = tp.photo_id JOIN tags t ON t.id = tp.tag_id
WHERE p.created_dat IS NOT NULL GROUP BY 1, 2
"""


def comment_keywords_by_tag(t: SocialTables, k: int = 5) -> DataFrame:
    """The ``k`` most frequent comment words on the photos of each tag."""
    words = word_occurrences(t.comments.where(F.col("photo_id").isNotNull()), keep=("photo_id",))
    per_photo = words.groupBy("photo_id", "word").agg(F.count(F.lit(1)).alias("n"))
    links = _tag_photos(t, require_photo=False).select("photo_id", "tag_id", "tag_name")
    per_tag = links.join(per_photo, "photo_id").groupBy("tag_id", "tag_name", "word").agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(
        per_tag,
        ["tag_id"],
        [F.col("n").desc(), F.col("word").asc()],
        k,
        rank_name="word_rank",
        spread_by=F.col("word"),
    )
    return ranked.select("tag_name", "word_rank", "word", F.col("n").cast("long"))


def _tag_audience_sketches(t: SocialTables, lg_config_k: int) -> DataFrame:
    """``tag_id, tag_name, sketch``: a HyperLogLog sketch of the users who liked or
    commented on each tag's photos.

    One sketch per photo is built where the reactions are, then the sketches of a tag's
    photos are unioned: no reaction row is copied once per tag.
    """
    reactions = (
        t.likes.select("photo_id", "user_id")
        .unionByName(t.comments.select("photo_id", "user_id"))
        .where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
    )
    sketches = reactions.groupBy("photo_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    links = _tag_photos(t, require_photo=False).select("photo_id", "tag_id", "tag_name")
    return links.join(sketches, "photo_id").groupBy("tag_id", "tag_name").agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_distinct_engagers_per_tag(t: SocialTables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users who liked or commented on each tag's photos."""
    return _tag_audience_sketches(t, lg_config_k).select(
        "tag_name", F.hll_sketch_estimate("sketch").cast("double").alias("engagers")
    )


def tag_audience_overlap(t: SocialTables, k: int = 20, lg_config_k: int = 14) -> DataFrame:
    """How much of their audience the ``k`` tags with the largest audiences share, pair by pair.

    A tag's audience is the set of users who liked or commented on its photos, held as
    one HyperLogLog sketch per tag.  The ``k`` tags with the largest estimated audience
    (ties by smaller tag id) are paired; for each pair the union of the two sketches
    estimates ``|A u B|``, and ``|A n B| = |A| + |B| - |A u B|`` (clipped to
    ``[0, min(|A|, |B|)]``).  ``jaccard`` is the shared audience over the union.  Only
    the ``k`` sketch rows meet in the pairing, so its size is bounded by ``k``, not by
    the data.  Returns ``tag_a, tag_b, audience_a, audience_b, shared_audience, jaccard``
    with ``tag_a`` the one with the larger audience.
    """
    sketches = _tag_audience_sketches(t, lg_config_k).withColumn(
        "audience", F.hll_sketch_estimate("sketch").cast("double")
    )
    top = top_k(sketches, k, [F.col("audience").desc(), F.col("tag_id").asc()]).withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("audience").desc(), F.col("tag_id").asc()))
    )
    a = top.select(*[F.col(c).alias(f"{c}_a") for c in ("position", "tag_name", "sketch", "audience")])
    b = top.select(*[F.col(c).alias(f"{c}_b") for c in ("position", "tag_name", "sketch", "audience")])
    pairs = a.join(b, F.col("position_a") < F.col("position_b"))
    union = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b")).cast("double")
    shared = F.least(
        F.greatest(F.col("audience_a") + F.col("audience_b") - union, F.lit(0.0)),
        F.least("audience_a", "audience_b"),
    )
    return pairs.select(
        F.col("tag_name_a").alias("tag_a"),
        F.col("tag_name_b").alias("tag_b"),
        "audience_a",
        "audience_b",
        shared.alias("shared_audience"),
        F.when(union > 0, shared / union).alias("jaccard"),
    )


COMMENT_KEYWORDS_BY_TAG_SQL = """
WITH w AS (
  SELECT photo_id, unnest(regexp_split_to_array(lower(comment_text), '[ \\t\\n\\x0B\\f\\r]+')) AS word
  FROM comments WHERE comment_text IS NOT NULL
), tp AS (SELECT DISTINCT pt.photo_id, t.id, t.tag_name FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id),
g AS (
  SELECT tp.id, tp.tag_name, w.word, count(*) AS n FROM tp JOIN w ON w.photo_id = tp.photo_id
  WHERE w.word <> '' GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, word) AS word_rank FROM g)
SELECT tag_name, CAST(word_rank AS BIGINT) AS word_rank, word, CAST(n AS BIGINT) AS n FROM r WHERE word_rank <= 5
"""


def hashtag_pair_lift(t: SocialTables) -> DataFrame:
    """How much more often two tags share a photo than their separate use predicts.

    Over photos carrying at least one known tag (P of them), a pair used together on
    n_ab photos, by tags on n_a and n_b photos, has lift n_ab * P / (n_a * n_b), rounded
    half up to 4 places; 1 means independence.
    """
    links = _tag_photos(t, require_photo=False)
    counts = _pair_counts(links)
    per_tag = links.groupBy("tag_id", "tag_name").agg(F.count(F.lit(1)).alias("n"))
    # The number of tagged photos is a scalar subquery: one value shipped with the plan.
    tagged = links.agg(F.count_distinct("photo_id")).scalar()
    a = per_tag.withColumnsRenamed({"tag_id": "a", "tag_name": "tag_a", "n": "photos_a"})
    b = per_tag.withColumnsRenamed({"tag_id": "b", "tag_name": "tag_b", "n": "photos_b"})
    joined = counts.join(a, "a").join(b, "b")
    return joined.select(
        "tag_a",
        "tag_b",
        F.col("photos").cast("long").alias("photos"),
        "photos_a",
        "photos_b",
        half_up_ratio(
            F.col("photos").cast("decimal(38,0)") * tagged,
            F.col("photos_a").cast("decimal(38,0)") * F.col("photos_b"),
            4,
        ).alias("lift"),
    )


HASHTAG_PAIR_LIFT_SQL = """
WITH l AS (SELECT DISTINCT pt.photo_id, t.id, t.tag_name FROM photo_tags pt JOIN tags t ON pt.tag_id = t.id),
n AS (SELECT id, count(*) AS c FROM l GROUP BY id),
p AS (SELECT count(DISTINCT photo_id) AS total FROM l),
g AS (SELECT a.id AS ia, b.id AS ib, a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS photos
      FROM l a JOIN l b ON a.photo_id = b.photo_id AND a.id < b.id GROUP BY 1, 2, 3, 4)
SELECT g.tag_a, g.tag_b, CAST(g.photos AS BIGINT) AS photos, CAST(na.c AS BIGINT) AS photos_a,
  CAST(nb.c AS BIGINT) AS photos_b,
  ((2 * CAST(g.photos * p.total AS HUGEINT) * 10000 + na.c * nb.c) // (2 * na.c * nb.c))::DOUBLE / 10000 AS lift
FROM g JOIN n na ON na.id = g.ia JOIN n nb ON nb.id = g.ib, p
"""


def frequent_hashtag_sets(t: SocialTables, share: int = 1000, least: int = 3) -> DataFrame:
    """Sets of three or more tags that stand together on enough photos.

    Enough is one in ``share`` of the photos with a known tag, and ``least`` at least.  The sets are
    grown from frequent-pattern trees, which Spark builds per group of tags; only photos with three tags or more
    are given to them, as no other photo carries such a set.
    """
    spark = t.photo_tags.sparkSession
    known = t.photo_tags.join(t.tags.select(F.col("id").alias("tag_id")), "tag_id", "left_semi")
    photos = written(known.groupBy("photo_id").agg(F.collect_set("tag_id").alias("items")), "photo-tag-sets")
    rich = photos.where(F.size("items") >= 3).select("items")
    total, transactions = photos.count(), rich.count()
    names = "tag_ids string, tag_names string, size long, photos long"
    needed = max(least, -(-total // share))
    if needed > transactions:
        return spark.createDataFrame([], names)
    # Half a photo below the bound, so that rounding cannot raise it.
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / transactions).fit(rich)
    sets = model.freqItemsets.where(F.size("items") >= 3).select(F.sort_array("items").alias("items"), "freq")
    each = sets.select("items", "freq", F.explode("items").alias("id")).join(t.tags.select("id", "tag_name"), "id")
    named = each.groupBy("items", "freq").agg(F.sort_array(F.collect_list(F.struct("id", "tag_name"))).alias("tags"))
    return named.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("tag_ids"),
        F.array_join("tags.tag_name", ",").alias("tag_names"),
        F.size("items").cast("long").alias("size"),
        F.col("freq").alias("photos"),
    )


FREQUENT_HASHTAG_SETS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT photo_id, tag_id FROM photo_tags WHERE tag_id IN (SELECT id FROM tags)),
s(photo_id, last, ids, names) AS (
  SELECT photo_id, tag_id, [tag_id], [tag_name] FROM p JOIN tags ON id = tag_id
  UNION ALL
  SELECT s.photo_id, p.tag_id, list_append(ids, p.tag_id), list_append(names, tag_name)
  FROM s JOIN p ON p.photo_id = s.photo_id AND p.tag_id > s.last JOIN tags ON tags.id = p.tag_id
)
SELECT array_to_string(ids, ',') AS tag_ids, array_to_string(names, ',') AS tag_names, len(ids) AS size, count(*) AS photos
FROM s WHERE len(ids) >= 3 GROUP BY ids, names
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT count(DISTINCT photo_id) FROM p)
"""
