"""Documents that repeat passages of benchmark items.

A prefix-filtered set join.  An item's shingles are its windows of ``window`` words.  A
document that holds a window holds its rarest word, so one rare word per window is enough to
find all candidates; neighbouring windows mostly share theirs.  Words are ranked by their count in all
documents.  At each place of such a word the two texts are compared outwards, which
verifies every window around it at once, word for word and position for position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table, written
from socialpulse.llm.words import frequencies, places, words

#: Anchors searched for in one pass over the documents; more items take more passes.
ANCHORS_PER_PASS = 5_000


def window_anchors(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The rarest word of every window of every item, with the item's words around it.

    Returns ``item_id, word, need, item_before, item_after``; ``need`` is the number of words in
    a row that make up a window.
    """
    items = benchmark.select(F.col("item_id").cast("string"), words(F.col("text")).alias("words")).distinct()
    each = items.select("item_id", "words", F.posexplode("words").alias("p", "word"))
    each = written(each, "benchmark-words")
    counts = written(frequencies(docs, each.select("word").distinct()), "benchmark-word-counts")
    item = Window.partitionBy("item_id", "words").orderBy("p")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "p", "word")).over(item.rowsBetween(0, window - 1))
    size = F.size("words")
    first = F.greatest(F.col("p") - (window - 1), F.lit(0))
    return (
        each.join(counts, "word", "left")
        .withColumn("rarest", rarest)
        .where(F.col("p") <= F.greatest(size - window, F.lit(0)))
        .select("item_id", "words", "rarest.p", "rarest.word")
        .distinct()
        .select(
            "item_id",
            "word",
            F.least(size, F.lit(window)).alias("need"),
            F.reverse(F.slice("words", first + 1, F.col("p") - first)).alias("item_before"),
            F.slice("words", F.col("p") + 2, window - 1).alias("item_after"),
        )
    )


def equal_run(a: str, b: str) -> Column:
    """How many leading elements two arrays have in common."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1


def shared_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, start, end, item_id``: passages that hold windows of an item, by word position.

    Every occurrence of every window lies in at least one passage, and all words of a
    passage belong to such occurrences.  An item shorter than ``window``, but not empty, is one window.
    """
    anchors = written(window_anchors(docs, benchmark, window), "benchmark-anchors")
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    found = []
    for i in range(max(1, passes)):
        some = anchors.where(F.pmod(F.xxhash64("word", "item_id"), F.lit(passes)) == i) if passes > 1 else anchors
        found.append(
            places(docs, some, window - 1)
            .withColumn("back", equal_run("before", "item_before"))
            .withColumn("on", equal_run("after", "item_after"))
            .where(F.col("back") + F.col("on") + 1 >= F.col("need"))
            .select("doc_id", (F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("on")).alias("end"), "item_id")
        )
    return reduce(DataFrame.unionAll, found)


def covered(ranges: Column) -> Column:
    """How many positions a set of ranges ``start, end`` (both included) covers."""

    def add(so_far: Column, r: Column) -> Column:
        fresh = r["end"] - F.greatest(r["start"] - 1, so_far["reach"])
        return F.struct(
            (so_far["n"] + F.greatest(fresh, F.lit(0))).alias("n"), F.greatest(so_far["reach"], r["end"]).alias("reach")
        )

    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(F.sort_array(ranges), nothing, add, lambda total: total["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns ``doc_id, n_words, n_hit, item_ids`` (sorted as strings) and ``contaminated``: at
    least one word in ``share`` is hit.  ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.
    Null and empty texts have no words and are clean; an empty benchmark leaves all
    clean.  Repeated rows are judged each; rows that share an id share its hits, rows
    without id count as one such group; items without id are hit but not listed.
    """
    hits = (
        shared_passages(docs, benchmark, window)
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"), F.collect_set("item_id").alias("item_ids"))
    )
    n_hit = F.coalesce(covered(F.col("ranges")), F.lit(0).cast("long"))
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array().cast("array<string>"))).alias("item_ids"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Hit words and a digest of the hit items for every document."""
    docs = read_table(spark, root, "documents", "doc_id long, text string")
    found = contamination(docs, read_table(spark, root, "benchmark", "item_id long, text string"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
