"""Words of texts as Spark expressions, and the search for places around rare words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters; all other characters belong to words.
GAP = r"[\x00-/:-`{-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order: runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), GAP), "")


def frequencies(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``word, n``: how often each word of ``vocabulary`` stands in all texts; absent ones are left out."""
    every = docs.select(F.explode(words(F.col("text"))).alias("word"))
    return every.join(vocabulary.select("word"), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def places(docs: DataFrame, anchors: DataFrame, reach: int) -> DataFrame:
    """Every place in ``docs`` (``doc_id, text``) where a word of ``anchors`` stands.

    The words of ``anchors`` (column ``word``) become part of the plan and its rows go to every
    task: pass a bounded number.  Adds ``doc_id, at`` (from 0), ``before`` and ``after``: up
    to ``reach`` words on either side, the nearest first.
    """
    wanted = [row["word"] for row in anchors.select("word").distinct().collect()]

    def found(word: Column, at: Column) -> Column:
        first = F.greatest(at - reach, F.lit(0))
        before = F.reverse(F.slice("words", first + 1, at - first))
        place = F.struct(at.alias("at"), word.alias("word"), before.alias("before"), F.slice("words", at + 2, reach).alias("after"))
        return F.when(word.isin(wanted), place)

    all_words = docs.select("doc_id", words(F.col("text")).alias("words"))
    each = all_words.select("doc_id", F.explode(F.array_compact(F.transform("words", found))).alias("place"))
    return each.select("doc_id", "place.*").join(F.broadcast(anchors), "word")
