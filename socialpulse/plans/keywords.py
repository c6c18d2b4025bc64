"""Comment vocabulary: most frequent words, exactly and with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.functions.text import word_occurrences
from socialpulse.operators.ranking import top_k
from socialpulse.sources.tables import SocialTables


def popular_keywords(t: SocialTables, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words in comment texts, ties by word."""
    counts = word_occurrences(t.comments).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])


def approx_top_keywords(t: SocialTables, support: float = 0.01) -> DataFrame:
    """Every word making up at least ``support`` of all word occurrences, with its count.

    A first pass finds candidates with the frequent-items summary of Karp, Schenker and
    Papadimitriou (``DataFrame.freqItems``), whose memory per task is bounded by
    1 / threshold counters; the threshold is half the support so that no word at the
    support is missed.  A second pass counts only those few candidates exactly.
    """
    occurrences = word_occurrences(t.comments)
    summary = occurrences.freqItems(["word"], support / 2)
    candidates = summary.select(F.explode(F.col("word_freqItems")).alias("word"))
    total = occurrences.agg(F.count(F.lit(1))).scalar()
    counts = occurrences.join(F.broadcast(candidates), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.where(F.col("n") >= F.lit(support) * total).select("word", "n")


# Words as DuckDB splits them: lower-cased, split on the same six white-space characters.
_WORDS_SQL = """
SELECT photo_id, unnest(regexp_split_to_array(lower(comment_text), '[ \\t\\n\\x0B\\f\\r]+')) AS word
FROM comments WHERE comment_text IS NOT NULL
"""

POPULAR_KEYWORDS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_WORDS_SQL}) w WHERE word <> ''
GROUP BY word ORDER BY n DESC, word LIMIT 10
"""
