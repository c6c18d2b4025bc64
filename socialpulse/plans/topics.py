"""Topics that people write about in comments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.operators.topic_model import learn_topics, main_topics
from socialpulse.session import written
from socialpulse.sources.tables import SocialTables


def comment_topics(
    t: SocialTables, k: int = 10, terms: int = 10, vocabulary: int = 20_000, max_iter: int = 20, seed: int = 7
) -> DataFrame:
    """The ``terms`` heaviest words of each of ``k`` topics, learned by latent Dirichlet allocation.

    Words are lower-cased runs of letters, digits and marks inside them; English function words, and words in
    fewer than five comments, say nothing about a topic.  Only the ``vocabulary`` most frequent others are learned, which
    bounds the model that tasks and driver hold; each step learns from a sample of the comments (online variational Bayes),
    so steps stay short on any number of them.  ``comments`` counts those whose main topic it is.
    Without any such word there are no topics.
    """
    # Separated by anything but letters, digits, combining marks and apostrophes.
    words = F.split(F.lower("comment_text"), r"[^\p{L}\p{N}\p{M}']+")
    texts = t.comments.select(F.array_remove(words, "").alias("words")).where(F.size("words") > 0)
    texts = written(texts, "comment-words")
    spark = texts.sparkSession
    # A comment counts once for a word, where it first stands.
    first = F.expr("array_position(words, word) = place + 1")
    counts = texts.select("words", F.posexplode("words").alias("place", "word")).groupBy("word")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.count_if(first).alias("comments")).where("comments >= 5")
    known = counts.where(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
    names = [row["word"] for row in known.orderBy(F.desc("n"), "word").limit(vocabulary).collect()]
    if not names:
        return spark.createDataFrame([], "topic long, comments long, rank long, word string, weight double")
    shared = spark.sparkContext.broadcast(names)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = pa.array(shared.value)
        for batch in batches:
            numbers = pc.index_in(pc.list_flatten(batch.column(0)), learned)
            kept = numbers.is_valid()
            ends = np.r_[0, np.cumsum(kept.to_numpy(zero_copy_only=False))]
            starts = np.r_[0, np.cumsum(pc.list_value_length(batch.column(0)).to_numpy())]
            bags = pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), numbers.filter(kept))
            # Comments without a learned word have no main topic.
            yield pa.RecordBatch.from_arrays([bags.filter(pc.greater(pc.list_value_length(bags), 0))], ["bag"])

    # Spread over all cores: every step of the learner reads them again.
    bags = texts.mapInArrow(numbered, "bag array<int>").repartition(spark.sparkContext.defaultParallelism)
    bags = written(bags, "comment-bags")
    learned, prior = learn_topics(bags, len(names), k, max_iter, seed)
    weights = learned / learned.sum(axis=0)
    heaviest = [
        (topic, rank, names[word], float(weights[word, topic]))
        for topic in range(k)
        for rank, word in enumerate(np.argsort(-weights[:, topic], kind="stable")[:terms].tolist(), 1)
    ]
    topics = spark.createDataFrame(heaviest, "topic long, rank long, word string, weight double")
    return topics.join(main_topics(bags, learned, prior), "topic", "left").select(
        "topic", F.coalesce("texts", F.lit(0)).alias("comments"), "rank", "word", "weight"
    )
