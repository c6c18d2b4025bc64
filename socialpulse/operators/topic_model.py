"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Comments are short, so nearly all of the time would go into the overhead of inferring each on its own.  Here
tasks infer thousands of texts of similar length at once.  Each step is one Spark job that
returns a row of sums per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places for words that are inferred together.
BLOCK_CELLS = 32_768


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive ``x``."""
    y = x + 6
    square = 1 / (y * y)
    series = np.log(y) - 0.5 / y - square * (1 / 12 - square * (1 / 120 - square / 252))
    return series - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of :func:`digamma`."""
    y = x + 6
    series = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)
    return series + sum(1 / (x + i) ** 2 for i in range(6))


def infer(
    cells: np.ndarray, present: np.ndarray, likely: np.ndarray, prior: np.ndarray, dice: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights of each text (topics by texts), and each place's share in every topic's sums.

    ``cells`` holds the word numbers (places by texts), ``present`` is 0 where a text has ended, ``likely`` is
    each word's weight in each topic.  A text is done when its weights change by less than 0.001 on average.
    Texts start from random weights: from equal ones, all texts on one matter would fall for the same topic
    in the first step, and two matters often for one.
    """
    words = np.ascontiguousarray(likely[cells].transpose(2, 0, 1))
    weights = dice.gamma(100, 1 / 100, (len(prior), cells.shape[1]))
    going = np.arange(cells.shape[1])
    own, here, old = words, present, weights.copy()
    while len(going):
        theta = np.exp(digamma(old))
        norm = np.einsum("kd,kld->ld", theta, own) + 1e-100
        new = prior[:, None] + theta * np.einsum("kld,ld->kd", own, here / norm)
        weights[:, going] = new
        moving = np.abs(new - old).mean(axis=0) >= 1e-3
        old = new
        if 2 * np.count_nonzero(moving) <= len(going):
            going, own, here, old = going[moving], own[:, :, moving], here[:, moving], new[:, moving]
    theta = np.exp(digamma(weights))
    norm = np.einsum("kd,kld->ld", theta, words) + 1e-100
    return weights, theta[:, None, :] * (present / norm)


def blocks(bags: pa.Array, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lists of word numbers as ``cells`` and ``present``, texts of similar length together."""
    starts = bags.offsets.to_numpy()
    lengths = np.diff(starts)
    words = bags.values.to_numpy()
    order = np.argsort(lengths, kind="stable")
    while len(order):
        # From the longest down, so that the first text sets the height.
        height = lengths[order[-1]]
        some, order = order[-max(1, BLOCK_CELLS // height) :], order[: -max(1, BLOCK_CELLS // height)]
        place = np.arange(height)[:, None]
        present = place < lengths[some]
        cells = np.where(present, words[np.minimum(starts[some] + place, len(words) - 1)], n_words)
        yield cells, present.astype(float)


def learn_topics(
    bags: DataFrame, n_words: int, k: int, max_iter: int, seed: int, share: float = 0.2
) -> tuple[np.ndarray, np.ndarray]:
    """Weight of every word in each of ``k`` topics, and the prior weight of the topics.

    ``bags`` has a column ``bag`` of word numbers below ``n_words``, none of them empty.  Each of the ``max_iter``
    steps learns from another random ``share`` of the texts.
    """
    dice = np.random.default_rng(seed)
    # Spark's own learner, stopped before its first step, draws the random start.
    empty = bags.sparkSession.createDataFrame([(Vectors.sparse(n_words, {}),)], ["features"])
    topics = LDA(k=k, maxIter=0, seed=seed, optimizer="online").fit(empty).topicsMatrix().toArray()
    prior = np.full(k, 1 / k)
    n_texts = bags.count()
    names = [f"topic{i}" for i in range(k)]
    for step in range(1, max_iter + 1):
        likely = np.exp(digamma(topics) - digamma(topics.sum(axis=0)))
        sums = bags.sample(share, int(dice.integers(1 << 31))).mapInArrow(
            _sums(bags, likely, prior, int(dice.integers(1 << 31))), ", ".join(["word long", *(f"{name} double" for name in names)])
        )
        # A row per word, one for the topics' mean logarithms and one for the number of texts.
        found = sums.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
        total = np.zeros((n_words + 2, k))
        total[found["word"].to_numpy(np.int64)] = found[names].to_numpy(float)
        n = total[n_words + 1, 0]
        if not n:
            continue
        rate = (1024 + step) ** -0.51
        topics = (1 - rate) * topics + rate * (total[:n_words] * likely * (n_texts / n) + 1 / k)
        # A Newton step for the prior (Huang, 2005).
        slope = n * (digamma(prior.sum()) - digamma(prior)) + total[n_words]
        bend = -n * trigamma(prior)
        shift = (slope / bend).sum() / (1 / (n * trigamma(prior.sum())) + (1 / bend).sum())
        moved = prior - rate * (slope - shift) / bend
        prior = moved if (moved > 0).all() else prior
    return topics, prior


def _sums(
    bags: DataFrame, likely: np.ndarray, prior: np.ndarray, seed: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n_words, k = likely.shape
    # A last word, certain in every topic, fills the places behind the end of a text.
    shared = bags.sparkSession.sparkContext.broadcast((np.vstack([likely, np.ones(k)]), prior))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dice = np.random.default_rng([seed, TaskContext.get().partitionId()])
        total = np.zeros((k, n_words + 2))
        for batch in batches:
            for cells, present in blocks(batch.column(0), n_words):
                weights, parts = infer(cells, present, *shared.value, dice)
                for topic in range(k):
                    total[topic, : n_words + 1] += np.bincount(cells.ravel(), parts[topic].ravel(), n_words + 1)
                total[:, n_words] += (digamma(weights) - digamma(weights.sum(axis=0))).sum(axis=1)
                total[0, n_words + 1] += cells.shape[1]
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], ["word", *(f"topic{i}" for i in range(k))])

    return sums


def main_topics(bags: DataFrame, topics: np.ndarray, prior: np.ndarray) -> DataFrame:
    """``topic, texts``: how many texts have each topic as their heaviest."""
    likely = np.exp(digamma(topics) - digamma(topics.sum(axis=0)))
    n_words, k = likely.shape
    shared = bags.sparkSession.sparkContext.broadcast((np.vstack([likely, np.ones(k)]), prior))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dice = np.random.default_rng(TaskContext.get().partitionId())
        n = np.zeros(k, np.int64)
        for batch in batches:
            for cells, present in blocks(batch.column(0), n_words):
                n += np.bincount(infer(cells, present, *shared.value, dice)[0].argmax(axis=0), minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(n)], ["topic", "texts"])

    return bags.mapInArrow(count, "topic long, texts long").groupBy("topic").agg(F.sum("texts").alias("texts"))
