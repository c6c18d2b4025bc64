"""Approximate nearest neighbours by inner product, over stable random projections.

After Sun et al. (2014): vectors are projected to a few dimensions with a Gaussian matrix and
indexed by a kd-tree there.  A query visits the tree's leaves from the nearest on and
verifies their vectors with the true measure.  The squared ratio of projected to true
distance follows a chi-square distribution, which says how likely a vector closer than the
best ones found still waits in an unvisited leaf; the search stops when that is small.

Inner products become distances by one more coordinate that gives all vectors of a block
the same length.  Every task indexes the vectors it reads, in blocks, and answers all queries
from each block; the queries come from a shared table, some at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.storage import open_store, read_table
from socialpulse.session import scratch_path

#: Even, so that the chi-square distribution has a short closed form.
PROJECTED = 8
LEAF_VECTORS = 64
BLOCK_VECTORS = 50_000
QUERY_BATCH = 1_000


def chi_square_tail(x: float, freedom: int = PROJECTED) -> float:
    """Probability that a chi-square variable with even ``freedom`` exceeds ``x``."""
    term = total = 1.0
    for i in range(1, freedom // 2):
        term *= x / 2 / i
        total += term
    return exp(-min(x / 2, 700.0)) * total


@dataclass
class Block:
    """Distinct vectors in the order of a kd-tree's leaves, and the ids that share each."""

    vectors: np.ndarray
    ids: list[np.ndarray]
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray
    matrix: np.ndarray
    reach: float


def build_block(ids: np.ndarray, vectors: np.ndarray, keep: int) -> Block:
    """Indexes vectors; of equal ones, the ``keep`` smallest ids can ever be answers."""
    order = np.argsort(ids, kind="stable")
    distinct, member = np.unique(vectors[order], axis=0, return_inverse=True)
    by_vector = np.argsort(member.ravel(), kind="stable")
    cuts = np.cumsum(np.bincount(member.ravel()))[:-1]
    shared = [some[:keep] for some in np.split(ids[order][by_vector], cuts)]
    squares = (distinct**2).sum(axis=1)
    reach = float(squares.max())
    matrix = np.random.default_rng(11).standard_normal((distinct.shape[1] + 1, PROJECTED))
    points = np.c_[distinct, np.sqrt(np.maximum(reach - squares, 0))] @ matrix
    leaves, waiting = [], [np.arange(len(distinct))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_VECTORS:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, axis], half)]
        waiting += [rows[:half], rows[half:]]
    row = np.concatenate(leaves)
    return Block(
        vectors=distinct[row],
        ids=[shared[i] for i in row],
        bounds=np.r_[0, np.cumsum([len(leaf) for leaf in leaves])],
        low=np.array([points[leaf].min(axis=0) for leaf in leaves]),
        high=np.array([points[leaf].max(axis=0) for leaf in leaves]),
        matrix=matrix,
        reach=reach,
    )


def search(block: Block, query: np.ndarray, k: int, miss: float) -> np.ndarray:
    """Positions in the block of at least the ``k`` best vectors found for a query (all, if fewer)."""
    point = query @ block.matrix[:-1]
    gap = np.maximum(block.low - point, 0) + np.maximum(point - block.high, 0)
    far = (gap**2).sum(axis=1)
    order = np.argsort(far)
    length = float(query @ query) + block.reach
    rows, scores = np.empty(0, np.int64), np.empty(0)
    done, step = 0, 4
    while done < len(order):
        some = order[done : done + step]
        fresh = np.concatenate([np.arange(block.bounds[leaf], block.bounds[leaf + 1]) for leaf in some])
        rows, scores = np.r_[rows, fresh], np.r_[scores, block.vectors[fresh] @ query]
        if len(rows) > k:
            kth = np.partition(scores, -k)[-k]
            # Rounding must not decide between equal scores.
            close = scores >= kth - 1e-9 * (1 + abs(kth))
            rows, scores = rows[close], scores[close]
        done += len(some)
        step *= 2
        if done < len(order) and len(rows) >= k:
            true = max(length - 2 * scores.min(), 1e-300)
            if chi_square_tail(far[order[done]] / true) <= miss:
                break
    return rows


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, miss: float = 0.05) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``vec_id, embedding`` that ``is_query`` selects.

    Returns ``query_id, rank, vec_id, score``: the inner product in double precision, largest
    first, ties to the smaller id.  ``miss`` is the chance that a search leaves out a better
    vector.  A row is never its own neighbour.  Rows whose vector is null, empty, all zero or
    not finite take no part, nor do rows without id; only vectors of equal length are compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where("vec_id IS NOT NULL").where(usable("embedding"))
    path = scratch_path(vectors.sparkSession, "queries")
    rows.where(is_query).write.parquet(path)

    def answer(block: Block) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(path)
        for info in store.get_file_info(fs.FileSelector(inner)):
            if not info.base_name.endswith(".parquet"):
                continue
            with store.open_input_file(info.path) as file:
                for batch in pq.ParquetFile(file).iter_batches(QUERY_BATCH):
                    found = []
                    for query_id, embedding in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                        query = np.array(embedding.values)
                        if len(query) != block.vectors.shape[1]:
                            continue
                        near = search(block, query, k + 1, miss)
                        scores = (block.vectors[near] * query).sum(axis=1)
                        ids = [block.ids[i] for i in near]
                        scores = np.repeat(scores, [len(some) for some in ids])
                        ids = np.concatenate(ids)
                        scores, ids = scores[ids != query_id], ids[ids != query_id]
                        best = np.lexsort((ids, -scores))[:k]
                        found.append((np.full(len(best), query_id), ids[best], scores[best]))
                    if found:
                        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def finish(size: int) -> Iterator[pa.RecordBatch]:
            ids, parts = zip(*held.pop(size))
            yield from answer(build_block(np.concatenate(ids), np.concatenate(parts), k + 1))

        for batch in batches:
            ids, embeddings = batch.column(0).to_numpy(), batch.column(1)
            sizes = embeddings.value_lengths().to_numpy()
            for size in np.unique(sizes):
                mine = pa.array(sizes == size)
                matrix = embeddings.filter(mine).flatten().to_numpy().reshape(-1, size)
                held.setdefault(size, []).append((ids[sizes == size], matrix))
                if sum(len(some) for some, _ in held[size]) >= BLOCK_VECTORS:
                    yield from finish(size)
        for size in list(held):
            yield from finish(size)

    found = rows.mapInArrow(scan, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings", "vec_id long, embedding array<float>")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
