"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

After Zhou et al. (2006): the leading eigenvectors of a covariance matrix are found without
forming it.  A block of directions is filtered by a Chebyshev polynomial of the matrix, which
damps the unwanted end of the spectrum; every degree is one pass that multiplies the centred
vectors with the block and back, summed on the executors.  QR and a Rayleigh-Ritz step turn
the block into eigenvector estimates, until their residuals certify them.

Vectors are rounded to whole numbers first, so that their sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table, written

BLOCK_ROWS = 4096
DEGREE = 12
#: Largest residual of an eigenvector, relative to the largest eigenvalue: sought, and accepted once rounding stops progress.
TOLERANCE, ACCEPTED = 2e-14, 1e-11
MAX_ROUNDS = 200
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_numbers(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Every entry c of ``vector``, as a double, as the whole number ``floor(scale * c) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def finite(vector: str) -> Column:
    """Whether ``vector`` is there and has neither null nor non-finite entries."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    )


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def packed(vectors: DataFrame) -> DataFrame:
    """``data, dimensions``: the vectors ``x`` in blocks of bytes, which passes read without unpacking rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                block = matrix_of(batch.column(0).slice(first, BLOCK_ROWS))
                yield pa.RecordBatch.from_pydict({"data": [block.tobytes()], "dimensions": [block.shape[1]]})

    return vectors.select("x").mapInArrow(pack, "data binary, dimensions long")


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the small matrix ``part(block)``, added up on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data, dimensions in zip(batch["data"], batch["dimensions"]):
                value = part(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, dimensions.as_py()))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "sums": list(total)})

    rows = blocks.mapInArrow(add, f"row long, sums array<{kind}>")
    cells = rows.select("row", F.posexplode("sums").alias("column", "part"))
    found = cells.groupBy("row", "column").agg(F.sum("part").alias("value")).toPandas()
    return found.pivot(index="row", columns="column", values="value").to_numpy()


def chebyshev_filtered(
    multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, unwanted: float, largest: float
) -> np.ndarray:
    """``block`` times the polynomial that stays small for eigenvalues in [0, ``unwanted``].

    The recurrence is scaled to keep directions with the eigenvalue ``largest`` at their length.
    """
    half = unwanted / 2
    first = shrink = half / (largest - half)
    before, now = block, (multiply(block) - half * block) * (first / half)
    for _ in range(DEGREE - 1):
        fresh = 1 / (2 / first - shrink)
        before, now = now, (multiply(now) - half * now) * (2 * fresh / half) - shrink * fresh * before
        shrink = fresh
    return now


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric positive matrix and their unit eigenvectors, as columns.

    ``multiply`` gives the matrix times a block.  Three times as many directions as wanted
    are iterated, so that the last wanted eigenvalue lies well above the damped ones.
    """
    wide, last = min(dimensions, 3 * k), np.inf
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, wide)))[0]
    for _ in range(MAX_ROUNDS):
        image = multiply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:k].max() / values[0]
        if residual <= TOLERANCE or last / 2 < residual <= ACCEPTED:
            return values[:k], block[:, :k]
        last = residual
        unwanted = max(values[-1], 1e-6 * values[0])
        if unwanted < values[0]:
            image = chebyshev_filtered(multiply, block, unwanted, values[0])
        block = np.linalg.qr(image)[0]
    raise RuntimeError(f"eigenvectors not certified within {MAX_ROUNDS} rounds")


def whiten(vectors: DataFrame, k: int = 16) -> DataFrame:
    """Every vector of ``vec_id, x`` (whole numbers) projected on the leading ``k`` components and scaled to unit variance.

    The components are fitted on each distinct vector once.  Returns one row per vector and
    component, numbered from 1 by falling variance: ``n`` distinct vectors, ``deviation`` (the
    squared distance of ``n * x`` from the vectors' sum; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, the largest
    entry by which the whitened covariance differs from the identity.

    Repeated rows and ids each get their rows; a null id stays null.  Rows without vector or with
    an empty one are left out, and so are vectors of any but the commonest length (the longest of
    those equally common).  Components without variance are left out: an empty table, or one
    with a single distinct vector, gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x"))
    sizes = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], RESULT)
    dimensions = common["size"]
    rows = rows.where(F.size("x") == dimensions)
    blocks = written(packed(rows.select("x").distinct()), "whitening-vectors")

    counted = summed(blocks, lambda x: np.r_[x.sum(axis=0), len(x)][None, :], "long")[0]
    sums, n = counted[:-1].astype(np.int64), int(counted[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            near = centred(x)
            return near.T @ (near @ block)

        return summed(blocks, product) / n

    trace = summed(blocks, lambda x: (centred(x) ** 2).sum(axis=0)[None, :]).sum() / n
    if trace == 0:
        return spark.createDataFrame([], RESULT)
    values, components = leading_eigenvectors(multiply, dimensions, min(k, dimensions))
    varied = values > 1e-12 * values[0]
    values, components = values[varied], components[:, varied]
    projection = components / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return white.T @ white

    identity_error = float(np.abs(summed(blocks, covariance) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(first, BLOCK_ROWS)
                apart = n * matrix_of(some.column(1)) - sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 9.2e18
                deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(some)), len(values))
                size = len(each)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(some))),
                        pa.array(np.full(size, n)),
                        deviation.take(pa.array(each)),
                        pa.array(((apart / n) @ projection).ravel()),
                        pa.array(np.tile(values / trace, len(some))),
                        pa.array(np.full(size, identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 16 leading components, with unit variance in each."""
    vectors = read_table(spark, root, "embeddings", "vec_id long, embedding array<float>")
    return whiten(vectors.where(finite("embedding")).select("vec_id", whole_numbers("embedding").alias("x")))
