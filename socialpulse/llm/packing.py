"""Packing documents into fixed-length training sequences.

Non-negative least squares histogram packing (Krell et al., 2021): shallow combinations of
piece lengths that fill a sequence are listed, least squares decides how often each is
used so that the histogram of lengths is used up, the counts are rounded, and what is left
is packed greedily.  Only the histogram, whose size does not depend on the data, is seen
by the driver; pieces find their place from their rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table
from socialpulse.llm.tokens import WordEncoder, load_tokenizer
from socialpulse.session import scratch_path

SEQUENCE_TOKENS = 2048
#: Lengths above the first bound are rounded up to a multiple of the second for planning.
EXACT_UP_TO, STEP = 64, 8

Slots = list[tuple[int, int, int, int, int]]


def length_class(length: int | np.ndarray) -> int | np.ndarray:
    """The length that a piece is planned with: never less than its own, at most 7 more."""
    return np.where(np.asarray(length) <= EXACT_UP_TO, length, -(-np.asarray(length) // STEP) * STEP)


def combinations(window: int) -> list[tuple[int, ...]]:
    """All ways to fill ``window`` with one to three planned lengths, longest first."""
    found = [(window,)]
    for a in range(window - STEP, 0, -STEP):
        if window - a <= a:
            found.append((a, window - a))
        found += [(a, b, window - a - b) for b in range(min(a, window - a - STEP), 0, -STEP) if window - a - b <= b]
    return found


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gradient.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b)[0]
            if (best[used] > 0).all():
                break
            bad = used & (best <= 0)
            x += (x[bad] / np.maximum(x[bad] - best[bad], 1e-300)).min() * (best - x)
            used &= x > 1e-12 * max(1.0, np.abs(b).max())
            x[~used] = 0
        x = best
    return x


def plan(histogram: dict[int, int], window: int = SEQUENCE_TOKENS) -> Slots:
    """Places for every piece of a histogram of planned lengths.

    Returns rows ``(length, first_rank, first_sequence, per_sequence, slot)``: pieces of
    that length from that rank on fill sequences from ``first_sequence`` on, so many in
    each, beginning at position ``slot`` of the sequence's pieces.
    """
    left = {length: n for length, n in histogram.items() if n}
    taken = dict.fromkeys(left, 0)
    slots: Slots = []
    sequences = 0

    def use(pattern: dict[int, int], times: int) -> None:
        nonlocal sequences
        slot = 0
        for length, each in pattern.items():
            slots.append((length, taken[length], sequences, each, slot))
            taken[length] += each * times
            left[length] -= each * times
            slot += each
        sequences += times

    options = [c for c in combinations(window) if all(left.get(length) for length in c)]
    lengths = sorted({length for c in options for length in c})
    if options:
        row = {length: i for i, length in enumerate(lengths)}
        matrix = np.zeros((len(lengths), len(options)))
        for column, option in enumerate(options):
            for length in option:
                matrix[row[length], column] += 1
        counts = least_squares(matrix, np.array([left[length] for length in lengths], float))
        for column in np.argsort(-counts, kind="stable"):
            pattern = {length: options[column].count(length) for length in options[column]}
            times = min([round(counts[column]), *(left[length] // n for length, n in pattern.items())])
            if times:
                use(pattern, times)
    while any(left.values()):
        pattern, room = {}, window
        for length in sorted((length for length, n in left.items() if n), reverse=True):
            if each := min(left[length], room // length):
                pattern[length] = each
                room -= each * length
        use(pattern, min(left[length] // n for length, n in pattern.items()))
    return slots


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, window: int, tokenizer_folder: str | None = None
) -> DataFrame:
    """Every document's ids with ``end_id`` appended, cut only where a whole ``window`` is full.

    Returns ``doc_id, start, length, doc_tokens, ids`` (little-endian unsigned 32-bit) and,
    for placing, ``piece`` (a unique number), ``part``, ``planned`` and ``nth`` (the piece's
    rank among those of its planned length in its part).  The table is written once.
    """
    definition = load_tokenizer(docs.sparkSession, tokenizer, tokenizer_folder)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "piece", "part", "planned", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value, keep_spaces=False)
        part = TaskContext.get().partitionId()
        seen = np.zeros(window + STEP, np.int64).tolist()
        piece = part << 40
        planned_of = length_class(np.arange(window + 1)).tolist()
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = []
                some = batch.slice(first, 256)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        planned = planned_of[length]
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, total, own, piece, part, planned, seen[planned]))
                        seen[planned] += 1
                        piece += 1
                columns = [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in names)
    path = scratch_path(docs.sparkSession, "token-pieces")
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    pieces.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def pack_documents(
    docs: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
    window: int = SEQUENCE_TOKENS,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Packs whole documents (``doc_id, text``) into sequences of at most ``window`` tokens.

    Returns a row per piece: ``doc_id, start, length, doc_tokens, ids, ids_crc32, sequence_id, offset``.
    A null text counts as empty and holds ``end_id`` alone; repeated rows are packed each on
    its own; a null ``doc_id`` is kept; an empty table gives no rows.  ``window`` must be a
    multiple of 8.
    """
    pieces = tokenized_pieces(docs, tokenizer, end_id, window, tokenizer_folder)
    per_part = pieces.groupBy("part", "planned").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["planned"]: r["n"] for r in per_part.groupBy("planned").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan(histogram, window)), np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, slot long")
    def place(planned: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Slots are sorted by length and first rank; find the last that starts at or before.
        key = slots[:, 0] * (1 << 48) + slots[:, 1]
        row = slots[np.searchsorted(key, planned.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "slot": row[:, 4] + nth % row[:, 3]})

    earlier = Window.partitionBy("planned").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "planned", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (
        pieces.select("piece", "length", "part", "planned", "nth")
        .join(before, ["part", "planned"])
        .select("piece", "length", place("planned", F.col("before") + F.col("nth")).alias("at"))
        .select("piece", "length", "at.*")
    )
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "piece", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    )
    kept = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "sequence_id", "offset"]
    # With the checksum at hand, a result that leaves out the ids need not move them.
    summed = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return summed.join(placed, "piece").select(*kept)


def packed_piece_digest(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with its ids' checksum."""
    return digest(pack_documents(read_table(spark, root, "documents", "doc_id long, text string")))


def digest(packed: DataFrame) -> DataFrame:
    """``packed`` with only the CRC-32 of each piece's ids, not the ids."""
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
