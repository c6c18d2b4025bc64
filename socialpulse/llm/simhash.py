"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_bits`` of each other agree on at least one of ``max_bits + 1``
bands.  Each band in turn leads the fingerprint, tasks take the rows of whole band values,
and a binary trie self-join walks pairs of nodes downwards from equal bands, adding up the
bits in which they differ and leaving a pair once that exceeds ``max_bits``.  Tasks report
a spanning forest of the links they find, not the links: a component of n fingerprints
gives at most n - 1 rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table, written
from socialpulse.operators.graph import connected_components

BITS = 64
#: Node pairs walked at a time; more wait on a stack, so memory stays bounded.
STEP_PAIRS = 500_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash over XXH64 (seed 42) of the text's word shingles; zero without words.

    Words are runs between ASCII white space, with A-Z in lower case.  A bit is set when it
    is set in more than half of the shingles' hashes, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[: len(words) - shingle_words] + 1).tolist()]
    hashes = [xxhash.xxh64_digest(line[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 50_000):
        some = np.frombuffer(b"".join(hashes[first : first + 50_000]), np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                found = [fingerprint(text, shingle_words) for text in some.column(1).to_pylist()]
                values = pa.array(np.array(found, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([some.column(0), values], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


class _Forest:
    """Union-find over array positions, many links at a time."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def roots(self, a: np.ndarray) -> np.ndarray:
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent[a]


def trie_links(values: np.ndarray, groups: np.ndarray, max_bits: int, skip_bits: int) -> np.ndarray:
    """For each value, the first value of its component within its group.

    ``values`` (unsigned 64-bit) are sorted and distinct within sorted ``groups``, and the members
    of a group agree on their ``skip_bits`` leading bits.  A trie node is a range of positions; links
    join values that differ in at most ``max_bits`` bits.
    """
    forest = _Forest(len(values))
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][: len(values)])
    last = np.r_[first[1:], len(values)]
    many = last - first > 1
    # Of each node pair: both ranges, the bits in which they differ so far, the depth.
    stack = [(first[many], last[many], first[many], last[many], np.zeros(many.sum(), np.int64), skip_bits)]
    while stack:
        a0, a1, b0, b1, differ, depth = stack.pop()
        if len(a0) > STEP_PAIRS:
            half = len(a0) // 2
            stack.append((a0[:half], a1[:half], b0[:half], b1[:half], differ[:half], depth))
            a0, a1, b0, b1, differ = a0[half:], a1[half:], b0[half:], b1[half:], differ[half:]
        # Two leaves are compared at once; values are distinct, so all end as leaves.
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[leaves], b0[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        forest.link(x[near], y[near])
        a0, a1, b0, b1, differ = (v[~leaves] for v in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        bit = np.uint64(BITS - 1 - depth)
        ones = np.r_[0, np.cumsum((values >> bit) & np.uint64(1), dtype=np.int64)]
        a = a1 - (ones[a1] - ones[a0])
        b = b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [
            (a0, a, b0, b, differ),
            (a, a1, b, b1, differ),
            (a0, a, b, b1, differ + 1),
            # Of a node paired with itself, the mixed pair is there already.
            (np.where(same, a1, a), a1, b0, b, differ + 1),
        ]
        kept = []
        for p0, p1, q0, q1, d in children:
            alive = (p1 > p0) & (q1 > q0) & (d <= max_bits) & ~((p0 == q0) & (p1 - p0 == 1))
            kept.append([v[alive] for v in (p0, p1, q0, q1, d)])
        merged = [np.concatenate(columns) for columns in zip(*kept)]
        if len(merged[0]):
            stack.append((*merged, depth + 1))
    return forest.roots(np.arange(len(values)))


def near_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``src, dst`` that connect all rows of ``node, fingerprint`` within ``max_bits``.

    ``distinct`` holds each fingerprint once.
    """
    bands = max_bits + 1
    width = BITS // bands

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        nodes = table["node"].to_numpy()
        band = table["band"].to_numpy()
        values = table["led"].to_numpy().view(np.uint64)
        order = np.lexsort((values, band))
        nodes, band, values = nodes[order], band[order], values[order]
        for b in range(bands):
            mine = band == b
            some, ids = values[mine], nodes[mine]
            roots = trie_links(some, some >> np.uint64(BITS - width), max_bits, width)
            linked = roots != np.arange(len(some))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["src", "dst"])

    led = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(b).cast("long").alias("band"),
                    (
                        F.shiftleft("fingerprint", b * width).bitwiseOR(
                            F.shiftrightunsigned("fingerprint", BITS - b * width)
                        )
                        if b
                        else F.col("fingerprint")
                    ).alias("led"),
                )
                for b in range(bands)
            )
        )
    )
    rows = distinct.select("node", led.alias("x")).select("node", "x.*")
    value = F.shiftrightunsigned("led", BITS - width)
    return rows.repartition("band", value).mapInArrow(join, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document (``doc_id, text``).

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach.  Null and blank texts have
    fingerprint zero and link like any other.  A repeated row is returned each time; a row
    without id is returned without component, unless documents with one share its
    fingerprint.  An empty table gives an empty result.
    """
    hashed = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = written(near_links(distinct.where("node IS NOT NULL"), max_bits), "fingerprint-links")
    components = connected_components(distinct.select("node"), links)
    classes = distinct.join(components, "node", "left").select("fingerprint", F.col("label").alias("component_id"))
    return hashed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest document it is linked to."""
    found = near_duplicates(read_table(spark, root, "documents", "doc_id long, text string"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
