"""Token ids in binary files of patched frame-of-reference blocks.

A file holds whole documents in ascending id order.  Their ids, end marks included, form
one stream cut into blocks; each block stores its minimum, the offsets from it packed at a
width that most of them fit, and an exception list for the rest (Zukowski et al., 2006).
The last part of a file is an index: where each block starts and how long each document is.

Layout, little-endian: blocks; then two Arrow streams (``doc_id, n_tokens`` per document
and ``start`` per block); then their two lengths as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.storage import new_file, open_store, read_table, written
from socialpulse.llm.tokens import WordEncoder, load_tokenizer
from socialpulse.session import scratch_path

BLOCK_TOKENS = 4096
#: Shares of a block's offsets that may be packed without exceptions; the cheapest is taken.
PERCENTILES = (0.9, 0.95, 0.98, 1.0)
_HEADER = np.dtype([("n", "<u4"), ("low", "<u4"), ("width", "<u4"), ("exceptions", "<u4")])
_EXCEPTION = np.dtype([("position", "<u2"), ("high", "<u4")])


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,536 ids (32-bit, unsigned) as bytes."""
    low = ids.min()
    offsets = ids - low
    kth = sorted({int(np.ceil(p * len(ids))) - 1 for p in PERCENTILES})
    widths = {int(offset).bit_length() for offset in np.partition(offsets, kth)[kth]}

    def size(width: int) -> int:
        outliers = np.count_nonzero(offsets >> np.uint32(width)) if width < 32 else 0
        return width * -(-len(ids) // 8) + outliers * _EXCEPTION.itemsize

    width = min(sorted(widths), key=size)
    # One row of bits for each binary digit.
    bits = (offsets >> np.arange(width, dtype=np.uint32)[:, None]).astype(np.uint8) & 1
    high = offsets >> np.uint32(width) if width < 32 else np.zeros_like(offsets)
    exceptions = np.empty(np.count_nonzero(high), _EXCEPTION)
    exceptions["position"] = np.flatnonzero(high)
    exceptions["high"] = high[exceptions["position"]]
    header = np.array([(len(ids), low, width, len(exceptions))], _HEADER)
    return header.tobytes() + np.packbits(bits, axis=1).tobytes() + exceptions.tobytes()


def unpack_block(data: bytes) -> np.ndarray:
    """The ids that :func:`pack_block` packed."""
    n, low, width, exceptions = map(int, np.frombuffer(data, _HEADER, 1)[0])
    packed = np.frombuffer(data, np.uint8, width * -(-n // 8), _HEADER.itemsize)
    offsets = np.zeros(n, np.uint32)
    for digit, bits in enumerate(np.unpackbits(packed.reshape(width, -1), axis=1, count=n) if width else ()):
        offsets |= bits.astype(np.uint32) << np.uint32(digit)
    patches = np.frombuffer(data, _EXCEPTION, exceptions, _HEADER.itemsize + len(packed))
    if exceptions:
        offsets[patches["position"]] |= patches["high"] << np.uint32(width)
    return offsets + np.uint32(low)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Writes the ids of every document (``doc_id, text``) and returns a row per file.

    A null text counts as empty: it holds ``end_id`` alone.  Repeated rows are all written;
    a null ``doc_id`` comes first.  An empty table gives no file.  Files are ordered by
    ``part``: all ids in one lie before those in the next.  Returns ``part, path,
    n_docs, n_tokens`` of the files that successful tasks wrote.
    """
    definition = load_tokenizer(docs.sparkSession, tokenizer, tokenizer_folder)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(definition.value, keep_spaces=True)
        doc_ids, lengths, starts, at, rest = [], [], [], 0, b""
        path, store, inner = new_file(folder, ".pfor")
        with store.open_output_stream(inner, compression=None) as out:

            def put(data: bytes) -> None:
                nonlocal at
                starts.append(at)
                out.write(block := pack_block(np.frombuffer(data, "<u4")))
                at += len(block)

            for batch in batches:
                for first in range(0, len(batch), 256):
                    part = batch.slice(first, 256)
                    encoded = encoder.encode(part.column(1).to_pylist())
                    doc_ids += part.column(0).to_pylist()
                    lengths += [len(ids) // 4 + 1 for ids in encoded]
                    data = rest + b"".join(ids + end for ids in encoded)
                    whole = len(data) - len(data) % (4 * BLOCK_TOKENS)
                    for start in range(0, whole, 4 * BLOCK_TOKENS):
                        put(data[start : start + 4 * BLOCK_TOKENS])
                    rest = data[whole:]
            if rest:
                put(rest)
            documents = _stream(pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": lengths}))
            blocks = _stream(pa.table({"start": pa.array(starts, pa.int64())}))
            out.write(documents + blocks + np.array([len(documents), len(blocks)], "<i8").tobytes())
        if doc_ids:
            row = {"part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(doc_ids)]}
            yield pa.RecordBatch.from_pydict(row | {"n_tokens": [sum(lengths)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long")
    return written(files, "token-file-list")


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of one file with its ids, in the order written, a block at a time."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        size = file.size()
        tail = np.frombuffer(file.read_at(16, size - 16), "<i8")
        index = file.read_at(int(tail.sum()), size - 16 - int(tail.sum()))
        documents = pa.ipc.open_stream(index[: tail[0]]).read_all()
        starts = pa.ipc.open_stream(index[tail[0] :]).read_all()["start"].to_pylist()
        ends = iter([*starts[1:], size - 16 - int(tail.sum())])
        begins = iter(starts)
        have = np.empty(0, np.uint32)
        for doc_id, n in zip(documents["doc_id"].to_pylist(), documents["n_tokens"].to_pylist()):
            if len(have) < n:
                parts = [have]
                while n > sum(map(len, parts)):
                    start = next(begins)
                    parts.append(unpack_block(file.read_at(next(ends) - start, start)))
                have = np.concatenate(parts)
            yield doc_id, have[:n]
            have = have[n:]


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the files that :func:`write_token_files` listed.

    Returns ``doc_id, start, ids``: ``start`` counts the ids of all documents before this
    one, ``ids`` are little-endian unsigned 32-bit integers.  The running total is taken over
    one row per file; each file is then read by one task.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                for doc_id, ids in read_documents(path):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    held += len(ids)
                    if held > 1_000_000:
                        yield _rows(rows)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows)

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _rows(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


def document_token_digest(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the corpus written as token files, with their checksum."""
    docs = read_table(spark, root, "documents", "doc_id long, text string")
    files = write_token_files(docs, "byte_bpe_50k.json", end_id=2, folder=scratch_path(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
