"""Converting ARC web archives to WARC, and reading WARC files.

Both formats are read record by record from files whose records are gzip members of their own, or from
plain files.  An ARC file begins with a version block that names the fields of its record
lines; each line declares how many bytes follow.  Of records with equal payloads one
becomes a response and the others revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.storage import new_file, open_store, written
from socialpulse.session import scratch_path

#: Record lines of the two ARC versions, used where a version block names no fields.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: Small, as what follows a gzip member is copied once for every member.
READ_BYTES = 1 << 16


class Stream:
    """The decompressed bytes of a file, plain or made of gzip members, as lines and blocks."""

    def __init__(self, file):
        self.file = file
        self.data = bytearray()
        first = file.read(READ_BYTES)
        self.gzip = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        self._add(first)

    def _add(self, raw: bytes) -> None:
        while raw and self.gzip:
            self.data += self.gzip.decompress(raw)
            raw = self.gzip.unused_data
            if self.gzip.eof:
                self.gzip = zlib.decompressobj(31)
        self.data += raw

    def _more(self) -> bool:
        raw = self.file.read(READ_BYTES)
        self._add(raw)
        return bool(raw)

    def _take(self, size: int) -> bytes:
        taken = bytes(self.data[:size])
        del self.data[:size]
        return taken

    def line(self) -> bytes | None:
        """The next line without its end; null after the last."""
        while (end := self.data.find(b"\n")) < 0:
            if not self._more():
                return self._take(len(self.data)) or None
        return self._take(end + 1).rstrip(b"\r\n")

    def block(self, size: int) -> bytes:
        """The next ``size`` bytes; an error if the file ends before."""
        while len(self.data) < size:
            if not self._more():
                raise ValueError(f"the file ends {size - len(self.data)} bytes before its record does")
        return self._take(size)


def read_arc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields of the record line and content of every record but the version block."""
    store, inner = open_store(path)
    with store.open_input_stream(inner, compression=None) as file:
        stream = Stream(file)
        fields = ARC_FIELDS["1"].split()
        while (line := stream.line()) is not None:
            if not line:
                continue
            text = line.decode("utf-8", "surrogateescape")
            # A URL may hold spaces, the other fields do not.
            values = text.rsplit(" ", 4 if text.startswith("filedesc:") else len(fields) - 1)
            content = stream.block(int(values[-1]))
            if text.startswith("filedesc:"):
                version, _, names = content.decode("utf-8", "replace").partition("\n")
                fields = (names.split("\n")[0] or ARC_FIELDS[version.split()[0]]).split()
            else:
                yield dict(zip(fields, values)), content


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line that ends it, and payload; no header if it is not HTTP."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, gap, payload = content.partition(b"\r\n\r\n")
    return head + gap, payload


def header_field(header: bytes, name: str) -> str | None:
    """The value of a field in a block of ``name: value`` lines."""
    start = name.lower().encode() + b":"
    for line in header.split(b"\n"):
        if line.lower().startswith(start):
            return line[len(start) :].strip().decode("utf-8", "replace")
    return None


def index_arc(files: DataFrame, key_field: str) -> DataFrame:
    """``path, nth, key, bytes, digest`` of every record in the ARC files listed in ``path``.

    ``key`` is the number in the HTTP header field ``key_field``, by which later records are told.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "nth", "key", "bytes", "digest"]
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows = []
            for nth, (_, content) in enumerate(read_arc(path)):
                header, payload = split_http(content)
                key = header_field(header, key_field)
                rows.append((path, nth, int(key) if key else None, len(payload), hashlib.sha1(payload).hexdigest()))
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    return files.select("path").mapInArrow(index, "path string, nth long, key long, bytes long, digest string")


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member; null fields are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode("utf-8", "surrogateescape")
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def record_uri(key: int | None, path: str, nth: int) -> str:
    """An identifier for a converted record: from its key or, without one, its place in the archive."""
    return f"<urn:archived:{key}>" if key is not None else f"<urn:archived:{path.rpartition('/')[2]}:{nth}>"


def convert_arc(files: DataFrame, folder: str, key_field: str, revisit_bytes: int = 1000) -> DataFrame:
    """Writes a WARC file for each ARC file listed in ``path``; returns their ``path``.

    Identifier, date, type and digest of each record are made from the ARC line and the
    content.  Among equal payloads of at least ``revisit_bytes``, the record with the
    largest key is the response and the rest are revisits without payload.  Records that are not
    HTTP become resources.  An archive without records gives no file.
    """
    index = written(index_arc(files, key_field), "arc-index")
    place = F.struct(F.col("key"), F.col("path"), F.col("nth"))
    originals = (
        index.where(F.col("bytes") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max(place).alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    decided = index.join(originals, "digest", "left").select(
        "path", "nth", "key", "digest", F.when(F.col("original") != place, F.col("original")).alias("original")
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for arc, decisions in groupby(rows, key=lambda row: row["path"]):
            path, store, inner = new_file(folder, ".warc.gz")
            with store.open_output_stream(inner, compression=None) as out:
                for row, (line, content) in zip(decisions, read_arc(arc), strict=True):
                    header, _ = split_http(content)
                    original = row["original"]
                    date = datetime.strptime(line["Archive-date"], "%Y%m%d%H%M%S")
                    fields = {
                        "WARC-Type": "revisit" if original else "response" if header else "resource",
                        "WARC-Record-ID": record_uri(row["key"], arc, row["nth"]),
                        "WARC-Date": date.strftime("%Y-%m-%dT%H:%M:%SZ"),
                        "WARC-Target-URI": line["URL"],
                        "WARC-IP-Address": line.get("IP-address"),
                        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
                        "Content-Type": "application/http; msgtype=response" if header else line["Content-type"],
                    }
                    if original:
                        fields["WARC-Refers-To"] = record_uri(original["key"], original["path"], original["nth"])
                        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    out.write(warc_record(fields, header if original else content))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    # A given number of partitions: adaptive execution would put the few small rows, and so
    # the rewriting of all archives, into one task.
    ordered = decided.repartition(max(1, files.count()), "path").sortWithinPartitions("path", "nth")
    return written(ordered.mapInArrow(convert, "path string"), "warc-file-list")


def read_warc(files: DataFrame) -> DataFrame:
    """The records of the WARC files listed in ``path``.

    Returns ``record_id, type, target_uri, date, refers_to, digest`` (lower-case hexadecimal
    SHA-1 of the full payload), ``http_header`` and ``payload`` (null for a revisit).
    """
    names = ["record_id", "type", "target_uri", "date", "refers_to", "digest", "http_header", "payload"]
    types = [pa.string()] * 7 + [pa.binary()]

    def records(path: str) -> Iterator[tuple]:
        store, inner = open_store(path)
        with store.open_input_stream(inner, compression=None) as file:
            stream = Stream(file)
            while (line := stream.line()) is not None:
                if not line.startswith(b"WARC/"):
                    continue
                fields = {}
                while line := stream.line():
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    fields[name.lower()] = value.strip()
                header, payload = split_http(stream.block(int(fields["content-length"])))
                digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                wanted = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
                revisit = fields["warc-type"] == "revisit"
                yield (
                    *map(fields.get, wanted),
                    base64.b32decode(digest).hex() if digest else None,
                    header.decode("utf-8", "replace"),
                    None if revisit else payload,
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, held = [], 0
            for row in records(path):
                rows.append(row)
                held += len(row[-1] or b"") + 500
                if held > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = ", ".join(f"{name} {'binary' if name == 'payload' else 'string'}" for name in names)
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)


def arc_round_trip(files: DataFrame, key_field: str) -> DataFrame:
    """Converts ARC files to WARC, reads them back and describes every record.

    Returns ``page_id`` (the record's key), ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the key of the response that a revisit stands for).
    """
    back = read_warc(convert_arc(files, scratch_path(files.sparkSession, "warc"), key_field))
    field = rf"(?im)^{key_field}: *(\d+)"
    length = F.regexp_extract("http_header", r"(?im)^Content-Length: *(\d+)", 1)
    return back.select(
        F.try_to_number(F.regexp_extract("http_header", field, 1), F.lit("9" * 19)).cast("long").alias("page_id"),
        F.coalesce(F.length("payload"), length.cast("long")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", r"<urn:archived:(\d+)>", 1).alias("r"),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", F.expr("CAST(NULLIF(r, '') AS BIGINT)").alias("refers_to"))
