"""URL rules with aliases, archive conversion and neighbour search."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from socialpulse.llm import archives, neighbours, url_filter


def test_rules_and_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    refresh = '<META http-equiv=refresh content="0; url={}">'
    pages = [
        (1, "http://A.Net/x?q", None),
        (2, "https://m.example.net/en/1", ""),
        (3, "http://example.com/de/1#f", ""),
        (4, "http://plain.com", ""),
        (5, None, ""),
        (6, "no scheme", ""),
        # An alias of a blocked page, through another page.
        (7, "http://alias.com/a", canonical.format("http://alias.com/b")),
        (8, "http://alias.com/b", refresh.format("//bad.net/")),
        # Aliases with both a blocked and an allowed member.
        (9, "http://mixed.com/dir/a", canonical.format("b") + refresh.format("http://www.org/fr/1")),
        (10, "http://mixed.com/dir/b", refresh.format("http://bad2.net/")),
        (4, "http://plain.com", ""),
    ]
    frame = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, address string")
    rows = url_filter.judge_pages(frame).collect()
    assert len(rows) == len(pages)
    assert {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows} == {
        1: ("a.net", "/x", "net/", "block"),
        2: ("m.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.com", "/de/1", "example.com/de/", "block"),
        4: ("plain.com", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("alias.com", "/a", None, "block"),
        8: ("alias.com", "/b", None, "block"),
        9: ("mixed.com", "/dir/a", None, "allow"),
        10: ("mixed.com", "/dir/b", None, "allow"),
    }
    assert url_filter.judge_pages(frame.where("false")).count() == 0


@pytest.mark.parametrize("version", ["1", "2"])
@pytest.mark.parametrize("compress", [gzip.compress, bytes])
def test_archives_round_trip(spark, tmp_path, version, compress):
    fields = archives.ARC_FIELDS[version]
    block = f"{version} 0 test\n{fields}\n".encode()
    out = compress(b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(block), block))
    long = b"\r\n\r\nWARC/1.1 \n" * 100
    payloads = {1: long, 2: b"short", 3: b"short", 4: long, 5: b"", 6: "é\n".encode() * 900}
    more = " 200 - - 0 t.arc" if version == "2" else ""
    for key, payload in payloads.items():
        content = b"HTTP/1.1 200 OK\r\nKey: %d\r\nContent-Length: %d\r\n\r\n" % (key, len(payload)) + payload
        line = f"http://a.b/c d 1.2.3.4 20240229010203 text/html{more} {len(content)}\n"
        out += compress(line.encode() + content + b"\n")
    plain = f"dns:a.b 1.2.3.4 20240229010203 text/dns{more} 3\nabc\n"
    (tmp_path / "t.arc").write_bytes(out + compress(plain.encode()))
    files = spark.createDataFrame([(str(tmp_path / "t.arc"),)], "path string")
    rows = archives.arc_round_trip(files, "Key").collect()
    want = {
        (key, len(p), hashlib.sha1(p).hexdigest(), "revisit" if key == 1 else "response", 4 if key == 1 else None)
        for key, p in payloads.items()
    }
    assert set(map(tuple, rows)) == want | {(None, 3, hashlib.sha1(b"abc").hexdigest(), "resource", None)}
    records = archives.read_warc(archives.convert_arc(files, str(tmp_path / "warc"), "Key"))
    assert {row["date"] for row in records.collect()} == {"2024-02-29T01:02:03Z"}
    assert {row["target_uri"] for row in records.where("type != 'resource'").collect()} == {"http://a.b/c d"}


def test_neighbours_recall_and_ties(spark):
    dice = np.random.default_rng(4)
    vectors = dice.standard_normal((3000, 24)) * dice.uniform(0.5, 2, (3000, 1))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(3000 + 20 * i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    exact = {}
    for i in range(0, 3000, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        exact[i] = [int(j) for j in np.lexsort((np.arange(3000), -scores)) if j != i][:20]
    got = {}
    for row in found:
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    assert got.keys() == exact.keys() and all(len(ids) == 20 for ids in got.values())
    assert sum(len({*got[i]} & {*exact[i]}) for i in exact) >= 0.9 * 20 * len(exact)
    assert got[100] == exact[100]
    assert neighbours.nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0
