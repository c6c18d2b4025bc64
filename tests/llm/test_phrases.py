"""Phrase mining against counting every run of words, and its tries against a dictionary."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from socialpulse.llm import phrases
from tests.llm.rows import documents, prose


def plain(rows: list[tuple], least: int, k: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
            if 100 * a >= 80 * count[p[i : i + m]]
        }
        scored = []
        for p in set(frequent) - inside:
            a = count[p]
            score, cut = min((2_000_000 * a // (count[p[:j]] + count[p[j:]]), j) for j in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:k], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_matches_counting_every_run(spark):
    texts = [text for _, text in documents()]
    rows = [("en", text) for text in texts] + [(None, "New York,  new\tyork; new york new york\rnew york city")] * 3
    rows += [("fr", "a a a a a a b, a b"), ("fr", prose(5, 300) + " é" * 9), ("xx", None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, words string")
    for k in (5, 2000):
        got = phrases.collocations(docs, k=k, least=3).collect()
        assert sorted(map(tuple, got)) == plain(rows, 3, k)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_many_parts_give_the_same_phrases(spark, monkeypatch):
    docs = spark.createDataFrame([("en", prose(i % 7, 60)) for i in range(40)], "lang string, text string")
    want = sorted(map(tuple, phrases.collocations(docs, least=4).collect()))
    monkeypatch.setattr(phrases, "PART_ROWS", 50)
    assert want and sorted(map(tuple, phrases.collocations(docs, least=4).collect())) == want


def test_hot_language_is_ranked_in_several_tasks(spark):
    docs = spark.createDataFrame([("en", prose(i % 7, 60)) for i in range(40)], "lang string, text string")
    found = phrases.collocations(docs, least=4).groupBy("lang").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert [row["n"] == row["last"] for row in found.collect()] == [True]


def test_trie_accepts_exactly_its_phrases():
    dice = np.random.default_rng(1)
    wanted = np.unique(dice.integers(1, 300, (4000, 2)), axis=0)
    ids = dice.permutation(len(wanted)) + 1
    trie = phrases.double_array(wanted, ids, 3)
    text = np.r_[dice.integers(0, 300, 20_000), wanted.ravel()]
    known = dict(zip(map(tuple, wanted.tolist()), ids.tolist()))
    want = [known.get(pair, 0) for pair in zip(text.tolist(), text[1:].tolist())] + [0]
    assert phrases.accepted(text, trie, 2, 3).tolist() == want
