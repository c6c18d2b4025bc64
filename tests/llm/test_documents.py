"""Document filters against plain versions of the same rules."""

from __future__ import annotations

import math
import re
import tracemalloc

import numpy as np
import xxhash
from pyspark.sql import functions as F

from socialpulse.llm import benchmark_overlap, language, licenses, quality, simhash
from tests.llm.rows import documents, prose

DOCS = "doc_id long, text string, words string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, rows):
    """Documents with one more column, whose name is also used inside the operators."""
    return spark.createDataFrame([(*row, "x") for row in rows], DOCS)


def test_benchmark_passages_match_all_windows(spark):
    item, short = prose(90, 40), "only four words here"
    rows = [
        *documents(),
        (100, f"{prose(91, 50)} {item} {prose(92, 9)} {item}"),
        (101, " ".join(item.split()[5:18]) + " " + prose(93, 400)),
        (102, " ".join(item.split()[5:17])),
        (103, f"Only four, WORDS here {item.upper()}"),
    ]
    items = [(1, item), (2, short), (10, item), (3, None), (4, "..."), (2, short)]
    found = benchmark_overlap.contamination(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    want = []
    for doc_id, text in rows:
        own, hit, names = words(text), set(), set()
        for item_id, item_text in items:
            theirs = words(item_text)
            size = min(13, len(theirs))
            windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(item_id))
        want.append((doc_id, len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_empty_benchmark_and_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap.contamination(frame(spark, documents()), none).where("contaminated").count() == 0
    assert benchmark_overlap.contamination(frame(spark, []), none).count() == 0


def test_license_phrases_and_templates(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    rows = [
        *documents(),
        (100, "MIT License, mit-license and the Apache\nLicense"),
        (101, f"{prose(95, 60)} {notice} and associated documentation files {prose(96, 60)}"),
        (102, "permission " + prose(97, 30) + " granted free of charge"),
        (103, "Licensed under CC BY-NC 4.0."),
    ]
    found = {row["doc_id"]: row for row in licenses.license_notices(frame(spark, rows)).collect()}
    assert (found[100]["n_base"], found[100]["first_word"], found[100]["last_word"]) == (3, 0, 6)
    assert found[100]["base"] == ["apache", "mit"]
    assert (found[101]["base"], found[101]["labels"]) == ([], ["mit"]) and 0.8 <= found[101]["score"] < 1
    assert found[102]["labels"] == [] and found[102]["score"] == 0
    assert found[103]["labels"] == ["cc-by", "cc-by-nc"]
    assert all(found[doc_id]["n_words"] == len(words(text)) and not found[doc_id]["labels"] for doc_id, text in documents())
    assert licenses.license_notices(frame(spark, [])).count() == 0


def plain_stretches(text: str | None, template: str) -> list[tuple]:
    """Matching stretches by looking at every block."""
    own, members = words(text), set(words(template))
    length, need = math.ceil(1.25 * len(words(template))), math.ceil(0.8 * len(members))
    found = []
    for start in range(max(len(own) - length, 0) + 1):
        end, share = min(start + length, len(own)), len(members & set(own[start : start + length])) / len(members)
        if share * len(members) < need - 1e-6:
            continue
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], end, max(share, found[-1][2]))
        else:
            found.append((start, end, share))
    return found


def test_template_blocks_match_all_blocks(spark):
    # A long license made up for the test: most of its words repeat many times.
    dice = np.random.default_rng(11)
    long = " ".join(f"term{i}" for i in dice.zipf(1.3, 900) % 150)
    short = "free to copy and to change this work"
    damaged = " ".join(word for i, word in enumerate(long.split()) if i % 9)
    texts = [
        long,
        f"{prose(70, 400)} {long} {prose(71, 1500)} {damaged} {prose(72, 30)}",
        f"{long} {long}",
        " ".join(long.split()[:300]),
        f"{short}. {prose(73, 5)} {short} {prose(74, 40)} Free to change, to COPY this work",
        "to to to copy copy this and",
        None,
        "",
    ]
    rows = [*documents(), *((100 + i, text) for i, text in enumerate(texts)), (101, short), (None, long), (None, short), (100, long)]
    templates = spark.createDataFrame([("long", long), ("short", short), ("none", "...")], "label string, text string")
    found = licenses.find_templates(frame(spark, rows), templates).collect()
    want = {
        (doc_id, label, start, end, round(share, 9))
        for doc_id, text in rows
        for label, template in (("long", long), ("short", short))
        for start, end, share in plain_stretches(text, template)
    }
    assert {(*row[:4], round(row[4], 9)) for row in found} == want and len(found) == len(want)
    assert {row[:2] for row in want} >= {(100, "long"), (101, "long"), (101, "short"), (104, "short"), (None, "long")}
    assert licenses.find_templates(frame(spark, rows), templates.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    got = simhash.fingerprints(frame(spark, documents())).collect()
    want = [(doc_id, plain_fingerprint(text)) for doc_id, text in documents()]
    assert sorted([(i, f % 2**64) for i, f in got], key=repr) == sorted(want, key=repr)


def test_near_links_connect_all_close_fingerprints(spark):
    dice = np.random.default_rng(5)
    centres = dice.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << dice.integers(0, 64, (40, 30, 4), dtype=np.uint64)
    values = np.unique(np.r_[centres, (centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()])
    rows = [(i, int(value)) for i, value in enumerate(values.view(np.int64))]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long")).collect()
    close = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    want, got = simhash._Forest(len(values)), simhash._Forest(len(values))
    want.link(*np.nonzero(close))
    got.link(np.array([a for a, _ in links]), np.array([b for _, b in links]))
    everything = np.arange(len(values))
    assert (want.roots(everything) == got.roots(everything)).all()


def test_near_duplicates_share_their_smallest_id(spark):
    found = simhash.near_duplicates(frame(spark, documents())).where("doc_id IS NOT NULL").collect()
    component = {row["doc_id"]: row["component_id"] for row in found}
    assert component[5] == component[6] == component[7] == 5
    assert component[9] == component[10] == 9 and component[12] == 12
    assert len(found) == len(documents()) - 1
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_languages_told_apart_on_texts_not_trained_on(spark):
    endings = {"aa": "ska", "bb": "tion", "cc": "ung", None: "zzz"}
    rows = [
        (i, " ".join(word + end for word in prose(i, 25).split()), lang)
        for i in range(200)
        for lang, end in [list(endings.items())[i % 4]]
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 100"))
    assert model.languages == ["aa", "bb", "cc"]
    held_out = language.identify(docs.where("doc_id >= 100 AND lang IS NOT NULL"), model).collect()
    assert all(row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1 for row in held_out)
    odd = spark.createDataFrame([(1, None, 3), (2, "", 3), (3, "12 !?", 3)], "doc_id long, text string, score int")
    assert {(row["lang_pred"], row["score"], row["ambiguous"]) for row in language.identify(odd, model).collect()} == {
        ("und", 0.0, True)
    }
    untrained = language.train(docs.where("false"))
    assert {row["lang_pred"] for row in language.identify(docs, untrained).collect()} == {"und"}


def test_seven_and_more_languages_are_told_apart(spark):
    for n in range(1, 60):
        words = language.codewords(n)
        assert len(np.unique(words, axis=0)) == n and (np.abs(words.sum(axis=0)) < n).all()
    endings = ["ska", "tion", "ung", "eau", "ijk", "owy", "qax"]
    rows = [(i, " ".join(word + endings[i % 7] for word in prose(i, 25).split()), f"l{i % 7}") for i in range(210)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.where("doc_id >= 140"), language.train(docs.where("doc_id < 140"))).collect()
    assert all(row["lang_pred"] == row["lang"] and row["score"] > 0.5 and not row["ambiguous"] for row in found)


def test_kneser_ney_is_a_distribution():
    counts = np.random.default_rng(2).poisson(0.02, (32, 32, 32))
    assert np.allclose(quality.kneser_ney(counts).sum(axis=-1), 1)
    assert np.allclose(quality.kneser_ney(np.zeros((32, 32), int)).sum(axis=-1), 1)


def test_quality_keeps_prose_and_rejects_junk(spark):
    good = [(i, prose(i, 60), "en") for i in range(100)]
    # Made-up junk: symbols after every word.
    bad = [(200 + i, prose(i, 60).replace(" ", "%%% "), "en") for i in range(5)]
    odd = [(300, None, "en"), (301, "", None), (302, prose(500, 60), None), (303, prose(501, 60), "xx"), good[0]]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)] + [(3, 1, 0), (4, 0, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    rows = quality.judge_quality(docs, labels, quantile=1.0, slack=1.1).collect()
    kept = {row["doc_id"] for row in rows if row["keep"]}
    assert len(rows) == len(good + bad + odd)
    assert kept >= {*range(100), 302, 303} and not kept & {*range(200, 205), 300, 301}
    unlabelled = quality.judge_quality(docs, labels.where("false"))
    assert unlabelled.where("keep").count() == len(good + bad + odd) - 2


def test_quality_tells_prose_from_junk_in_other_scripts(spark):
    def other_script(text: str, first: int) -> str:
        return "".join(chr(first + ord(c) - 97) if c.isalpha() else c for c in text)

    dice = np.random.default_rng(5)
    rows = []
    for lang, first in (("ru", 0x430), ("el", 0x3B1)):
        # Prose repeats its words; the junk, made up for this test, has random letters in their place.
        known = prose(1, 150).split()
        texts = [" ".join(dice.choice(known, 60)) for _ in range(60)]
        junk = ["".join(chr(97 + dice.integers(24)) if c != " " else c for c in text) for text in texts[:5]]
        rows += [(len(rows) + i, other_script(text, first), lang) for i, text in enumerate([*texts, *junk])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.where("doc_id % 65 < 40").selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    kept = {row["doc_id"] for row in quality.judge_quality(docs, labels, quantile=1.0, slack=1.1).where("keep").collect()}
    assert kept == {i for i in range(130) if i % 65 < 60}


def test_quality_rejects_toxic_words_among_prose(spark):
    # Made-up prose; the insults are put in for this test.
    texts = [prose(i, 80).split() for i in range(240)]
    for i in range(0, 240, 4):
        texts[i][40] = ("Idiot", "moron")[i % 8 // 4]
    docs = spark.createDataFrame([(i, " ".join(text), "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 160").selectExpr("doc_id", "1 AS quality", "int(doc_id % 4 = 0) AS toxic")
    rows = quality.judge_quality(docs, labels, quantile=1.0, slack=1.2).collect()
    assert {row["doc_id"] for row in rows if not row["keep"]} == set(range(0, 240, 4))


def test_words_have_one_hash_wherever_they_stand():
    found = quality.split_words(["one two, one", "", "(ONE) two東京 tow"])
    one, two, comma, again, _, capitals, _, second, *rest = found.hashes
    assert one == again == capitals and two == second and len({one, two, comma, *rest}) == 6
    assert found.text.tolist() == [0] * 4 + [2] * 7


def test_likely_members_keeps_every_member_and_few_others(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    members = docs.where("doc_id % 3 = 0").select("doc_id")
    found = {row["doc_id"] for row in quality.likely_members(docs, members).collect()}
    assert found >= set(range(0, 20_000, 3))
    assert len(found) < 6_667 + 100
    assert quality.likely_members(docs, members.where("false")).count() == 0


def test_members_are_found_without_moving_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "FILTER_BITS", 1 << 16)  # so few that many other rows pass the filter
    docs = spark.range(20_000).selectExpr("IF(id = 5, NULL, id DIV 2) AS doc_id", "repeat('text', 500) AS text")
    members = spark.range(0, 30_000, 3).select(F.col("id").alias("doc_id")).union(spark.sql("SELECT CAST(NULL AS LONG)"))
    assert quality.likely_members(docs, members).count() > 7_000
    found = quality.only_members(docs, members)
    assert "Exchange hashpartitioning(doc_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(row["doc_id"] for row in found.collect()) == sorted(i // 2 for i in range(20_000) if i // 2 % 3 == 0)


def test_a_run_of_words_is_scored_in_bounded_memory(spark, tmp_path):
    hashes = quality.mixed(np.arange(quality.SCORED_WORDS, dtype=np.uint64))
    grams = np.sort(quality.word_numbers(hashes))
    rows = spark.createDataFrame([(int(gram), i + 1) for i, gram in enumerate(grams[::5000])], "gram long, n long")
    rows.write.parquet(f"{tmp_path}/table")
    model = quality.LanguageModel([f"{tmp_path}/table"], 10**6, 10**6, np.zeros(0), np.zeros(0))
    tracemalloc.start()
    quality.surprises(model, hashes, np.arange(len(hashes)) // 500, np.full(len(hashes), 9.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    counts = quality.look_up(model.folders, grams)
    assert counts[::5000].tolist() == list(range(1, 201)) and np.count_nonzero(counts) == 200
