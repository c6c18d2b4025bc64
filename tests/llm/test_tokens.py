"""Token files and packed sequences hold exactly what the tokenizer gives."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from socialpulse.llm import packing, token_files
from socialpulse.llm.tokens import WordEncoder
from tests.llm.rows import documents

DOCS = "doc_id long, text string"


def expected_ids(file_name: str, end: int) -> list[tuple[int | None, bytes]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    tokenizer.encode_special_tokens = True
    found = []
    for doc_id, text in documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        found.append((doc_id, np.array([*ids, end], "<u4").tobytes()))
    return found


@pytest.mark.parametrize("ids", [[7], [0, 2**32 - 1], [5] * 4096, list(range(3000)), [1, 2, 3, 60_000] * 500])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack_block(token_files.pack_block(ids)) == ids).all()


def test_outliers_become_exceptions():
    ids = np.array([*range(1000), 2**31], np.uint32)
    assert len(token_files.pack_block(ids)) < 1000 * 11 / 8 + 40


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame(documents(), DOCS)
    files = token_files.write_token_files(docs, "byte_bpe_50k.json", 2, str(tmp_path))
    rows = token_files.read_token_files(files).orderBy("start").collect()
    want = sorted(expected_ids("byte_bpe_50k.json", 2), key=lambda row: (row[0] is not None, row[0] or 0))
    assert [(row["doc_id"], bytes(row["ids"])) for row in rows] == want
    assert [row["start"] for row in rows] == np.cumsum([0, *(len(ids) // 4 for _, ids in want[:-1])]).tolist()


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(spark.createDataFrame(documents(), DOCS)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append((row["start"], bytes(row["ids"])))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        assert len(row["ids"]) == 4 * row["length"]
    want = defaultdict(list)
    for doc_id, ids in expected_ids("word_bpe_49k.json", 1):
        want[doc_id] += [(start // 4, ids[start : start + 8192]) for start in range(0, len(ids), 8192)]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS


@pytest.mark.parametrize("lengths, waste", [(312, 0.03), (200, 0.1)])
def test_plan_packs_tightly(lengths, waste):
    dice = np.random.default_rng(3)
    planned = sorted(set(packing.length_class(np.arange(1, 2049)).tolist()))
    histogram = {n: int(dice.integers(1, 400)) for n in dice.permutation(planned)[:lengths].tolist()}
    sequences = 1 + max(first for _, _, first, _, _ in packing.plan(histogram))
    # No packing does with fewer: all tokens need room, and no two of the long pieces fit together.
    long = sum(n for length, n in histogram.items() if length > 1024)
    assert sequences < (1 + waste) * max(sum(length * n for length, n in histogram.items()) / 2048, long)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    files = token_files.write_token_files(none, "byte_bpe_50k.json", 2, str(tmp_path))
    assert token_files.read_token_files(files).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_packed_digest_is_the_checksum_of_the_ids(spark):
    packed = packing.pack_documents(spark.createDataFrame([(1, "a few words")], DOCS))
    ids = bytes(packed.first()["ids"])
    assert packing.digest(packed).first()["ids_crc32"] == zlib.crc32(ids)


def word_encoder() -> WordEncoder:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordEncoder(file.read(), keep_spaces=False)


@pytest.mark.parametrize(
    "text",
    [
        "Word, word. WORD!! end.\nNext  \n two\t\n", "don't it's we'll 'tis o'clock, 's", "E\u0301t e\u0301, \u0301a \u0301 x=\u0338 a.\u0301",
        "\u0130stanbul, \u0131\u0130. \u03a3\u0391\u03a3. stra\u00dfe! \u00c9T\u00c9? \u01c5 \u0149a", "a\x1fb a\x85b a\u2028b a\xa0b,\r\nc", "<|endoftext|> word<|endoftext|>, 12,5 a1! \u00aa\u00b5\u00ba", ", . \n", " ",
    ],
)
def test_ids_of_pieces_are_those_of_the_whole_text(text):
    encoder = word_encoder()
    assert encoder.encode([text])[0] == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_a_word_is_encoded_once_whatever_marks_follow(monkeypatch):
    encoder, alone = word_encoder(), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: alone.extend(texts) or encode(texts))
    encoder.encode(["Word, word. WORD!! word.\nWord"])
    assert set(alone) <= {"", ",", ".", "!!"}
