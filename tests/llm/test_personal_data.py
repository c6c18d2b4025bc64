"""Personal data: fixed formats against plain patterns, and the bootstrap on planted contexts.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from socialpulse.llm import personal_data
from tests.llm.rows import documents

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"[0-9]+(?:\.[0-9]+){3}",
    r"[0-9](?:[ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]


def luhn(number: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(number))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def plain(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match[0])
            fits = [
                True,
                kind == 1 and all(int(part) <= 255 for part in match[0].split(".")),
                14 <= len(number) <= 19 and luhn(number),
                10 <= len(number) <= 15,
            ]
            if fits[kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


@settings(max_examples=2000, deadline=None)
@given(st.text("a1@.+-( )%50é\n", max_size=50))
def test_formats_match_plain_patterns(text):
    assert personal_data.seeds(text) == plain(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        personal_data.places(text, personal_data.seeds(text))


def test_contexts_lead_to_unseen_numbers(spark):
    rows = [(i, f"Sender {i} wrote. My phone: +1 (20{i}) 555-01{i}0 for now") for i in range(8)]
    rows += [(i, f"so here. MY PHONE: 555-0{i}11-{i}{i} thanks") for i in range(20, 24)]
    rows += [(30, "order 555-02011-2020 was late, invoice 5550119977"), (None, "call ana@example.org"), (31, None), (0, rows[0][1])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string")
    got = [(row["doc_id"], [tuple(s) for s in row["base"]], [tuple(s) for s in row["spans"]]) for row in personal_data.personal_data(docs).collect()]
    want = []
    for doc_id, text in rows:
        base = plain(text or "")
        unseen = re.search(r"555-0(2\d)11-\1\1", text or "")
        want.append((doc_id, base, sorted(base + ([(unseen.start(), 3, unseen.end())] if unseen else []))))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_texts_without_personal_data_stay_clean(spark):
    docs = spark.createDataFrame([(i, f"{text} token 123456789") for i, text in documents()], "doc_id long, text string")
    found = personal_data.personal_data(docs)
    assert found.count() == len(documents()) and found.where("size(spans) > 0").isEmpty()
    assert personal_data.personal_data(docs.limit(0)).count() == 0
