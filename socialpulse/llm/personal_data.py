"""Personal data in texts: fixed formats, and identifiers found by the company they keep.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual formats are
matched directly.  They are the seeds of a bootstrap: the words that stand before them become
patterns, and a pattern is trusted as far as what follows it is known to be personal
data.  Trusted patterns vouch for other strings that look like identifiers (a phone number
without country code, say), which in turn support further patterns.  Spark scores this
graph of patterns and strings in a few rounds; a string once found counts wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table, written
from socialpulse.llm.words import lower_ascii

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that may be identifiers in a form that the patterns above miss.
NUMBER = re.compile(r"\+?\(?[0-9][0-9() ./-]*[0-9]")
ADDRESS = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++")
SPACE = "[ \t\n\r\x0b\f]+"
LONGEST_WORD = 40

SPAN = "start: long, kind: int, end: long"
PLACE = "start: long, end: long, kind: int, value: string, contexts: array<string>"
FOUND = f"doc_id long, base array<struct<{SPAN}>>, places array<struct<{PLACE}>>"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def luhn(number: str) -> bool:
    """Whether the check digit at the end of ``number`` fits."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in time linear in the text."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        free = at + 1
        if domain and local:
            yield at - local, domain.end()
            free = domain.end()
        at = text.find("@", free)


def seeds(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all personal data in a known format, kinds numbered as in ``KINDS``."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for match in pattern.finditer(text):
            number = re.sub("[^0-9]", "", match[0])
            if low <= len(number) <= high and (kind == 3 or luhn(number)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def possible_kinds(value: str) -> list[int]:
    """The kinds that a string could be another form of."""
    if "@" in value:
        return [0]
    size = sum(map(value.count, digits))
    return [kind for kind, fits in ((1, value.count(".") == 3), (2, 12 <= size <= 19), (3, 7 <= size <= 15)) if fits]


def contexts(text: str, start: int) -> list[str]:
    """The word before a place, and the last two words before it, in lower case."""
    reach = max(0, start - 2 * LONGEST_WORD - 4)
    words = re.split(SPACE, text[reach:start].translate(LOWER).rstrip(" \t\n\r\x0b\f"))
    whole = [word for word in (words[1:] if reach else words) if word][-2:]
    return [whole[-1], " ".join(whole)][: len(whole)] if whole else []


def places(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str, list[str]]]:
    """Seeds and other strings like identifiers: ``start, end, kind, value, contexts``.

    Kinds of strings that are no seeds are given as -1 - kind, one row for each possible kind.
    """
    rows = [(start, end, kind, text[start:end], contexts(text, start)) for start, kind, end in base]
    taken = iter(sorted((start, end) for start, _, end in base))
    start, end = next(taken, (len(text), len(text)))
    others = list(NUMBER.finditer(text))
    if "@" in text:
        others = sorted([*others, *ADDRESS.finditer(text)], key=re.Match.start)
    for match in others:
        while end <= match.start() and start < len(text):
            start, end = next(taken, (len(text), len(text)))
        if match.end() <= start:
            before = None
            for kind in possible_kinds(match[0]):
                before = before or contexts(text, match.start())
                rows.append((match.start(), match.end(), -1 - kind, match[0], before))
    return rows


def located(docs: DataFrame) -> DataFrame:
    """``doc_id, base, places`` of every row of ``doc_id, text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "kind", "end"], ["start", "end", "kind", "value", "contexts"]
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                rows = []
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    base = seeds(text or "")
                    near = places(text or "", base)
                    lists = [[dict(zip(n, row)) for row in part] for n, part in zip(names, (base, near))]
                    rows.append((doc_id, *lists))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    place = pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("value", pa.string()), ("contexts", pa.list_(pa.string()))]
    )
    schema = pa.schema([("doc_id", pa.int64()), ("base", pa.list_(span)), ("places", pa.list_(place))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FOUND)


def context_counts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``context, n``: how often the words and word pairs of ``wanted`` (``context``) stand in all texts."""
    words = docs.select(F.array_remove(F.split(lower_ascii(F.col("text")), SPACE), "").alias("words"))
    pairs = F.zip_with(
        "words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    every = words.select(F.explode(F.concat("words", F.array_compact(pairs))).alias("context"))
    return every.join(wanted, "context", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("n"))


def vouched_strings(
    docs: DataFrame, places: DataFrame, rounds: int = 3, least_values: int = 3, trust: float = 0.5
) -> DataFrame:
    """``value, kind, score`` of strings that trusted patterns mark as personal data.

    ``places`` has ``value, kind, contexts``.  A pattern's trust is the share of its occurrences
    in ``docs`` that are followed by something known; it needs ``least_values`` different known
    strings.  A string's score is the chance that one of its patterns is right, if patterns err
    independently; patterns and strings below ``trust`` do not count.
    """
    each = places.withColumn("context", F.explode("contexts"))
    edges = written(each.groupBy("context", "kind", "value").agg(F.count(F.lit(1)).alias("n")), "personal-data-edges")
    kind = F.when(F.col("kind") < 0, -1 - F.col("kind")).otherwise(F.col("kind"))
    edges = edges.withColumns({"seed": F.col("kind") >= 0, "kind": kind})
    # Only contexts of enough different strings can ever become patterns.
    likely = edges.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("values"), F.max("seed").alias("seeded"), F.sum("n").alias("followed"))
    likely = written(likely.where(F.col("values") >= least_values), "personal-data-contexts")
    totals = written(context_counts(docs, likely.select("context").distinct()), "personal-data-context-counts")
    likely = likely.join(totals, "context", "left").select(
        "context", "kind", F.greatest("followed", F.coalesce("n", F.lit(0))).alias("total")
    )
    edges = edges.join(likely, ["context", "kind"])
    found = edges.where("NOT seed").select("value", "kind", F.lit(0.0).alias("score")).limit(0)
    for _ in range(rounds):
        scored = edges.join(found, ["value", "kind"], "left")
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        patterns = (
            scored.groupBy("context", "kind", "total")
            .agg(F.sum(F.col("n") * score).alias("known"), F.count_if(score > 0).alias("values"))
            .withColumn("trusted", F.col("known") / F.col("total"))
            .where((F.col("values") >= least_values) & (F.col("trusted") >= trust))
        )
        # Certain patterns are kept from turning the logarithm infinite.
        doubt = F.log(F.greatest(1 - F.col("trusted"), F.lit(1e-9)))
        marked = edges.where("NOT seed").join(patterns.select("context", "kind", "trusted"), ["context", "kind"])
        marked = marked.groupBy("value", "kind").agg((1 - F.exp(F.sum(doubt))).alias("score"))
        found = written(marked.where(F.col("score") >= trust), "personal-data-strings")
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """Where every text of ``doc_id, text`` holds personal data.

    Returns ``doc_id, base, spans``: arrays of ``start, kind, end`` in order, in characters from 0,
    the end excluded, with kinds numbered as in ``KINDS``.  ``base`` holds the known formats,
    ``spans`` also what the bootstrap found.  Null and empty texts hold none; repeated rows, and
    rows that share an id or have none, are each searched and returned.
    """
    rows = located(docs).withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "personal-data-places")
    places = rows.select("row", F.explode("places").alias("place")).select("row", "place.*")
    strings = vouched_strings(docs, places.select("value", "kind", "contexts"))
    best = strings.groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("best"))
    others = places.where("kind < 0").select("row", "start", "end", "value", (-1 - F.col("kind")).alias("kind"))
    added = (
        others.join(best, "value")
        .where(F.col("kind") == F.col("best"))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    )
    every = F.sort_array(F.concat("base", F.coalesce("added", F.array().cast(f"array<struct<{SPAN}>>"))))
    return rows.join(added, "row", "left").select("doc_id", "base", every.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def number_of(spans: str, kind: int) -> Column:
    """How many of ``spans`` are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the known formats, their digest, and all spans."""
    found = personal_data(read_table(spark, root, "documents", "doc_id long, text string"))
    counts = [number_of("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
