"""Fixed phrases of a corpus, ranked by how firmly their words hang together.

Frequent phrases are found level by level.  By the Apriori rule a phrase can only be frequent
if the phrases without its last and without its first word are.  The phrases of one length
become double-array tries; every task reads them and takes all positions of its text through
a trie at once, one step after another.  Two neighbouring positions that both end in an
accepting state are a candidate for the next length; tasks count theirs, and the sums over
all tasks decide.

Words are numbered first, and the numbered text is written once for all levels.  Vocabulary
and tries come in parts of bounded size, which tasks load one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.storage import new_file, open_store, read_table, written
from socialpulse.operators.topk import top_k_per_group
from socialpulse.session import scratch_path

LONGEST = 4
#: Texts taken apart at a time, numbers in one row of numbered text, and rows worked on at a time.
TEXTS, RUN, RUNS = 1_000, 500, 1_000
#: Phrases (or words) in one part, and the room that numbering leaves for each part.
PART_ROWS, PART_ROOM = 200_000, 1 << 20
#: Numbers are taken through a trie four bits at a time, so that a node has at most 16 children.
DIGIT_BITS = 4
#: Marks the end of a piece of text; it is part of no word.
BREAK = "\n"


def words_in(texts: pa.Array) -> pa.Array:
    """The words of all texts in order, with A-Z in lower case and ``BREAK`` between pieces and texts.

    Pieces end at ``. , ; : ! ?`` and line breaks, words at spaces and tabs.
    """
    plain = pc.ascii_lower(pc.fill_null(texts, ""))
    plain = pc.replace_substring_regex(plain, r"[.,;:!?\n-\r]+", f" {BREAK} ")
    plain = pc.binary_join_element_wise(pc.replace_substring(plain, "\t", " "), BREAK, " ")
    found = pc.split_pattern(plain, " ").flatten()
    return found.filter(pc.not_equal(found, ""))


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The words of each language in batches of ``lang, text``, some texts at a time."""
    for batch in batches:
        for first in range(0, len(batch), TEXTS):
            some = batch.slice(first, TEXTS)
            for lang in some.column(0).unique().to_pylist():
                yield lang, words_in(some.column(1).filter(pc.equal(some.column(0), lang)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n`` for every word; the empty word stands for all words of its language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in by_language(batches):
            found = found.filter(pc.not_equal(found, BREAK))
            counts = found.value_counts()
            word = pa.concat_arrays([counts.field(0), pa.array([""])])
            n = pa.concat_arrays([counts.field(1), pa.array([len(found)])])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(word)), word, n], ["lang", "word", "n"])

    each = docs.mapInArrow(count, "lang string, word string, n long")
    return each.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def in_parts(rows: DataFrame, key: list[str], save: Callable[[pa.Table, str], str], name: str) -> tuple[DataFrame, list[str]]:
    """Numbers ``rows`` from 1 in parts of bounded size and saves a file for each part.

    Adds the column ``id``.  ``save(part, folder)`` writes a part's file and returns its path; the paths are
    returned in no particular order.
    """
    parts = -(-rows.count() // PART_ROWS) or 1
    folder = scratch_path(rows.sparkSession, name)

    def number(part: pa.Table) -> pa.Table:
        first = part["part"][0].as_py() * PART_ROOM + 1
        if len(part) >= PART_ROOM:
            raise ValueError("rows are spread too unevenly over the parts")
        part = part.append_column("id", pa.array(np.arange(first, first + len(part))))
        return part.append_column("path", pa.array([save(part, folder)] * len(part)))

    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    schema = dealt.withColumns({"id": F.lit(0).cast("long"), "path": F.lit("")}).schema
    numbered = written(dealt.groupBy("part").applyInArrow(number, schema), name)
    paths = [row["path"] for row in numbered.select("path").distinct().collect()]
    return numbered.drop("part", "path"), paths


def save_table(part: pa.Table, folder: str) -> str:
    path, store, inner = new_file(folder, ".arrow")
    with store.open_output_stream(inner) as out, pa.ipc.new_file(out, part.schema) as writer:
        writer.write_table(part)
    return path


@lru_cache(maxsize=1)
def load_table(path: str) -> pa.Table:
    """A saved part; the last one is kept, so that a single part is read once per task."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        return pa.ipc.open_file(file).read_all()


def numbered_text(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``ids``: runs of text as numbers of frequent words, 0 where a phrase cannot go on."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in by_language(batches):
            ids = np.zeros(len(found), np.int64)
            for path in vocabulary:
                part = load_table(path)
                part = part.filter(pc.equal(part["lang"], lang))
                at = pc.index_in(found, part["word"].combine_chunks())
                ids += pc.fill_null(part["id"].combine_chunks().take(at), 0).to_numpy(zero_copy_only=False)
            # One break is as good as many.
            ids = ids[(ids != 0) | (np.r_[1, ids[:-1]] != 0)]
            # Rows end at breaks, so that no phrase reaches into the next one.
            ends = np.flatnonzero(ids == 0) + 1
            ends = ends[np.r_[ends[:-1] // RUN != ends[1:] // RUN, np.ones(min(1, len(ends)), bool)]]
            runs = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([runs], ["ids"])

    return docs.mapInArrow(encode, "ids array<long>")


def double_array(phrases: np.ndarray, ids: np.ndarray, digits: int) -> pa.Table:
    """A trie over ``phrases`` (a row of word numbers each) as the arrays ``base, check``.

    The child of state s by digit d is state ``base[s] + d`` if ``check`` there is s + 1.  ``base`` of
    an accepting state holds the phrase's number from ``ids``.  Nodes with many children are placed
    first, each where a random try finds all its places free.
    """
    shifts = DIGIT_BITS * np.arange(digits)[::-1]
    steps = ((phrases[:, :, None] >> shifts) & (2**DIGIT_BITS - 1)).astype(np.uint8).reshape(len(phrases), -1)
    order = np.lexsort(steps.T[::-1])
    steps, ids = steps[order], ids[order]
    fresh = np.arange(len(steps)) == 0
    levels = []
    for digit in steps.T:
        parent = np.cumsum(fresh) - 1
        fresh = fresh | np.r_[True, digit[1:] != digit[:-1]]
        levels.append((parent[fresh], digit[fresh]))
    size = 2 * sum(len(digit) for _, digit in levels) + 4096
    base, check = np.zeros(size, np.int64), np.zeros(size, np.int32)
    check[0] = -1
    dice = np.random.default_rng(3)
    states = np.zeros(1, np.int64)
    for parent, digit in levels:
        children = np.bincount(parent)
        start = np.cumsum(children) - children
        place = np.zeros(len(children), np.int64)
        for many in np.unique(children)[::-1]:
            waiting = np.flatnonzero(children == many)
            own = digit[start[waiting][:, None] + np.arange(many)]
            while len(waiting):
                tried = dice.integers(1, size - 2**DIGIT_BITS, len(waiting))
                slots = tried[:, None] + own
                free = (check[slots] == 0).all(axis=1)
                # Of the nodes that want the same slot now, the first in line gets it.
                claim = slots[free].ravel()
                first = np.zeros(len(claim), bool)
                first[np.unique(claim, return_index=True)[1]] = True
                free[free] = first.reshape(-1, many).all(axis=1)
                place[waiting[free]] = tried[free]
                check[slots[free]] = states[waiting[free]][:, None] + 1
                waiting, own = waiting[~free], own[~free]
        base[states] = place
        states = place[parent] + digit
    base[states] = ids
    return pa.table({"base": base, "check": check})


def accepted(text: np.ndarray, trie: pa.Table, length: int, digits: int) -> np.ndarray:
    """The number of the phrase of ``length`` words that starts at each position; 0 if there is none."""
    base, check = trie["base"].to_numpy(), trie["check"].to_numpy()
    found = np.zeros(len(text), np.int64)
    at = np.arange(len(text) - length + 1)
    state = np.zeros(len(at), np.int64)
    for word in range(length):
        for shift in DIGIT_BITS * np.arange(digits)[::-1]:
            step = base[state] + ((text[at + word] >> shift) & (2**DIGIT_BITS - 1))
            alive = check[step] == state + 1
            at, state = at[alive], step[alive]
    found[at] = base[state]
    return found


def candidates(text: DataFrame, tries: list[str], length: int, digits: int) -> DataFrame:
    """``first, rest, n``: phrases one longer than ``length`` whose two parts of that length are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RUNS):
                ids = batch.column(0).slice(start, RUNS).flatten().to_numpy()
                if length > 1:
                    ids = sum((accepted(ids, load_table(path), length, digits) for path in tries), np.zeros(len(ids), np.int64))
                both = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
                own, ids = np.unique(ids, return_inverse=True)
                pairs, which = np.unique(ids[both] * len(own) + ids[both + 1], return_inverse=True)
                sides = [own[side] for side in np.divmod(pairs, len(own))] if len(own) else [pairs, pairs]
                columns = [*sides, np.bincount(which, minlength=len(pairs))]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["first", "rest", "n"])

    each = text.mapInArrow(count, "first long, rest long, n long")
    return each.groupBy("first", "rest").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = LONGEST) -> DataFrame:
    """``lang, words, n``: every phrase of up to ``longest`` words that stands ``least`` times or more in its language.

    An empty list of words gives the number of all words.  ``docs`` has ``lang, text``.
    """
    counts = written(word_counts(docs).where((F.col("n") >= least) | (F.col("word") == "")), "phrase-words")
    level, vocabulary = in_parts(counts.where("word <> ''"), ["lang", "word"], save_table, "phrase-vocabulary")
    text = written(numbered_text(docs, vocabulary), "phrase-text")
    digits = -(-(len(vocabulary) * PART_ROOM - 1).bit_length() // DIGIT_BITS)
    level = level.select("lang", F.array("word").alias("words"), F.array("id").alias("ids"), "n", "id")
    found = [counts.where("word = ''").select("lang", F.array().cast("array<string>").alias("words"), "n")]
    tries: list[str] = []

    def save_trie(part: pa.Table, folder: str) -> str:
        phrases = part["ids"].combine_chunks()
        matrix = phrases.flatten().to_numpy().reshape(len(phrases), -1)
        return save_table(double_array(matrix, part["id"].to_numpy(), digits), folder)

    for length in range(1, longest + 1):
        found.append(level.select("lang", "words", "n"))
        if length == longest or level.isEmpty():
            break
        longer = candidates(text, tries, length, digits).where(F.col("n") >= least)
        first = level.select(F.col("id").alias("first"), "lang", "words", "ids")
        last = level.select(F.col("id").alias("rest"), F.slice("words", -1, 1).alias("word"), F.slice("ids", -1, 1).alias("last"))
        longer = longer.join(first, "first").join(last, "rest")
        longer = longer.select("lang", F.concat("words", "word").alias("words"), F.concat("ids", "last").alias("ids"), "n")
        level, tries = in_parts(written(longer, "phrase-level"), ["ids"], save_trie, "phrase-tries")
    return reduce(DataFrame.unionAll, found)


def collocations(docs: DataFrame, k: int = 2000, least: int = 30, covered: int = 80) -> DataFrame:
    """The ``k`` phrases of each language whose words hang together most.

    A phrase of 2 to 4 words that stands ``a`` times is cut in two, with ``l`` and ``r`` places of the parts; its
    score is ``2000000 * a / (l + r)``, rounded down, at its weakest cut (the earliest of equals).
    Phrases that stand inside a longer frequent one for ``covered`` percent of their places or more
    are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the words of the language.

    ``docs`` has ``lang, text``; a missing language is ``und``, null and empty texts have no words,
    and repeated rows count each.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = written(frequent_phrases(docs, least), "phrases")
    size = F.size("words")
    phrases = every.where(size > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", 1, F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size).alias("rest"))
    cuts = cuts.join(every.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(every.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r) AS LONG)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "words", "a").agg(weakest)
    # Every run of words inside a phrase, but the phrase itself.
    inner = phrases.where(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("m"))
    inner = inner.select("lang", "words", "a", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at"))
    inner = inner.groupBy("lang", F.slice("words", F.col("at"), F.col("m")).alias("words")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))
    )
    kept = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], k, "rank", F.col("phrase"))
    totals = every.where(size == 0).select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of every language among the documents."""
    return collocations(read_table(spark, root, "documents", "lang string, text string"))
