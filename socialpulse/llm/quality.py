"""Text quality as perplexity under a language model of trusted text.

A word's probability follows from the word before it, from its own count, and for words never
seen from its spelling, each interpolated with the next (Witten and Bell, 1991).  Single
words and pairs are counted over all trusted texts, so their table grows with the
corpus.  It stays in the shared folder: tasks hold the n-grams of some of their documents and
read the table past them, so neither texts nor their n-grams are moved to be scored.

Spelling is an n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998) over
characters reduced to 32 symbols, times each character's share of its symbol.  The symbols alone
give a second perplexity, which varies less between short texts and shows repeated words.  A
text is rejected when either lies above its language's quantile of the trusted perplexities.

Insults are ordinary words among prose, which no mean shows.  Words that stand in labelled
toxic texts far more often than chance allows are learned too, and a text with one is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.characters import chunks, code_points, lower_case, symbols, word_parts
from socialpulse.llm.storage import open_store, read_table, written
from socialpulse.session import scratch_path

ORDER, SYMBOL_BITS = 4, 5
SYMBOLS = 1 << SYMBOL_BITS
FILTER_BITS = 1 << 26
#: Words whose n-grams a task counts at a time.
RUN_WORDS = 2_000_000
#: Words that a task scores at a time, in about 200 MB; each such run reads the table once.
SCORED_WORDS = 1_000_000
#: Slots that tell which n-grams a run does not ask for.
SLOTS = 1 << 24

# Numbers of what is counted: spellings from 0 (symbol n-grams, then characters, then the four
# ways to use capitals, then trusted and toxic texts), toxic texts by word from TOXIC, words from
# WORD, pairs of words below 0.
CHARACTER = SYMBOLS**ORDER
CAPITALS = CHARACTER + 0x110000
TEXTS = CAPITALS + 4
SPELLINGS = TEXTS + 2
TOXIC = 1 << 61
WORD = 1 << 62


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts in order: hashes, the text of each, and how each is written."""

    hashes: np.ndarray
    text: np.ndarray
    capitals: np.ndarray
    #: Where words start among the characters; symbol n-grams and characters.
    starts: np.ndarray
    grams: np.ndarray
    codes: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Words are runs of letters and digits; marks, and letters of scripts without spaces, stand alone."""
    raw, text_starts = code_points(texts)
    parts = word_parts()[raw]
    starts = np.flatnonzero((parts == 2) | ((parts == 1) & (np.r_[0, parts[:-1]] != 1)))
    codes = lower_case()[raw]
    grams = symbols()[raw]
    single = grams.copy()
    for back in range(1, ORDER):
        before = np.r_[np.full(back, 30, np.uint32), single[:-back]]
        # What lies before a text is white space, not the end of the text before.
        for i in range(back):
            # An empty text at the end is shorter than an n-gram.
            at = text_starts + i
            before[at[at < len(before)]] = 30
        grams |= before << np.uint32(SYMBOL_BITS * back)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, grams, raw)
    lengths = np.diff(np.r_[starts, len(codes)])
    offsets = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0x5851F42D4C957F2D, np.uint64))
    # White space behind a word adds nothing to its hash.
    letters = np.where(parts > 0, mixed(codes.astype(np.uint64) + np.uint64(1)), np.uint64(0))[starts[0] :]
    hashes = mixed(np.add.reduceat(letters * powers[offsets], starts - starts[0]))
    upper = raw != codes
    later = np.add.reduceat(upper, starts, dtype=np.int64) - upper[starts] > 0
    text = np.searchsorted(text_starts, starts, "right") - 1
    return Words(hashes, text, upper[starts] + 2 * later, starts, grams, raw)


def word_numbers(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(3)).astype(np.int64) + WORD


def pair_numbers(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers of pairs; those of one first word share their upper half."""
    upper = (before >> np.uint64(33) << np.uint64(32)) | np.uint64(1 << 63)
    return (upper | (hashes & np.uint64(0xFFFFFFFF)) | np.uint64(1)).view(np.int64)


def successor_numbers(pairs: np.ndarray) -> np.ndarray:
    """For pairs, the number under which the different successors of their first words are counted."""
    return pairs >> 32 << 32


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram, n``: how often each spelling, word and pair of words stands in the column ``text``.

    Of texts whose column ``toxic`` is true, only those that hold each word are counted.
    """

    def rows(grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.zeros(SPELLINGS, np.int64)
        held, size = [], 0
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for _, _, some in chunks(batch.column(0).filter(pa.array(toxic))):
                words = split_words(some)
                spelled[TEXTS + 1] += len(some)
                each = np.unique(np.stack([words.text, word_numbers(words.hashes)]), axis=1)[1]
                held.append(each - WORD + TOXIC)
                size += len(each)
                if size >= RUN_WORDS:
                    yield rows(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
            for _, _, some in chunks(batch.column(0).filter(pa.array(~toxic))):
                words = split_words(some)
                spelled[TEXTS] += len(some)
                spelled[:CHARACTER] += np.bincount(words.grams, minlength=CHARACTER)
                spelled[CHARACTER:CAPITALS] += np.bincount(words.codes, minlength=0x110000)
                spelled[CAPITALS:TEXTS] += np.bincount(words.capitals, minlength=4)
                follows = words.text[1:] == words.text[:-1]
                held += [word_numbers(words.hashes), pair_numbers(words.hashes[:-1], words.hashes[1:])[follows]]
                size += len(words.hashes)
                if size >= RUN_WORDS:
                    yield rows(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if held:
            yield rows(*np.unique(np.concatenate(held), return_counts=True))
        seen = np.flatnonzero(spelled)
        yield rows(seen, spelled[seen])

    return texts.select("text", "toxic").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of every n-gram given those before it.

    ``counts`` has one axis of 32 per symbol.  Lower orders are counted by the number of
    different symbols that precede them, as the method asks.
    """
    if counts.ndim == 0:
        return np.float64(1 / SYMBOLS)
    # Raw counts decide here; one order down, each n-gram counts once per symbol before it.
    lower = kneser_ney(np.count_nonzero(counts, axis=0) if counts.ndim > 1 else np.array(0))
    once, twice, thrice, four = (max(1, np.count_nonzero(counts == i)) for i in range(1, 5))
    y = once / (once + 2 * twice)
    # Small or repetitive texts can give discounts of zero or less, which would leave nothing for unseen symbols.
    discounts = np.r_[0, np.maximum([1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice], 0.05)]
    discount = np.minimum(discounts[np.minimum(counts, 3)], counts)
    total = counts.sum(axis=-1, keepdims=True)
    free = np.where(total > 0, discount.sum(axis=-1, keepdims=True), 1) / np.maximum(total, 1)
    return (counts - discount) / np.maximum(total, 1) + free * lower


@dataclass
class LanguageModel:
    """Folders with the counts of words and pairs, their totals, the surprise of spellings, and toxic words."""

    folders: list[str]
    n_words: int
    n_distinct: int
    spelling: np.ndarray
    toxic: np.ndarray


def toxic_words(table: DataFrame, n_trusted: int, n_toxic: int) -> np.ndarray:
    """Numbers of the words that mark toxic texts, sorted.

    Such a word stands in more toxic texts than it has places in trusted ones, and chance
    would bring any word there with a probability below 1 % (Chernoff's bound, for all words tried).
    """
    share = n_toxic / max(1, n_toxic + n_trusted)
    if not 0 < share < 1:
        return np.zeros(0, np.int64)
    tried = table.where(F.col("gram").between(TOXIC, WORD - 1)).select((F.col("gram") + F.lit(WORD - TOXIC)).alias("gram"), F.col("n").alias("k"))
    # Fewer texts than this cannot be enough, even without a place in trusted texts.
    least = np.log(100 * max(1, tried.count())) / -np.log(share)
    found = tried.where(F.col("k") > F.lit(float(least)))
    # The table is large: few of its rows are left for the join to move.
    found = found.join(likely_members(table.where(F.col("gram") >= WORD), found, "gram"), "gram", "left")
    k, c = F.col("k"), F.coalesce("n", F.lit(0))
    excess = k * F.log(k / (k + c) / share) + F.when(c > 0, c * F.log(c / (k + c) / (1 - share))).otherwise(0.0)
    marks = found.where((k > c) & (k / (k + c) > share) & (excess > F.lit(float(-np.log(share) * least))))
    return np.sort(marks.select("gram").toPandas()["gram"].to_numpy(np.int64))


def learn(texts: DataFrame) -> LanguageModel:
    """The language model of the column ``text`` where ``toxic`` is false, and the toxic words of the rest."""
    spark = texts.sparkSession
    folders = [scratch_path(spark, name) for name in ("ngram-counts", "ngram-successors")]
    # Sorted, so that a look-up walks through memory in order.  Hashes hardly shrink, and every run would unpack them.
    count_ngrams(texts).sortWithinPartitions("gram").write.option("compression", "none").parquet(folders[0])
    table = spark.read.schema("gram long, n long").parquet(folders[0])
    first = F.shiftleft(F.shiftright("gram", 32), 32).alias("gram")
    successors = table.where("gram < 0").select(first).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    successors.sortWithinPartitions("gram").write.parquet(folders[1])
    total = table.where(F.col("gram") >= WORD).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    counts = np.zeros(SPELLINGS, np.int64)
    # There are only so many symbol n-grams and characters.
    spelled = table.where(F.col("gram").between(0, SPELLINGS - 1)).toPandas()
    counts[spelled["gram"]] = spelled["n"]
    likely = kneser_ney(counts[:CHARACTER].reshape((SYMBOLS,) * ORDER)).ravel()
    characters, kind = counts[CHARACTER:CAPITALS], symbols()
    seen = np.bincount(kind, characters > 0, SYMBOLS) + 1
    share = (characters + (seen / np.maximum(np.bincount(kind, minlength=SYMBOLS), 1))[kind]) / (np.bincount(kind, characters, SYMBOLS) + seen)[kind]
    capitals = (counts[CAPITALS:TEXTS] + 1) / (counts[CAPITALS:TEXTS].sum() + 4)
    surprise = -np.log(np.concatenate([likely, share, capitals])).astype(np.float32)
    toxic = toxic_words(table, int(counts[TEXTS]), int(counts[TEXTS + 1]))
    return LanguageModel(folders, total["n"] or 0, total["distinct"], surprise, toxic)


def slots(grams: np.ndarray) -> np.ndarray:
    """One of :data:`SLOTS` numbers for each n-gram."""
    return (grams >> 1 ^ grams >> 33) & (SLOTS - 1)


def look_up(folders: list[str], grams: np.ndarray) -> np.ndarray:
    """The counts of ``grams`` (sorted, distinct), reading the tables once, a part at a time."""
    found = np.zeros(len(grams))
    # Most of the table is not asked for, and need not be searched.
    asked = np.zeros(SLOTS, bool)
    asked[slots(grams)] = True
    for folder in folders:
        store, inner = open_store(folder)
        for info in store.get_file_info(fs.FileSelector(inner)):
            if not info.base_name.endswith(".parquet"):
                continue
            with store.open_input_file(info.path) as file:
                for batch in pq.ParquetFile(file).iter_batches(500_000, use_threads=False):
                    keys = batch["gram"].to_numpy()
                    rows = np.flatnonzero(asked[slots(keys)])
                    keys = keys[rows]
                    at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
                    hit = grams[at] == keys
                    found[at[hit]] = batch["n"].to_numpy()[rows[hit]]
    return found


def own_counts(text: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For each n-gram, how often it stands in its own text."""
    _, which, n = np.unique(mixed(grams.view(np.uint64) ^ mixed(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    return n[which]


def surprises(model: LanguageModel, hashes: np.ndarray, text: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Negative logarithms of the words' probabilities: by all counts, and by those of other texts only.

    ``spelled`` is each word's surprise by its spelling.  The second result is meant for texts
    that were counted themselves.
    """
    single = word_numbers(hashes)
    pairs = pair_numbers(np.r_[hashes[:1], hashes[:-1]], hashes)
    grams, which = np.unique(np.concatenate([single, pairs, successor_numbers(pairs)]), return_inverse=True)
    n_single, n_pair, n_successors = look_up(model.folders, grams)[which].reshape(3, -1)
    del grams, which
    first = np.r_[True, text[1:] != text[:-1]]
    own_single, own_pair = own_counts(text, single), own_counts(text, np.where(first, 0, pairs))
    results = []
    with np.errstate(divide="ignore"):
        for own in (0, 1):
            n = np.maximum(n_single - own * own_single, 0)
            alone = np.logaddexp(np.log(n), np.log(model.n_distinct + 1) - spelled) - np.log(model.n_words + model.n_distinct + 1)
            before = np.r_[0, n[:-1]]
            after = np.logaddexp(np.log(np.maximum(n_pair - own * own_pair, 0)), np.log(n_successors) + alone)
            after -= np.log(np.maximum(before + n_successors, 1))
            results.append(-np.where(first | (n_successors == 0), alone, after))
    return results[0], results[1]


def perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (last column ``text``) with perplexities in place of the text.

    All are per character, and null without words.  The second leaves out what the text itself
    has added to the counts; ``spelling_perplexity`` is that of the symbols.
    ``toxic_words`` counts the places of toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = "CAST(NULL AS DOUBLE) AS perplexity", "CAST(NULL AS DOUBLE) AS `perplexity by others`", "CAST(NULL AS DOUBLE) AS spelling_perplexity", "CAST(NULL AS LONG) AS toxic_words"
    schema = docs.drop("text").limit(0).selectExpr("*", *added).schema

    def judged(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        sizes = [len(lengths) for _, lengths, *_ in held]
        text = np.concatenate([text + first for (_, _, text, *_), first in zip(held, np.cumsum([0, *sizes]))])
        lengths, hashes, spelled, capitals, symbol_sums = (np.concatenate([x[i] for x in held]) for i in (1, 3, 4, 5, 6))
        n_words = np.bincount(text, minlength=len(lengths))
        values = []
        for surprise in surprises(shared.value, hashes, text, spelled) if len(text) else (spelled, spelled):
            sums = np.bincount(text, surprise + capitals, len(lengths))
            values.append(np.exp(np.minimum(sums / (lengths + 2), 700)))
        values.append(np.exp(symbol_sums / (lengths + 2)))
        n_toxic = np.bincount(text[np.isin(word_numbers(hashes), shared.value.toxic)], minlength=len(lengths))
        first = 0
        for (rows, *_), size in zip(held, sizes):
            part = slice(first, first + size)
            columns = [*(pa.array(value[part], mask=n_words[part] == 0) for value in values), pa.array(n_toxic[part])]
            yield pa.RecordBatch.from_arrays([*rows, *columns], schema.names)
            first += size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = shared.value.spelling
        held, size = [], 0
        for batch in batches:
            for first, end, texts in chunks(batch.column(batch.num_columns - 1)):
                words = split_words(texts)
                each = spelling[words.grams] + spelling[CHARACTER + words.codes]
                spelled = np.add.reduceat(each, words.starts, dtype=np.float64) if len(words.starts) else np.zeros(0)
                lengths = np.array([len(text) for text in texts])
                text_starts = np.r_[0, np.cumsum(lengths + 2)[:-1]]
                symbol_sums = np.add.reduceat(spelling[words.grams], text_starts, dtype=np.float64)
                rows = batch.slice(first, end - first).columns[:-1]
                held.append((rows, lengths, words.text, words.hashes, spelled, spelling[CAPITALS + words.capitals], symbol_sums))
                size += len(words.hashes)
                if size >= SCORED_WORDS:
                    yield from judged(held)
                    held, size = [], 0
        if held:
            yield from judged(held)

    return docs.mapInArrow(score, schema)


def likely_members(docs: DataFrame, members: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` may be in ``members``, found without a shuffle of ``docs``.

    Hashes of the members' keys set bits in :data:`FILTER_BITS` bits (8 MB at most, however many
    members there are), which go to every task.  No member is lost; some others stay.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    row, bit = F.shiftright(slot, 15).alias("filter row"), slot.bitwiseAND(F.lit(32767))
    filters = members.select(row, bit.alias("bit")).groupBy("filter row").agg(F.bitmap_construct_agg("bit").alias("filter bits"))
    byte = F.conv(F.hex(F.substring("filter bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("filter row", row).join(F.broadcast(filters), "filter row")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``members``.

    Only ids are moved to find the few rows that :func:`likely_members` lets through wrongly.  Should
    these ever be too many to be sent to every task, the last join moves the rows of ``docs`` too.
    """
    likely = likely_members(docs.where("doc_id IS NOT NULL"), members)
    others = written(likely.select("doc_id").join(members, "doc_id", "left_anti").distinct(), "other-ids")
    return likely.join(others, "doc_id", "left_anti")


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, slack: float = 1.05) -> DataFrame:
    """``doc_id, lang``, both perplexities with their thresholds, ``toxic_words`` and ``keep`` of every document.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality, toxic``.  Trusted are the
    documents that every label of theirs calls good and not toxic; those that every label calls
    toxic teach toxic words.  A language's
    threshold is the ``quantile`` of its trusted perplexities times ``slack``; a language
    without trusted text takes that of all together; without any trusted text all are kept.
    Texts without words have no perplexity and are not kept.  Rows that repeat are judged each.
    """
    judged = labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.min("toxic").alias("all"), F.max("toxic").alias("t"))
    good = judged.where("q = 1 AND t = 0")
    texts = docs.select("doc_id", "text")
    toxic = only_members(texts, judged.where("all = 1").select("doc_id"))
    texts = only_members(texts, good.select("doc_id")).withColumn("toxic", F.lit(False)).union(toxic.withColumn("toxic", F.lit(True)))
    scored = perplexities(docs.select("doc_id", "lang", "text"), learn(texts))
    # Trusted texts were counted: judged by the others' counts, they compare with texts that were not.
    known = F.col("trusted").isNotNull()
    scored = written(
        scored.join(good.select("doc_id", F.lit(True).alias("trusted")), "doc_id", "left")
        .withColumn("perplexity", F.when(known, F.col("perplexity by others")).otherwise(F.col("perplexity")))
        .drop("perplexity by others"),
        "perplexities",
    )
    known = scored.where("trusted")

    def limit(column: str) -> Column:
        return F.percentile_approx(column, F.lit(quantile), F.lit(10_000)) * slack

    both = limit("perplexity").alias("own"), limit("spelling_perplexity").alias("own spelling")
    # Written, so that the planner knows its size: a row per language.  It is then sent to all
    # tasks instead of gathering each language's documents in one.
    limits = written(known.where("lang IS NOT NULL").groupBy("lang").agg(*both), "quality-thresholds")
    overall = known.agg(*both).first()

    def threshold(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(overall[name]).cast("double"), F.lit(float("inf")))

    fits = F.expr("perplexity <= threshold AND spelling_perplexity <= spelling_threshold AND toxic_words = 0")
    return (
        scored.join(limits, "lang", "left")
        .withColumn("threshold", threshold("own"))
        .withColumn("spelling_threshold", threshold("own spelling"))
        .select("doc_id", "lang", "perplexity", "threshold", "spelling_perplexity", "spelling_threshold", "toxic_words", F.coalesce(fits, F.lit(False)).alias("keep"))
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it passes its language's threshold."""
    docs = read_table(spark, root, "documents", "doc_id long, text string, lang string")
    return judge_quality(docs, read_table(spark, root, "labels", "doc_id long, quality int, toxic int"))
