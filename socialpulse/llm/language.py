"""Language identification by error-correcting output codes.

Every language has a codeword of bits; for each bit a binary classifier over letter
trigrams separates the languages whose codewords have it set from the others.  A text goes to
the codeword that loses least against the classifiers' margins (Allwein et al., 2000), and
a small lead over the second is reported as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from socialpulse.llm.characters import chunks, code_points, is_letter
from socialpulse.llm.storage import read_table

UNKNOWN = "und"
FEATURE_BITS = 14
#: Trigrams beyond this number add no more certainty to a text's margins.
FULL_EVIDENCE = 60


@dataclass
class LanguageModel:
    """``weights``: a row per trigram feature and a column per bit; ``codewords``: +1 or -1."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def trigram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A feature per character (0: not a letter), whether it is a letter, and where texts start."""
    codes, starts = code_points([text.lower() for text in texts])
    letter = is_letter()[codes]
    codes = np.where(letter, codes, np.uint32(1))
    mixed = codes * np.uint32(2654435761)
    mixed[1:] += codes[:-1] * np.uint32(2246822519)
    mixed[:-1] += codes[1:] * np.uint32(3266489917)
    return np.where(letter, (mixed >> np.uint32(32 - FEATURE_BITS)) | np.uint32(1), 0), letter, starts


def codewords(n: int) -> np.ndarray:
    """``n`` distinct rows of +1 and -1: every split of up to six languages, else random splits.

    Every column splits the languages: one that is the same for all of them would tell nothing apart.
    """
    if n <= 6:
        splits = np.arange(1, 2 ** max(0, n - 1))
        bits = (splits >> np.arange(n)[:, None]) & 1
    else:
        dice, width = np.random.default_rng(7), 15 * int(np.ceil(np.log2(n)))
        bits = np.zeros((n, 0), int)
        while bits.shape[1] < width or len(np.unique(bits, axis=0)) < n:
            more = dice.integers(0, 2, (n, width))
            more = more[:, more.min(axis=0) < more.max(axis=0)]
            bits = np.hstack([bits, more])[:, -width:]
    return 2.0 * bits - 1


def train(docs: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Learns from the labelled rows of ``doc_id, text, lang``.

    Of each language about ``per_language`` rows are read, chosen by a hash of their id;
    fewer if there are fewer.  Rows without text or language teach nothing.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    signs = codewords(len(languages))
    if not languages:
        return LanguageModel([], signs, np.zeros((2**FEATURE_BITS, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, end, texts in chunks(batch.column(0)):
                features, _, starts = trigram_features(texts)
                bounds = [*starts[1:], len(features)]
                for lang, a, b in zip(langs[first:end], starts, bounds):
                    counts = np.bincount(features[a:b], minlength=2**FEATURE_BITS)
                    found[lang] = found.get(lang, 0) + counts
        for lang, counts in found.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                ["lang", "feature", "n"],
            )

    counted = docs.where(chosen).select("text", "lang").mapInArrow(count, "lang string, feature long, n long")
    counts = np.zeros((len(languages), 2**FEATURE_BITS))
    for row in counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).collect():
        counts[languages.index(row["lang"]), row["feature"]] = row["n"]
    counts[:, 0] = 0
    shares = (counts + 0.05) / (counts.sum(axis=1, keepdims=True) + 0.05 * counts.shape[1])
    ones = (signs > 0).astype(float)
    # The mean share of a trigram in the languages on either side of each split.
    on = ones.T @ shares / ones.sum(axis=0)[:, None]
    off = (1 - ones).T @ shares / (1 - ones).sum(axis=0)[:, None]
    weights = np.log(on / off).T.astype(np.float32)
    weights[0] = 0
    return LanguageModel(languages, signs, np.ascontiguousarray(weights))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of margins: the nearest codeword, its certainty, and its lead over the second."""
    losses = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]).sum(axis=2)
    likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    second = ranked[:, -2] if likely.shape[1] > 1 else np.zeros(len(likely))
    return losses.argmin(axis=1), ranked[:, -1], ranked[:, -1] - second


def identify(
    docs: DataFrame,
    model: LanguageModel,
    least_lead: float = 0.2,
    names: tuple[str, str, str] = ("lang_pred", "score", "ambiguous"),
) -> DataFrame:
    """``docs`` with the predicted language of the whole text (column ``text``), its score and whether it is ambiguous.

    Without letters (or with null text) the prediction is ``und`` with score 0, and the
    row is ambiguous; so is every row when the model has learned no language.  The new
    columns are called ``names``; columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(*names)
    added_fields = (StructField(names[0], StringType()), StructField(names[1], DoubleType()), StructField(names[2], BooleanType()))
    out = StructType([*kept.schema.fields, *added_fields])
    at = kept.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, texts in chunks(batch.column(at)):
                features, letter, starts = trigram_features(texts)
                letters = np.add.reduceat(letter, starts, dtype=np.int64)
                known = (letters > 0) & bool(model.languages)
                best_names = np.full(len(texts), UNKNOWN, object)
                score, lead = np.zeros(len(texts)), np.zeros(len(texts))
                if model.languages:
                    sums = np.add.reduceat(model.weights[features], starts, axis=0, dtype=np.float64)
                    evidence = np.minimum(letters, FULL_EVIDENCE) / np.maximum(letters, 1)
                    best, score, lead = decode(model, sums * evidence[:, None])
                    best_names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
                rows = batch.slice(first, end - first)
                added = [
                    pa.array(best_names.tolist(), pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array(~known | (lead < least_lead)),
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], out.names)

    return kept.mapInArrow(predict, out)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by their CRC-32."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, root, "documents", "doc_id long, text string, lang string")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
