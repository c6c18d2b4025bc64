"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and drops those it rejects; the last
packs what is left.  Results are written between stages, so a stage that fails or loses
executors starts again from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm import benchmark_overlap, language, packing, quality, simhash
from socialpulse.llm.storage import read_table, written


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own for every row, and the given one as ``given id``.

    Where every document has its own id already, that stays; otherwise rows are numbered in a written table.
    """
    keyed = docs.withColumn("given id", F.col("doc_id"))
    ids = docs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return keyed
    return written(keyed.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` (from :func:`told_apart`) that are not in ``rejected``, with their given ids."""
    kept = docs.join(rejected.select("doc_id"), "doc_id", "left_anti")
    return kept.withColumn("doc_id", F.col("given id")).select([name for name in docs.columns if name != "given id"])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity does not exceed their language's threshold; texts without words go.

    Labels count for every row with their id; rows without id, or with an id shared by others, are judged each.
    """
    docs = told_apart(docs)
    labels = read_table(spark, sf_dir, "labels", "doc_id long, quality int, toxic int").withColumnRenamed("doc_id", "given id")
    labels = docs.select("doc_id", "given id").join(labels, "given id").drop("given id")
    return without(docs, quality.judge_quality(docs, labels).where("NOT keep"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text clearly belongs to one of the languages that the documents are labelled with.

    If no document is labelled, no language is known and all documents stay.
    """
    if docs.where("lang IS NOT NULL").isEmpty():
        return docs
    names = ("predicted language", "language score", "language ambiguous")
    found = language.identify(docs, language.train(docs), names=names)
    return found.where(~found["language ambiguous"]).drop(*names)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest id; any one where ids are missing or shared."""
    docs = told_apart(docs)
    return without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a considerable share of benchmark passages, each row judged by its own text."""
    docs = told_apart(docs)
    benchmark = read_table(spark, sf_dir, "benchmark", "item_id long, text string")
    return without(docs, benchmark_overlap.contamination(docs, benchmark).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.digest(packing.pack_documents(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
