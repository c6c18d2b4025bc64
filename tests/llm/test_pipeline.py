"""The stages on rows with missing, shared and repeated ids, without language labels, and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, component_id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark beside the documents; documents 0 to 39 are good prose."""
    root = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 1, 0) for i in range(40)] + [(900, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 60))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def frame(spark, rows, lang="en"):
    """Documents with one more column, whose name is also used inside the operators."""
    return spark.createDataFrame([(doc_id, text, lang, "web", "x") for doc_id, text in rows], SCHEMA)


def kept(stage, spark, docs, folder) -> list[tuple]:
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted((tuple(row)[:2] for row in result.collect()), key=repr)


def test_bad_text_goes_and_good_text_with_its_id_stays(spark, folder):
    good = [(i, prose(i, 80)) for i in range(40)]
    junk = "☃#xq7!zv " * 60 + "wq zx qj " * 40
    rows = [*good, (None, prose(3, 80)), (900, prose(4, 80)), (900, junk), (None, junk), (901, None), (902, "")]
    want = [*good, (None, prose(3, 80)), (900, prose(4, 80))]
    assert kept(corpus_pipeline.keep_good_text, spark, frame(spark, rows), folder) == sorted(want, key=repr)


def test_one_of_equal_texts_stays_whatever_its_id(spark, folder):
    rows = [(None, prose(1, 80)), (7, prose(1, 80)), (7, prose(1, 80)), (7, prose(2, 80)), (None, prose(3, 80))]
    texts = [text for _, text in kept(corpus_pipeline.keep_one_of_near_duplicates, spark, frame(spark, rows), folder)]
    assert sorted(texts) == sorted([prose(1, 80), prose(2, 80), prose(3, 80)])
    distinct = [(5, prose(1, 80)), (4, prose(1, 80)), (6, prose(2, 80))]
    assert [row[0] for row in kept(corpus_pipeline.keep_one_of_near_duplicates, spark, frame(spark, distinct), folder)] == [4, 6]


def test_benchmark_text_goes_without_others_of_its_id(spark, folder):
    rows = [(1, prose(500, 60)), (1, prose(2, 80)), (None, prose(500, 60)), (None, None)]
    found = kept(corpus_pipeline.drop_benchmark_copies, spark, frame(spark, rows), folder)
    assert found == sorted([(1, prose(2, 80)), (None, None)], key=repr)


def test_unlabelled_languages_keep_all_documents(spark, folder):
    rows = [(i, prose(i, 30)) for i in range(20)]
    assert kept(corpus_pipeline.keep_known_languages, spark, frame(spark, rows, lang=None), folder) == sorted(rows, key=repr)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_no_documents(spark, folder, stage):
    assert kept(stage, spark, frame(spark, []), folder) == []
