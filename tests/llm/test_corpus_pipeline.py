"""The whole pipeline on small tables, and every operator on empty ones."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from vectorlake.llm import decontaminate, lm_scoring, near_duplicates, quality_rules, secret_scan


@pytest.mark.parametrize("table", ["tiny", "odd"])
def test_stages(spark, request, table):
    folder = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.materialize(spark, stage(spark, docs, folder), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
            assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
            assert 0.5 * docs.count() < kept.count() <= docs.count()
            docs = kept
    assert kept.select("doc_id").distinct().count() == docs.count()


def test_one_row_of_each_group_stays(spark, tmp_path):
    a, b, c = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, c + " end"), (None, a), (None, "alone " * 9), (None, "alone " * 9), (4, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, "alone " * 9), (4, None)], key=str)


def test_clashing_names_keep_their_values(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{text} {i}" if i else text[::-1], "en", "s", -1, "mine") for i in range(2)], "doc_id bigint, text string, lang string, source string, n_words int, _row string")
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.keep_one_of_each):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    long = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "the"), (2, long)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the clean text"), (2, f"the {long} eleven"), (3, long[4:])], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, is_target boolean")
    measured = quality_rules.measure(docs)
    assert quality_rules.judge(measured, quality_rules.thresholds(measured)).count() == 0
    assert near_duplicates.group_near_duplicates(docs).count() == 0
    assert decontaminate.find_overlap(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert secret_scan.scan(docs).count() == 0
    assert lm_scoring.score_documents(docs).count() == 0
