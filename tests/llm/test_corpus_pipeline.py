from __future__ import annotations

import os

import corpus_pipeline
from areatrends.llm import simhash


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        assert docs.count() > 0, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    first, second, third, fourth = (" ".join(f"{k}{i}" for i in range(80)) for k in "abcd")
    rows = [(1, first), (2, first), (2, second), (3, third), (3, fourth), (3, fourth), (None, first)]
    rows += [(None, "only without an id")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    expected = {(1, first), (2, second), (3, third), (3, fourth), (None, "only without an id")}
    assert len(kept) == len(expected) and set(kept) == expected
