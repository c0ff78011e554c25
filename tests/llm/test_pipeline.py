"""The corpus pipeline on the smallest tables."""

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_their_columns_and_take_effect(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    documents = docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert 0 < tokens.count() < documents.count() and tokens.where("NOT exact").count() == 0


def test_rows_with_one_id_and_different_texts_stay(spark):
    rows = [(1, "one two three four five six"), (1, "seven eight nine ten eleven twelve"), (1, "one two three four five six"), (None, "a b")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in kept) == ["a b", "one two three four five six", "seven eight nine ten eleven twelve"]
