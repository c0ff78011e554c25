"""Prepare the ``documents`` table for training a language model, stage by stage.

Each stage takes all documents that the one before it kept. Every stage but the last returns the
columns of ``documents``; the last returns token ids.

    spark-submit corpus_pipeline.py <folder of tables> <output table>
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.byte_pairs import RANK_FILE, decoded, read_ranks, with_token_ids
from netpulse.llm.line_duplicates import remove_repeated_lines
from netpulse.llm.mixing import mix_documents
from netpulse.llm.near_duplicates import near_duplicates
from netpulse.llm.storage import stored
from netpulse.llm.toxicity import fit_examples, with_toxicity
from netpulse.sources.tables import read_table

TOXIC_FROM = 0.3


def kept_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` returns for ``docs``, with the input's own columns only.

    A stage adds columns and replaces those of the same name, so all but the ones it reads or corrects
    have other names meanwhile.
    """
    names = {c: c if c.lower() in ("doc_id", "text", "source", "lang", "n_chars") else f"__input_{i}" for i, c in enumerate(docs.columns)}
    found = stage(docs.withColumnsRenamed(names))
    return found.select(*(F.col(f"`{name}`").alias(c) for c, name in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic by their nearest labelled examples."""
    index = fit_examples(docs, read_table(spark, sf_dir, "labels"))
    return kept_columns(docs, lambda d: with_toxicity(d, index).where(F.col("toxicity") < TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that stand elsewhere too, and documents of which nothing is left."""
    return kept_columns(docs, lambda d: remove_repeated_lines(d).where("removed_bytes = 0 OR text <> ''"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and rows without an id.

    Of rows that repeat both id and text, one stays.
    """
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that rare sources, languages and topics weigh more."""
    return kept_columns(docs, lambda d: mix_documents(d, share=0.7))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, with a mark whether its token ids decode to the same bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    exact = decoded("token_ids", ranks) == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return with_token_ids(docs, ranks).select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from netpulse.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
