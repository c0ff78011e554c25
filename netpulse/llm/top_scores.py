"""Exact top-k search by inner product: score histograms locate each query's k-th value."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.storage import stored
from netpulse.llm.vectors import first_of_each, query_blocks, ranked, row_slices, usable_vectors
from netpulse.sources.tables import read_table

BINS = 64


def _histograms(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """How many scores of each query fall in each bin from ``low`` on; the last one is open above."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids) * BINS, np.int64)
        rows = np.arange(len(ids)) * BINS
        for own, values, _ in row_slices(batches):
            bins = np.minimum((values @ queries.T - low) // width, BINS - 1)
            bins[own[:, None] == ids] = -1
            total += np.bincount((bins + rows)[bins >= 0].astype(np.int64), minlength=len(total))
        counts = total.reshape(-1, BINS)
        used = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(counts[used]), pa.list_(pa.int64()))], names=["query", "counts"])

    sums = [F.sum(F.col("counts")[i]) for i in range(BINS)]
    out = np.zeros((len(ids), BINS), np.int64)
    for row in vectors.mapInArrow(count, "query long, counts array<long>").groupBy("query").agg(*sums).collect():
        out[row[0]] = row[1:]
    return out


def _kth_values(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, longest: float) -> np.ndarray:
    """Each query's ``k``-th largest score, or less than all scores where there are fewer.

    Scores are whole numbers between plus and minus the product of the lengths. Every round
    counts them in bins and goes on inside the bin of the k-th value, until bins are one wide.
    """
    bound = np.ceil(np.linalg.norm(queries, axis=1) * longest) + 1
    low, width = -bound, np.maximum(1, np.ceil(2 * bound / BINS))
    while True:
        counts = _histograms(vectors, ids, queries, low, width)
        above = np.cumsum(counts[:, ::-1], axis=1)
        enough = above >= k
        at = np.where(enough.any(axis=1), enough.argmax(axis=1), BINS - 1)
        low = low + (BINS - 1 - at) * width
        if (width == 1).all():
            return low
        # All bins but the open last one cover the chosen bin, so that one counts what is above it.
        width = np.maximum(1, np.ceil(width / (BINS - 1)))


def top_inner_products(vectors: DataFrame, is_query: str, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of the largest inner product with each query row, ties to the smaller id.

    ``vectors`` holds whole numbers; ``is_query`` is a condition on ``id``. Rows of the query's
    own id are no candidates. Returns query_id, rank, vec_id and score (long). Rows that
    ``usable_vectors`` leaves out take no part.
    """
    rows = stored(usable_vectors(vectors, id_column, vector_column), "top_scores")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(np.sqrt(rows.agg(F.max(square)).first()[0] or 0.0))
    results = [rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    for ids, queries in query_blocks(rows.where(is_query)):
        least = _kth_values(rows, ids, queries, k, longest)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, queries=queries, least=least) -> Iterator[pa.RecordBatch]:
            found = np.zeros((0, 3), np.int64)
            for own, values, _ in row_slices(batches):
                scores = values @ queries.T
                row, query = np.nonzero((scores >= least) & (own[:, None] != ids))
                found = np.concatenate([found, np.stack([query, own[row], scores[row, query].astype(np.int64)], axis=1)])
                found = found[first_of_each(found[:, 0], found[:, 1], -found[:, 2], k)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(found[:, 1]), pa.array(found[:, 2])], names=["query_id", "vec_id", "score"])

        found = rows.mapInArrow(search, "query_id long, vec_id long, score long")
        results.append(stored(ranked(found, k, F.desc("score")), "top_scores"))
    return reduce(DataFrame.union, results)


def top_embedding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th embedding, on components of floor(256 x)."""
    # Rows are left out by their own components: floor turns NaN and infinity into numbers.
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    whole = vectors.select("id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return top_inner_products(whole, "id % 50 = 0", 5, id_column="id", vector_column="vector")
