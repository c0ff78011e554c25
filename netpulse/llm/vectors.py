"""Vector tables for searches: which rows take part, and query blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4_096

# Vectors scored at once in a task; with a full query block this takes some 30 MB for each array.
ROWS_AT_ONCE = 1_024


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (array of double) of the rows that a search can compare.

    Left out are rows with a null id, a null vector, or null or non-finite components, and those
    whose length isn't the most frequent one.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("id IS NOT NULL AND size(vector) > 0").where(finite)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common[0] if common else 0))


def query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in blocks of about ``QUERY_BLOCK``.

    An id that stands in several rows is asked once, with the smallest of its vectors.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    for block in range(blocks):
        rows = sorted(queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect())
        if rows:
            yield np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.float64)


def row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Ids, vectors and the rest of ``ROWS_AT_ONCE`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part.column("id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1), part


def first_of_each(query: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` rows with the least ``order``, ties to the smaller id."""
    at = np.lexsort((ids, order, query))
    ranks = np.arange(len(at)) - np.searchsorted(query[at], query[at])
    return at[ranks < k]


def ranked(found: DataFrame, k: int, *order) -> DataFrame:
    """The ``k`` first rows of each query over what all tasks found: query_id, rank, vec_id, score."""
    by_query = Window.partitionBy("query_id").orderBy(*order, "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
