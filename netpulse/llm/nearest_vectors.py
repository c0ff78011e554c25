"""Approximate nearest neighbours by randomly rotated one-bit codes, with exact reranking."""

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

# Standard errors of the estimate within which a vector is still compared exactly.
CAUTION = 3.0


def random_rotation(dimensions: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(values: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated direction from the centre, its length, and its code's cosine to it."""
    moved = (values - centre) @ rotation
    length = np.linalg.norm(moved, axis=1)
    unit = moved / np.maximum(length, 1e-300)[:, None]
    return np.packbits(unit > 0, axis=1), length, np.abs(unit).sum(axis=1) / np.sqrt(values.shape[1])


def squared_distances(codes: np.ndarray, length: np.ndarray, cosine: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates for rotated, centred queries, and how far the true values are from them at most.

    The code's inner product with a query, over its cosine to the vector, estimates the vector's
    inner product without bias; the error falls with the root of the dimensions.
    """
    dimensions = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions) * 2.0 - 1.0
    cosine = np.maximum(cosine, 1e-9)[:, None]
    inner = signs @ queries.T / np.sqrt(dimensions) / cosine * length[:, None]
    sizes = np.linalg.norm(queries, axis=1)
    error = np.sqrt(np.maximum(0, 1 - cosine**2)) / cosine / np.sqrt(max(1, dimensions - 1)) * length[:, None] * sizes
    return length[:, None] ** 2 + sizes**2 - 2 * inner, 2 * CAUTION * error + 1e-9


def build_codes(rows: DataFrame, centre: np.ndarray, rotation: np.ndarray) -> DataFrame:
    """Index every row: its code and correction numbers beside the vector."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values, part in row_slices(batches):
            codes, length, cosine = encode(values, centre, rotation)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, packed, pa.array(length), pa.array(cosine)], names=["id", "vector", "code", "length", "cosine"])

    return rows.mapInArrow(index, "id long, vector array<double>, code binary, length double, cosine double")


def _exact(values: np.ndarray, queries: np.ndarray, row: np.ndarray, query: np.ndarray) -> np.ndarray:
    parts = [np.sqrt(((values[row[i : i + 65536]] - queries[query[i : i + 65536]]) ** 2).sum(axis=1)) for i in range(0, len(row), 65536)]
    return np.concatenate([np.zeros(0), *parts])


def nearest_vectors(vectors: DataFrame, is_query: str, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query row by Euclidean distance, ties to the smaller id.

    ``is_query`` is a condition on ``id``. Codes rule out rows whose distance, at ``CAUTION``
    standard errors in their favour, is beyond the k-th found so far; all others are compared on
    the original vectors, so every score is exact. Returns query_id, rank, vec_id and score.
    Rows of the query's own id are no candidates; zero vectors and rows that ``usable_vectors``
    leaves out take no part.
    """
    rows = usable_vectors(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    first = rows.select(F.size("vector")).first()
    results = [rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")]
    if first is None:
        return results[0]
    centre = np.array(rows.agg(*(F.avg(F.col("vector")[i]) for i in range(first[0]))).first(), np.float64)
    rotation = random_rotation(first[0])
    codes = stored(build_codes(rows, centre, rotation), "nearest_vectors")
    for ids, queries in query_blocks(codes.where(is_query).select("id", "vector")):

        def search(batches: Iterator[pa.RecordBatch], ids=ids, queries=queries) -> Iterator[pa.RecordBatch]:
            rotated = (queries - centre) @ rotation
            limit = np.full(len(ids), np.inf)
            best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for own, values, part in row_slices(batches):
                packed = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(own), -1)
                estimate, error = squared_distances(packed, part.column("length").to_numpy(), part.column("cosine").to_numpy(), rotated)
                estimate[own[:, None] == ids] = np.inf
                if len(own) > k and np.isinf(limit).any():
                    likely = np.argpartition(estimate, k, axis=0)[:k]
                    query = np.broadcast_to(np.arange(len(ids)), likely.shape)
                    limit = np.minimum(limit, _exact(values, queries, likely.ravel(), query.ravel()).reshape(likely.shape).max(axis=0) + 1e-9)
                row, query = np.nonzero((estimate - error <= limit**2) & np.isfinite(estimate))
                found = query, own[row], _exact(values, queries, row, query)
                best = tuple(np.concatenate(pair) for pair in zip(best, found, strict=True))
                kept = first_of_each(*best, k)
                best = tuple(x[kept] for x in best)
                full = np.bincount(best[0], minlength=len(ids)) == k
                last = np.zeros(len(ids))
                np.maximum.at(last, best[0], best[2])
                limit = np.where(full, np.minimum(limit, last + 1e-9), limit)
            yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["query_id", "vec_id", "score"])

        found = codes.mapInArrow(search, "query_id long, vec_id long, score double")
        results.append(stored(ranked(found, k, "score"), "nearest_vectors"))
    return reduce(DataFrame.union, results)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every 100th one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "id % 100 = 0", 10)
