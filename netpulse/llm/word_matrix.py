"""The words of a corpus as a sparse document-term matrix with one dictionary for all documents.

A word's code is a hash of its bytes, which every task can compute for itself. The dictionary
lists all words with their codes; the few that would share a hash get other codes, so equal codes
always mean equal words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.storage import bound_text_batches
from netpulse.llm.words import first_spans, hash_spans, span_texts, text_runs, word_spans

# Of 10 billion words, about five share a 63-bit hash. More than this many point to a fault.
MOST_CLASHES = 10_000


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (hash_spans(data, starts, ends) >> np.uint64(1)).astype(np.int64)


def word_dictionary(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Every distinct ``word`` of the texts and its ``code``, before clashes are resolved."""
    bound_text_batches(documents)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column(0)):
                starts, ends, _ = word_spans(data, offsets)
                at = first_spans(data, starts, ends)[0]
                starts, ends = starts[at], ends[at]
                yield pa.RecordBatch.from_arrays([span_texts(data, starts, ends), pa.array(_codes(data, starts, ends))], names=["word", "code"])

    found = documents.select(text_column).mapInArrow(words, "word string, code long")
    return found.groupBy("word").agg(F.min("code").alias("code"))


def clashing_words(dictionary: DataFrame) -> dict[int, dict[bytes, int]]:
    """New codes, below zero, of the words whose code is that of another word; by old code and word."""
    shared = dictionary.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    rows = sorted(dictionary.join(shared, "code").select("code", "word").limit(MOST_CLASHES + 1).collect())
    if len(rows) > MOST_CLASHES:
        raise ValueError(f"more than {MOST_CLASHES} words share their codes")
    out: dict[int, dict[bytes, int]] = {}
    for i, (code, word) in enumerate(rows):
        out.setdefault(code, {})[word.encode()] = -1 - i
    return out


def term_matrix(documents: DataFrame, clashes: dict[int, dict[bytes, int]], *, text_column: str = "text") -> DataFrame:
    """The document-term matrix in compressed rows, in shards of about a megabyte of text.

    ``rows`` holds the other columns of the shard's documents. The nonzero cells of document ``i`` are
    those from ``offsets[i]`` to ``offsets[i + 1]``: word codes in ``codes``, occurrences in ``counts``.
    A text without words, or a null one, has an empty row.
    """
    bound_text_batches(documents)
    others = T.StructType([f for f in documents.schema.fields if f.name != text_column])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = pa.StructArray.from_arrays([batch.column(f.name) for f in others.fields], names=others.fieldNames())
            for first, last, data, offsets in text_runs(batch.column(text_column)):
                starts, ends, bounds = word_spans(data, offsets)
                codes = _codes(data, starts, ends)
                if clashes:
                    for i in np.flatnonzero(np.isin(codes, list(clashes))):
                        codes[i] = clashes[int(codes[i])][data[starts[i] : ends[i]].tobytes()]
                row = np.repeat(np.arange(last - first), np.diff(bounds))
                order = np.lexsort((codes, row))
                row, codes = row[order], codes[order]
                new = np.ones(len(codes), dtype=bool)
                new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
                cells = np.flatnonzero(new)
                columns = [
                    rest.slice(first, last - first),
                    pa.array(np.searchsorted(row[cells], np.arange(last - first + 1)), pa.int32()),
                    pa.array(codes[cells]),
                    pa.array(np.diff(np.append(cells, len(codes))), pa.int32()),
                ]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
                yield pa.RecordBatch.from_arrays(lists, names=["rows", "offsets", "codes", "counts"])

    schema = T.StructType([
        T.StructField("rows", T.ArrayType(others)), T.StructField("offsets", T.ArrayType(T.IntegerType())),
        T.StructField("codes", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.IntegerType())),
    ])
    return documents.mapInArrow(shards, schema)


def word_totals(matrix: DataFrame) -> DataFrame:
    """One row for each document of a ``term_matrix``: its columns, ``words`` (row sum) and ``distinct_words`` (nonzero cells)."""
    others = matrix.schema["rows"].dataType.elementType

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, counts in zip(*(batch.column(c) for c in ("rows", "offsets", "counts")), strict=True):
                at = offsets.values.to_numpy()
                before = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])
                added = [pa.array(np.diff(before[at])), pa.array(np.diff(at).astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), *added], names=[*others.fieldNames(), "words", "distinct_words"])

    schema = T.StructType([*others.fields, T.StructField("words", T.LongType()), T.StructField("distinct_words", T.LongType())])
    return matrix.select("rows", "offsets", "counts").mapInArrow(sums, schema)
