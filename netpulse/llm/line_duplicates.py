"""Removal of runs of lines that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.storage import bound_text_batches, marked_rows, stored, working_tables
from netpulse.llm.words import LINE_ENDS, mix, text_runs, word_spans
from netpulse.sources.tables import read_table


def line_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every two neighbouring lines of each text: text number, first line, digest, and whether the text had them before.

    Empty lines don't count. Digests have 128 bits, in two columns, and come from a cryptographic
    hash of each line, so pairs with equal digests are equal.
    """
    starts, ends, bounds = word_spans(data, offsets, LINE_ENDS)
    raw = data.tobytes()
    lines = np.frombuffer(b"".join(blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), np.uint64).reshape(-1, 2)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = np.flatnonzero(text[1:] == text[:-1])
    digest = mix(lines[first] * np.uint64(3) + lines[first + 1])
    text = text[first]
    order = np.lexsort((first, digest[:, 1], digest[:, 0], text))
    again = np.zeros(len(first), dtype=bool)
    again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (digest[order[1:]] == digest[order[:-1]]).all(axis=1)
    return text, first - bounds[text], digest.view(np.int64), again


def _pair_rows(documents: DataFrame) -> DataFrame:
    """``line_pairs`` of every document, with its ``id`` and ``text_key``."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("text_key").to_numpy()
            for row, _, data, offsets in text_runs(batch.column("text")):
                text, line, digest, again = line_pairs(data, offsets)
                columns = ids[row + text], keys[row + text], line.astype(np.int32), digest[:, 0].copy(), digest[:, 1].copy(), again
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "text_key", "line", "high", "low", "again"])

    return documents.mapInArrow(pair, "id long, text_key long, line int, high long, low long, again boolean")


def _cut(data: bytes, pairs: np.ndarray) -> tuple[str, int]:
    """The text without the pairs of lines that start at the given lines, and the number of bytes removed.

    A cut takes the line end after its last line too, or at the end of the text the one before it.
    """
    starts, ends, _ = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]), LINE_ENDS)
    gone = np.zeros(len(starts) + 2, dtype=bool)
    gone[pairs + 1] = gone[pairs + 2] = True
    first, last = np.flatnonzero(gone[1:-1] & ~gone[:-2]), np.flatnonzero(gone[1:-1] & ~gone[2:])
    kept, at = [], 0
    for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True):
        kept.append(data[at:a])
        at = min(b + 1, len(data))
    if at == len(data) and kept and not data.endswith(b"\n"):
        kept[-1] = kept[-1].removesuffix(b"\n")
    kept.append(data[at:])
    out = b"".join(kept)
    return out.decode("utf-8"), len(data) - len(out)


def remove_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every run of two or more lines that stands in a document with a smaller id, or before in the same one.

    Such runs are found by their pairs of neighbouring lines, all of which repeat. The first
    occurrence of every line stays. All other
    columns are returned as they are, except for ``n_chars``, where there is one: it becomes the
    new length. ``removed_bytes`` is added, or replaced where the input has it. Rows with a null
    id or text stay unchanged, and rows under one id do not remove each other's lines.
    """
    bound_text_batches(documents)
    columns = [c for c in documents.columns if c != "removed_bytes"]
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    with working_tables(documents.sparkSession, "repeated_lines") as store:
        pairs = store(_pair_rows(texts.where("id IS NOT NULL AND text IS NOT NULL")))
        shared = store(pairs.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"))
        copies = pairs.join(shared, ["high", "low"]).where("id > first").select("id", "text_key", "line")
        found = copies.union(pairs.where("again").select("id", "text_key", "line"))
        cuts = found.groupBy(F.col("id").alias("__cut_id"), F.col("text_key").alias("__cut_key")).agg(F.collect_set("line").alias("__cuts"))
        cuts = stored(cuts, "repeated_lines")

    same = (F.col(id_column).cast("long") == F.col("__cut_id")) & (F.xxhash64(text_column) == F.col("__cut_key"))
    # Only rows that may have cuts are shuffled.
    marked = marked_rows(documents.select(*columns), F.col(id_column), cuts.select("__cut_id"), "__marked")
    joined = marked.where("__marked").drop("__marked").join(cuts, same, "left").drop("__cut_id", "__cut_key")
    untouched = marked.where("NOT __marked").select(*columns, F.lit(0).cast("long").alias("removed_bytes"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            removed = np.zeros(len(texts), np.int64)
            spans = batch.column("__cuts")
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
                if texts[i] is not None:
                    texts[i], removed[i] = _cut(texts[i].encode(), spans[i].values.to_numpy())
            out = dict(zip(batch.schema.names, batch.columns, strict=True)) | {text_column: pa.array(texts, pa.string())}
            if "n_chars" in columns and removed.any():
                lengths = [n if r == 0 else len(t) for n, r, t in zip(out["n_chars"].to_pylist(), removed, texts, strict=True)]
                out["n_chars"] = pa.array(lengths, out["n_chars"].type)
            yield pa.RecordBatch.from_arrays([*(out[c] for c in columns), pa.array(removed)], names=[*columns, "removed_bytes"])

    schema = T.StructType([*documents.select(*columns).schema.fields, T.StructField("removed_bytes", T.LongType())])
    return joined.mapInArrow(remove, schema).union(untouched)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without the runs of lines that repeat in it."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
