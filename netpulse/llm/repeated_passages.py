"""Removal of passages that already stand in an earlier document, found with word indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.storage import bound_text_batches, stored, working_tables
from netpulse.llm.word_index import SEPARATOR, WordIndex
from netpulse.llm.words import hash_spans, run_hashes, text_runs, window_hashes, word_spans
from netpulse.sources.tables import read_table

# A window is known by the run of this many words in it that has the smallest hash, its mark.
MARK_WORDS = 6

# Marks are compared by these bits first; zero bytes make smaller shuffle files. Chance matches only
# add candidates.
MARK_BITS = np.uint64(2**64 - 2**16)

# Windows around a mark that occurs more often are dealt out one by one, by all their words.
FREQUENT = 1000

# About so many stretches share one index.
STRETCHES_PER_INDEX = 100_000


class _Stretches:
    """The stretches of some texts: consecutive windows that have their mark at the same place.

    Equal windows have equal marks. Positions count words over all the texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int) -> None:
        self.starts, self.ends, self.bounds = word_spans(data, offsets)
        self.words = hash_spans(data, self.starts, self.ends)
        n = max(0, len(self.words) - window + 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))
        whole = text[:n] == text[len(text) - n :]
        marks = window_hashes(self.words, MARK_WORDS)
        at = np.arange(n)
        if n:
            at += np.argmin(np.lib.stride_tricks.sliding_window_view(marks, window - MARK_WORDS + 1), axis=1)
        new = np.ones(n, dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new)
        windows = np.add.reduceat(whole, first, dtype=np.int64) if n else first
        first, self.windows = first[whole[first]], windows[whole[first]]
        self.first, self.at, self.text = first, at[first], text[first]
        self.mark = marks[self.at]


def _marks(documents: DataFrame, window: int) -> DataFrame:
    """Every mark with its document and its place among the document's words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, _, data, offsets in text_runs(batch.column("text")):
                s = _Stretches(data, offsets, window)
                columns = (s.mark & MARK_BITS).view(np.int64), ids[row + s.text], (s.at - s.bounds[s.text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mark", "id", "at"])

    return documents.mapInArrow(find, "mark long, id long, at int")


def _wanted(places: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """For every word: 1 if a listed mark starts there, 2 if that mark is frequent, else 0."""
    wanted = np.zeros(bounds[-1] + 1, dtype=np.int8)
    text = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy(zero_copy_only=False))
    values = places.flatten().to_numpy()
    at = bounds[text] + (values >> 1)
    inside = at < bounds[text + 1]
    wanted[at[inside]] = 1 + (values[inside] & 1)
    return wanted


def _passages(documents: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Cut out the passages around the listed marks; words are divided by one space.

    ``start`` is the passage's first word in its document, ``places`` the marks in the passage.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("text_key").to_numpy()
            for row, end, data, offsets in text_runs(batch.column("text")):
                s = _Stretches(data, offsets, window)
                kind = _wanted(batch.column("places")[row:end], s.bounds)[s.at]
                keep = np.flatnonzero(kind)
                if len(keep) == 0:
                    continue
                first, text, last = s.first[keep], s.text[keep], s.first[keep] + s.windows[keep] + window - 1
                new = np.ones(len(keep), dtype=bool)
                new[1:] = (first[1:] >= last[:-1]) | (text[1:] != text[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(keep)) - 1
                starts, ends = s.starts[first[head]], s.ends[last[tail] - 1]
                passages = pa.array([data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()).cast(pa.string())
                marks = (s.at[keep] - first[head][np.cumsum(new) - 1]) * 2 + (kind[keep] == 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row + text[head]]),
                        pa.array(keys[row + text[head]]),
                        pa.array((first[head] - s.bounds[text[head]]).astype(np.int32)),
                        pc.replace_substring_regex(passages, r"[ \t-\r]+", " "),
                        pa.ListArray.from_arrays(pa.array(np.append(head, len(keep)).astype(np.int32)), pa.array(marks.astype(np.int32))),
                    ],
                    names=["id", "text_key", "start", "passage", "places"],
                )

    rows = documents.withColumn("text_key", F.xxhash64("text")).join(places, "id").select("id", "text_key", "text", "places")
    return rows.mapInArrow(cut, "id long, text_key long, start int, passage string, places array<int>")


def _listed(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """The listed stretches of passages: row, mark, digest, first word in the passage, and words.

    A stretch with a frequent mark is divided into its windows, each marked by all its words.
    """
    for row, end, data, offsets in text_runs(batch.column("passage")):
        s = _Stretches(data, offsets, window)
        kind = _wanted(batch.column("places")[row:end], s.bounds)[s.at]
        one = kind == 1
        split = np.flatnonzero(kind == 2)
        counts = s.windows[split]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        first = np.concatenate([s.first[one], np.repeat(s.first[split], counts) + step])
        last = np.concatenate([s.first[one] + s.windows[one], first[np.count_nonzero(one) :] + 1]) + window - 1
        text = np.concatenate([s.text[one], np.repeat(s.text[split], counts)])
        digest = run_hashes(s.words, first, last).view(np.int64)
        mark = np.concatenate([s.mark[one].view(np.int64), digest[np.count_nonzero(one) :]])
        yield row + text, mark, digest, first - s.bounds[text], data, s.starts[first], s.ends[last - 1]


def _occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Where each stretch stands: its document and its first word there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, starts = (batch.column(c).to_numpy() for c in ("id", "text_key", "start"))
            for row, mark, digest, first, *_ in _listed(batch, window):
                columns = mark, digest, ids[row], keys[row], (starts[row] + first).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mark", "digest", "id", "text_key", "start"])

    return passages.mapInArrow(place, "mark long, digest long, id long, text_key long, start int")


def _stretch_texts(passages: DataFrame, window: int) -> DataFrame:
    """The words of each stretch with the smallest and largest id, combined within each batch."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, mark, digest, _, data, starts, ends in _listed(batch, window):
                order = np.lexsort((ids[row], digest, mark))
                mark, digest, ids_here = mark[order], digest[order], ids[row][order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (mark[1:] != mark[:-1]) | (digest[1:] != digest[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(order))[: len(head)] - 1
                words = [data[a:b].tobytes() for a, b in zip(starts[order[head]], ends[order[head]], strict=True)]
                columns = mark[head], ids_here[head], ids_here[tail], pa.array(words, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mark", "first", "last", "words"])

    return passages.mapInArrow(spell, "mark long, first long, last long, words string")


def first_documents(words: pa.Array, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest of ``ids`` whose text holds each window of ``words``, each text's offsets into these, and its digest."""
    hashes, lengths, digests = [], [], []
    for _, _, data, offsets in text_runs(words):
        starts, ends, bounds = word_spans(data, offsets)
        hashes.append(hash_spans(data, starts, ends))
        lengths.append(np.diff(bounds))
        digests.append(run_hashes(hashes[-1], bounds[:-1], bounds[1:]))
    lengths = np.concatenate(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    begins = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.full(len(text), SEPARATOR, dtype=np.int64)
    place = np.ones(len(text), dtype=bool)
    place[begins + lengths] = False
    symbols[place] = np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1

    index = WordIndex(symbols, int(lengths.max()) + 1)
    counts = np.maximum(lengths - window + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    windows = np.repeat(begins - bounds[:-1], counts) + np.arange(bounds[-1])
    low, high = index.search(symbols, windows, window)
    # Ranges of different windows never overlap.
    low, at, inverse = np.unique(low, return_index=True, return_inverse=True)
    holders = np.append(ids[text[index.order]], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(holders, np.stack([low, high[at]], axis=1).ravel())[::2] if len(low) else low
    return least[inverse], bounds, np.concatenate(digests)


def _searched(stretches: DataFrame, indexes: int, window: int) -> DataFrame:
    """For each stretch that is not its documents' alone: the first document with each of its windows."""

    def search(table: pa.Table) -> pa.Table:
        table = table.group_by(["mark", "words"]).aggregate([("first", "min"), ("last", "max")])
        firsts, bounds, digests = first_documents(table["words"].combine_chunks(), table["first_min"].to_numpy(), window)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(firsts))
        repeated = np.minimum.reduceat(firsts, bounds[:-1]) < table["last_max"].to_numpy()
        return pa.table({"mark": table["mark"], "digest": digests.view(np.int64), "firsts": lists}).filter(pa.array(repeated))

    shard = F.pmod(F.xxhash64("mark"), F.lit(indexes))
    return stretches.groupBy(shard.alias("shard")).applyInArrow(search, "mark long, digest long, firsts array<long>")


def remove_repeated_passages(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Remove the words of every passage of ``window`` or more words that a document with a smaller id holds.

    Words are divided by ASCII white space and compared as they are. Returns one row for each input
    row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one space.
    A null text has no words. A row with a null id keeps all words and does not count as an earlier
    document. Rows under one id do not remove each other's words.

    Windows that share a mark (see ``MARK_WORDS``) with another document are dealt out by it. Each
    share gets an FM-index, in which backward search finds the first document of every window.
    ``window`` must be greater than ``MARK_WORDS``.
    """
    if window <= MARK_WORDS:
        raise ValueError(f"window must be greater than {MARK_WORDS}")
    bound_text_batches(documents)
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = documents.where("id IS NOT NULL AND text IS NOT NULL")

    # Each step is written before the next one shuffles, so that Spark can delete its shuffle files.
    # A join with a written table also lets Spark split the marks that very many documents share.
    marks = _marks(texts, window)
    with working_tables(documents.sparkSession, "repeated_passages") as store:
        shared = marks.groupBy("mark").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("first < last")
        shared = store(shared.select("mark", (F.col("n") > FREQUENT).cast("int").alias("frequent")))
        places = marks.join(shared, "mark").groupBy("id").agg(F.collect_set(F.col("at") * 2 + F.col("frequent")).alias("places"))
        passages = store(_passages(texts, store(places), window))

        total = passages.agg(F.sum(F.size("places"))).first()[0] or 0
        searched = _searched(_stretch_texts(passages, window), total // STRETCHES_PER_INDEX + 1, window)
        repeated = F.expr("filter(transform(firsts, (f, i) -> if(f < id, start + i, -1)), p -> p >= 0)").alias("windows")
        found = _occurrences(passages, window).join(searched, ["mark", "digest"]).select("id", "text_key", repeated).where("size(windows) > 0")
        cuts = stored(found.groupBy("id", "text_key").agg(F.flatten(F.collect_list("windows")).alias("windows")), "repeated_passages")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, windows in zip(batch.column("text"), batch.column("windows"), strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if windows.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = np.unique(windows.values.to_numpy())
                    change[starts] += 1
                    change[starts + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "kept_text"])

    rows = documents.withColumn("text_key", F.xxhash64("text")).join(cuts, ["id", "text_key"], "left").select("id", "text", "windows")
    cleaned = rows.mapInArrow(remove, "id long, n_words long, n_removed long, kept_text string")
    return cleaned.withColumnRenamed("id", id_column)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the ``documents`` without passages of earlier ones, as counts and a digest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "utf-8"), 256).alias("kept_sha256"))
