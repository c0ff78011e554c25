"""Words that differ by one letter, and the usual form of each rare spelling."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.storage import stored, working_tables
from netpulse.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Groups of about equally frequent letters. Words with equal counts of letters in each group share a cell.
LETTER_GROUPS = ("erbz", "amgx", "okdy", "icpw", "nlvj", "tshufq")

# A cell's key has the count of each group in ten bits of its own.
UNITS = tuple(1 << 10 * i for i in range(len(LETTER_GROUPS)))

# Steps from a word's cell to the cells where it meets words that differ by one letter: those with a
# letter less, and those with another letter instead, each pair of cells in one direction only.
STEPS = tuple(-u for u in UNITS) + tuple(a - b for i, a in enumerate(UNITS) for b in UNITS[:i])

# Words of a cell compared in one task, words in one matrix product, and rows given to one task.
CELL_WORDS, BLOCK_WORDS, TASK_ROWS = 4_096, 2_048, 200_000


def altered_runs(documents: DataFrame, *, one_in: int, min_letters: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``word`` for each run of Latin letters, A to Z in lower case, some of them misspelt.

    Of a run whose checksum with the document's id is divisible by ``one_in``, one letter is left out.
    Results shorter than ``min_letters`` are dropped. A null id counts as empty.
    """
    runs = documents.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"),
        F.explode(F.regexp_extract_all(text_column, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}"), F.lit(0))).alias("run"),
    )
    # Most runs are in lower case already, and ``translate`` is slow.
    runs = runs.withColumn("run", F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", CAPITALS, SMALL)))
    check = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    at = (F.pmod(F.col("check"), F.char_length("run")) + 1).cast("int")
    less = F.concat(F.substring("run", F.lit(1), at - 1), F.substring("run", at + 1, F.char_length("run")))
    words = runs.withColumn("check", check).select(F.when(F.col("check") % one_in == 0, less).otherwise(F.col("run")).alias("word"))
    return words.where(F.char_length("word") >= min_letters)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, each word's number of them, and where each word starts."""
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), sizes, np.cumsum(sizes) - sizes


def _cells(words: DataFrame) -> DataFrame:
    """Add ``cell``, which sums up how many letters of each group a word has. Other letters are dealt out by code point."""
    group = np.arange(0x10000) % len(UNITS)
    for i, letters in enumerate(LETTER_GROUPS):
        group[[ord(c) for c in letters]] = i
    units = np.array(UNITS, dtype=np.int64)[group]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, _, starts = _letters(batch.column("word"))
            cells = np.add.reduceat(units[codes & 0xFFFF], starts) if len(starts) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    return words.mapInArrow(key, "key long, word string, n long, cell long")


def one_edit(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of ``a`` and ``b`` differ by one inserted, deleted or replaced letter.

    Rows are padded with zeros to the same width, which is longer than any word.
    """
    swap = (sizes_a > sizes_b)[:, None]
    short, long = np.where(swap, b, a), np.where(swap, a, b)
    least, most = np.minimum(sizes_a, sizes_b), np.maximum(sizes_a, sizes_b)
    first = (short != long).argmax(axis=1)  # of the letters that differ
    place = np.arange(short.shape[1] - 1)
    after = place >= first[:, None]
    replaced = (most == least) & ((short != long).sum(axis=1) == 1)
    shifted = ~((short[:, :-1] != long[:, 1:]) & after & (place < most[:, None] - 1)).any(axis=1)
    return replaced | (most == least + 1) & shifted


def _near_pairs(counts: np.ndarray, other_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words whose letter counts have a squared distance of one or two, from a product of the two blocks."""
    squares = np.einsum("ij,ij->i", counts, counts)[:, None] + np.einsum("ij,ij->i", other_counts, other_counts)
    squares -= 2 * (counts @ other_counts.T)
    return np.nonzero((squares > 0.5) & (squares < 2.5))


def _compare_cell(own: np.ndarray, guests: np.ndarray, codes: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words: those of a cell with each other, and with the guests."""
    for i in range(0, len(own), BLOCK_WORDS):
        block = own[i : i + BLOCK_WORDS]
        for others in (own[i:], guests):
            for j in range(0, len(others), BLOCK_WORDS):
                part = others[j : j + BLOCK_WORDS]
                a, b = _near_pairs(counts[block], counts[part])
                if others is not guests and j == 0:
                    a, b = a[a < b], b[a < b]
                a, b = block[a], part[b]
                for k in range(0, len(a), 100_000):
                    x, y = a[k : k + 100_000], b[k : k + 100_000]
                    right = one_edit(codes[x], codes[y], sizes[x], sizes[y])
                    yield x[right], y[right]


def near_words(words: DataFrame) -> DataFrame:
    """For each word near another: ``key``, ``n_near`` (how many differ by one letter) and the most frequent one's ``form_key`` and ``form_n``.

    ``words`` has one row for each ``word`` with its count ``n`` and a ``key`` in the order of the words. Where
    counts tie, the smaller key is taken. Words meet in cells by their letter counts, so few pairs of blocks are multiplied.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("part", "ascending"), ("guest", "ascending"), ("key", "ascending")])
        cell, part, guest, keys, n = (table.column(c).to_numpy() for c in ("cell", "part", "guest", "key", "n"))
        letters, sizes, starts = _letters(table.column("word").combine_chunks())
        alphabet, letter = np.unique(letters, return_inverse=True)
        cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0)) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(cell)], strict=True):
            own = int(np.searchsorted(guest[a:b], 1))
            if own == 0 or b - a == 1:
                continue
            size = sizes[a:b]
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row = np.repeat(np.arange(b - a), size)
            codes = np.zeros((b - a, int(size.max()) + 1), np.uint32)
            codes[row, at] = letters[starts[a] : starts[a] + size.sum()]
            used, column = np.unique(letter[starts[a] : starts[a] + size.sum()], return_inverse=True)
            # Single precision is exact while squares stay below 2^24.
            counts = np.zeros((b - a, len(used)), np.float32 if size.max() < 2_000 else np.float64)
            np.add.at(counts, (row, column), 1)
            for x, y in _compare_cell(np.arange(own), np.arange(own, b - a), codes, size, counts):
                found.append(np.stack([np.concatenate([x, y]), np.concatenate([y, x])]) + a)
        word, other = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        order = np.lexsort((keys[other], -n[other], keys[word]))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.diff(keys[word], prepend=-1))
        return pa.table({"key": keys[word[first]], "n_near": np.diff(np.append(first, len(word))), "form_n": n[other[first]], "form_key": keys[other[first]]})

    cells = words.groupBy("cell").agg(F.ceil(F.count("*") / CELL_WORDS).cast("int").alias("parts"))
    own = words.select("*", F.lit(0).alias("guest"))
    guests = words.select("key", "word", "n", F.explode(F.array(*(F.col("cell") + step for step in STEPS))).alias("cell"), F.lit(1).alias("guest"))
    # A word belongs to one part of its cell and is a guest in the parts before, so each pair meets once.
    last = F.when(F.col("guest") == 1, F.col("parts") - 1).otherwise(F.pmod(F.xxhash64("key"), "parts").cast("int"))
    rows = own.unionByName(guests).join(cells, "cell").withColumn("last", last).withColumn("part", F.explode(F.sequence(F.lit(0), "last")))
    rows = rows.withColumn("guest", F.when(F.col("part") < F.col("last"), 1).otherwise(F.col("guest")))
    tasks = max(1, words.count() * (1 + len(STEPS)) // TASK_ROWS)
    rows = rows.select(F.pmod(F.xxhash64("cell", "part"), F.lit(tasks)).alias("task"), "cell", "part", "guest", "key", "word", "n")
    near = rows.groupBy("task").applyInArrow(compare, "key long, n_near long, form_n long, form_key long")
    return near.groupBy("key").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form_key")).alias("best")).select(
        "key", "n_near", F.col("best.form_key").alias("form_key"), (-F.col("best.n")).alias("form_n")
    )


def spelling_forms(words: DataFrame, *, times: int = 5) -> DataFrame:
    """The usual form of each word in ``words`` (``word``, ``n``; every word once).

    A word's ``form`` is the most frequent word that differs from it by one letter, if that is at least
    ``times`` as frequent; else null. ``root`` is reached by following forms to the last. ``n_near`` counts the
    words that differ by one letter, and ``form_n`` is the form's count. Null and empty words are left out.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or words could be forms of each other")
    # Sorted rows are numbered in the order of their words.
    ordered = words.where("word <> ''").select("word", "n").orderBy("word").select(F.monotonically_increasing_id().alias("key"), "word", "n")
    with working_tables(words.sparkSession, "spelling") as store:
        known = store(_cells(ordered))
        near = store(known.select("key", "word", "n").join(near_words(known), "key", "left"))
        enough: Column = F.col("form_n") >= times * F.col("n")
        near = near.select("key", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(enough, F.col(c)).alias(c) for c in ("form_key", "form_n")))
        ends = near.select("key", F.coalesce("form_key", "key").alias("end"))
        # Each form is ``times`` as frequent as the word before, and every join doubles the steps that are done.
        most = near.agg(F.max("n") / F.min("n")).first()[0] or 1
        for _ in range(math.ceil(math.log2(1 + math.log(most, times)))):
            ends = store(ends)
            ends = ends.join(ends.select(F.col("key").alias("end"), F.col("end").alias("next")), "end").select("key", F.col("next").alias("end"))
        names = near.select(F.col("key").alias("end"), F.col("word").alias("root"))
        forms = near.select(F.col("key").alias("form_key"), F.col("word").alias("form"))
        found = near.join(ends, "key").join(names, "end").join(forms, "form_key", "left")
        return stored(found.select("word", "form", "root", "n", "n_near", "form_n"), "spelling_forms")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Usual forms of all words in ``documents`` that have six letters and occur five times, some misspelt on purpose."""
    runs = altered_runs(read_table(spark, folder, "documents"), one_in=199, min_letters=6)
    words = stored(runs.groupBy("word").agg(F.count("*").alias("n")).where("n >= 5"), "word_counts")
    return spelling_forms(words)
