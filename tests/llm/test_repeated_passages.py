"""Repeated passages against a direct computation, and the word index against plain search."""

import re

import numpy as np
import pytest

from netpulse.llm import repeated_passages
from netpulse.llm.repeated_passages import remove_repeated_passages
from netpulse.llm.word_index import WordIndex

WINDOW = 13


def direct(rows):
    """(id, words, words removed, kept text) of each row, from a table of all windows."""
    split = [(i, [w for w in re.split("[\x20\x09-\x0d]+", t or "") if w]) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            if i is not None:
                window = tuple(words[k : k + WINDOW])
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if i is not None and first[tuple(words[k : k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def made_up_texts():
    rng = np.random.default_rng(5)
    word = lambda n, top: [f"w{x}" for x in rng.integers(0, top, n)]
    shared = [word(n, 500) for n in (12, 13, 14, 30, 200)]
    rows = []
    for i in range(120):
        words = word(int(rng.integers(0, 80)), 300)
        for _ in range(int(rng.integers(0, 4))):
            passage = shared[rng.integers(0, len(shared))]
            a = int(rng.integers(0, len(passage) // 2))
            words += passage[a:] + word(int(rng.integers(0, 6)), 300)
        rows.append((int(rng.permutation(500)[0]), rng.choice([" ", "\n", " \t", "  "]).join(words)))
    rows += [(600 + i, " ".join(word(400, 2))) for i in range(3)] + [(700, "a " * 300), (701, "a " * 40), (702, "a " * 13), (703, "a " * 12)]
    rows += [(800, None), (801, ""), (802, " \n"), (None, rows[3][1]), (None, None), rows[5], (rows[5][0], rows[6][1]), (803, "é ü ß " * 9), (804, "é ü ß " * 9)]
    return rows


@pytest.mark.parametrize("frequent", [1000, 2])
def test_repeated_passages_equal_direct_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "STRETCHES_PER_INDEX", 100)
    rows = made_up_texts()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept_text string, windows int")
    got = remove_repeated_passages(table.repartition(5))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == direct(rows)


def test_repeated_passages_of_tables_without_words(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    nulls = spark.createDataFrame([(1, None), (None, None)], "doc_id long, text string")
    assert {tuple(r) for r in remove_repeated_passages(nulls).collect()} == {(1, 0, 0, ""), (None, 0, 0, "")}


def test_word_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    texts = [rng.integers(1, 4, n) for n in rng.integers(0, 40, 50)]
    symbols = np.concatenate([np.append(t, 0) for t in texts])
    index = WordIndex(symbols, 41)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, 3)
    starts = np.flatnonzero((windows > 0).all(axis=1))
    low, high = index.search(symbols, starts, 3)
    for start, a, b in zip(starts, low, high, strict=True):
        assert set(index.order[a:b]) == set(np.flatnonzero((windows == windows[start]).all(axis=1)))
