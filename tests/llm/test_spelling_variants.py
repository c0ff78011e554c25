"""Spelling variants equal a direct comparison of all pairs of words."""

import random
import re
import zlib

import pytest

from netpulse.llm import spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _direct(counts, times=5):
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= times * counts[w] else None for w, b in best.items()}
    rows = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows)


def _found(spark, counts, **options):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(tuple(r) for r in spelling_variants.spelling_forms(words, **options).collect())


def test_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(700):
        word = "".join(rng.choices("abeé×", k=rng.randint(1, 6)))
        counts[word] = rng.choice([1, 1, 2, 7, 40, 300, 5_000])
    counts |= {"x" * 3_000: 1, "x" * 3_001: 9, "\U0001f600a": 3, "\U0001f600b": 30}
    assert _found(spark, counts) == _direct(counts)


def test_large_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", 10)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", 7)
    rng = random.Random(6)
    counts = {"".join(rng.choices("erbz", k=5)): rng.randint(1, 99) for _ in range(300)}
    assert _found(spark, counts, times=2) == _direct(counts, times=2)


def test_long_chains_ties_and_no_words(spark):
    chain = {"a" * i + "b" * (12 - i): 6**i for i in range(12)}
    assert _found(spark, chain) == _direct(chain)
    assert {r[2] for r in _found(spark, chain)} == {"a" * 11 + "b"}
    assert _found(spark, {"cat": 50, "cut": 50, "cot": 10}) == _direct({"cat": 50, "cut": 50, "cot": 10})
    assert _found(spark, {}) == []
    with pytest.raises(ValueError):
        _found(spark, {"cat": 1}, times=1)


def test_runs_of_letters_and_their_misspellings(spark):
    texts = [(i, f"Überraschung straße{i} ÉCOLE naïveté Abcdefgh abcDEFGH_word") for i in range(300)] + [(None, "Nothing here"), (7, None), (8, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    want = []
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if check % 9 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            want += [run] * (len(run) >= 6)
    found = spelling_variants.altered_runs(documents, one_in=9, min_letters=6)
    assert sorted(r.word for r in found.collect()) == sorted(want)
