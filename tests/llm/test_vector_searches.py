"""Vector searches against a full scan, with ties, repeated vectors and unusable rows."""

import numpy as np
import pytest

from netpulse.llm import nearest_vectors, top_scores, vectors


@pytest.fixture()
def rows():
    rng = np.random.default_rng(5)
    values = rng.integers(-9, 10, (700, 12)).astype(float)
    values[100:200] = values[100]  # many equal vectors
    return list(enumerate(values.tolist()))


def frame(spark, rows):
    odd = [(9000, None), (9010, [1.0, None] + [0.0] * 10), (9020, [float("nan")] * 12), (9030, [float("inf")] * 12), (None, [1.0] * 12), (9040, [1.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)


def full_scan(rows, k, score, sign):
    out = {}
    for i, x in rows:
        if i % 10 == 0:
            others = sorted((sign * score(np.array(x), np.array(y)), j) for j, y in rows if j != i)[:k]
            out[i] = [(rank + 1, j, sign * s) for rank, (s, j) in enumerate(others)]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


@pytest.mark.parametrize("block", [4096, 30])
def test_top_inner_products(spark, rows, monkeypatch, block):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", block)
    got = found(top_scores.top_inner_products(frame(spark, rows), "id % 10 = 0", 5))
    assert got == full_scan(rows, 5, lambda a, b: a @ b, -1)


def test_nearest_vectors(spark, rows):
    rows = [r for r in rows if any(r[1])]
    got = found(nearest_vectors.nearest_vectors(frame(spark, rows + [(9050, [0.0] * 12)]), "id % 10 = 0", 10))
    want = full_scan(rows, 10, lambda a, b: np.sqrt(((a - b) ** 2).sum()), 1)
    assert set(got) == set(want)
    same = sum(len({v for _, v, _ in got[q]} & {v for _, v, _ in want[q]}) for q in want)
    assert same >= 0.98 * 10 * len(want)
    for q in got:
        assert all(s == pytest.approx(np.sqrt(((np.array(rows_of(rows)[q]) - np.array(rows_of(rows)[v])) ** 2).sum())) for _, v, s in got[q][:2])


def rows_of(rows):
    return dict(rows)


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert found(top_scores.top_inner_products(few, "id = 0", 5)) == {0: [(1, 1, 11)]}
    assert [v for _, v, _ in found(nearest_vectors.nearest_vectors(few, "id = 0", 5))[0]] == [1]
    for search in (top_scores.top_inner_products, nearest_vectors.nearest_vectors):
        assert search(few.limit(0), "id = 0", 5).count() == 0
