"""The audit of text filters equals its test SQL, and a count by hand on odd rows."""

import os
from itertools import permutations

import duckdb

from netpulse.llm import filter_audit, word_matrix
from tests.conftest import data_dir


def test_documents_table_matches_test_sql(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    want = sorted(tuple(int(v) if i > 1 else v for i, v in enumerate(r)) for r in con.execute(filter_audit.AUDIT_FILTERS_SQL).fetchall())
    assert sorted(tuple(r) for r in filter_audit.audit_filters(spark, folder).collect()) == want


def _by_hand(rows, labels):
    fails = {}
    for n, (i, text, _) in enumerate(rows):
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        earlier = any((t or "") == text and j is not None and i is not None and j < i for j, t, _ in rows)
        tests = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), any(c in "#$%&*|" for c in text), earlier
        fails[n] = {f for f, failed in zip("ABCDE", tests, strict=True) if failed}
    out = {}
    for order in map("".join, permutations("ABCDE")):
        for part in {r[2] or "" for r in rows}:
            left = [n for n, r in enumerate(rows) if (r[2] or "") == part]
            every = left
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                marks = [labels.get(rows[n][0], (0, 0)) for n in gone]
                failing = [n for n in every if f in fails[n]]
                out[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(fails[n] == {f} for n in every), sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)
                )
    return out


def test_odd_rows_match_a_count_by_hand(spark):
    # Made-up texts: copies, a repeated row, nulls, signs, capitals and other white space.
    words = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, words, "a"), (2, words, "a"), (3, words, "b"), (3, words, "b"), (4, None, "a"), (5, "", None), (6, "  　", "a"), (7, words + " 5 % OFF", "b"),
        (8, "NO " * 70, "a"), (9, words + "\v\x1c" + words, "a"), (None, words, "a"), (10, "x" * 300_000 + " y", "b"),
    ]
    labels = {1: (1, 0), 2: (1, 1), 4: (None, 1), 8: (0, 1)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS words", "2 AS failed", "3 AS part")
    table = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.compare_orders(filter_audit.count_failures(filter_audit.failed_filters(documents), table)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == _by_hand(rows, labels)
    removed = {}
    for r in found:
        removed[r.part, r.filter_order[r.step - 1]] = removed.get((r.part, r.filter_order[r.step - 1]), 0) + r.removed
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in found)


def test_no_documents_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.compare_orders(filter_audit.count_failures(filter_audit.failed_filters(none), labels)).count() == 0


def test_words_that_share_a_code_get_codes_of_their_own(spark):
    dictionary = spark.createDataFrame([("left", 5), ("right", 5), ("up", 6)], "word string, code long")
    clashes = word_matrix.clashing_words(dictionary)
    assert set(clashes) == {5} and sorted(clashes[5]) == [b"left", b"right"] and len({*clashes[5].values(), 6}) == 3


def test_matrix_holds_every_word_of_every_text(spark):
    texts = {1: "a b a", 2: None, 3: "b", 4: "c\tc c"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    codes = {r.code: r.word for r in word_matrix.word_dictionary(documents).collect()}
    found = {}
    for shard in word_matrix.term_matrix(documents, {}).collect():
        for i, row in enumerate(shard.rows):
            cells = slice(shard.offsets[i], shard.offsets[i + 1])
            found[row.doc_id] = {codes[c]: n for c, n in zip(shard.codes[cells], shard.counts[cells], strict=True)}
    assert found == {1: {"a": 2, "b": 1}, 2: {}, 3: {"b": 1}, 4: {"c": 3}}
