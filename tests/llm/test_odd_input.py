"""Rows that real corpora hold: colliding words, comment-heavy pages, broken vectors, clashing columns."""

import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from netpulse.llm import byte_pairs, line_duplicates, mixing, page_text, top_scores
from netpulse.llm.words import first_spans, hash_spans
from tests.llm.test_text_operators import prose


def _mirrored_words():
    """Two words that collide under any hash made of powers of one number modulo 2^64."""
    ones = np.array([bin(i).count("1") % 2 for i in range(1_024)], dtype=np.uint8)
    return bytes(ones + ord("a")), bytes(1 - ones + ord("a"))


def test_mirrored_words_have_hashes_and_tokens_of_their_own():
    a, b = _mirrored_words()
    data = np.frombuffer(a + b" " + b + b" " + a, np.uint8)
    starts = np.array([0, 1_025, 2_050])
    hashes = hash_spans(data, starts, starts + 1_024)
    assert hashes[0] == hashes[2] != hashes[1]
    ranks = {bytes([c]): c for c in range(256)} | {b"ab": 256, b"ba": 257, b"abb": 258}
    ids, bounds = byte_pairs._encode_run(data, np.array([0, len(data)]), ranks, {})
    pieces = {rank: token for token, rank in ranks.items()}
    assert b"".join(pieces[i] for i in ids.tolist()) == data.tobytes() and bounds.tolist() == [0, len(ids)]


def test_bytes_decide_where_hashes_are_equal(monkeypatch):
    monkeypatch.setattr("netpulse.llm.words.hash_spans", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"one two one six two", np.uint8)
    at, number = first_spans(data, np.arange(0, 20, 4), np.arange(3, 20, 4))
    assert at.tolist() == [0, 1, 3] and number.tolist() == [0, 1, 0, 2, 1]


COMMENTS = "".join(f"<div class='comment'><b>reader {i}</b><p>{prose(('reply', i))}</p></div>" for i in range(9))


@pytest.mark.parametrize("page", [
    "<body><article>{}</article><section id='comments'>{}</section></body>",
    "<body><article>{}<section id='comments'>{}</section></article></body>",
    "<body><main><div class='post has-comments'>{}</div><div class='comment-list'>{}</div></main></body>",
    "<body><div id='story'>{}</div><div id='disqus_thread'>{}</div><footer>Imprint</footer></body>",
])
@pytest.mark.parametrize("pages", [1, 6])
def test_an_article_is_never_lost_to_its_comments(spark, page, pages):
    rows = [(i, "http://a.example/", page.format(f"<h1>Title {i}</h1><p>{prose(i)}</p>", COMMENTS.replace("reader", f"reader {i}"))) for i in range(pages)]
    got = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i}\n\n{prose(i)}" for i in range(pages)}


def test_pages_of_comments_have_no_article(spark):
    rows = [(i, "http://a.example/", f"<body><section id='comments'>{COMMENTS}{i}</section></body>", "old") for i in (1, 2, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [r.text for r in page_text.with_main_text(pages).collect()] == ["", "", ""]
    assert page_text.with_main_text(pages.limit(0)).count() == 0


def test_broken_vectors_take_no_part_in_a_search(spark, scratch_dir):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [i / 100, 1.0 - i / 100]) for i in range(1, 60)] + [(0, [nan, 1.0]), (50, [0.5, 0.5]), (100, [inf, 1.0]), (150, [0.5, 0.1]), (7000, [None, 1.0]), (7001, None), (7002, [-inf, 2.0])]
    rows = [r for i, r in enumerate(rows) if r[0] != 50 or i > 58]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(os.path.join(scratch_dir, "embeddings.parquet"))
    got = top_scores.top_embedding_scores(spark, scratch_dir).collect()
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = {(q, rank, v, s) for q in (50, 150) for rank, (s, v) in enumerate(sorted(((-int(whole[q] @ w), v) for v, w in whole.items() if v != q))[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, -r.score) for r in got} == want


def _lines_left(texts):
    """Lines of each text without the neighbouring pairs that stand in an earlier text, or before in the same one."""
    first = {}
    for i in sorted(texts):
        lines = [x for x in texts[i].split("\n") if x]
        for pair in zip(lines, lines[1:], strict=False):
            first.setdefault(pair, i)
    left = {}
    for i, text in texts.items():
        lines, seen, gone = [x for x in text.split("\n") if x], set(), set()
        for k, pair in enumerate(zip(lines, lines[1:], strict=False)):
            if first[pair] < i or pair in seen:
                gone |= {k, k + 1}
            seen.add(pair)
        left[i] = [x for k, x in enumerate(lines) if k not in gone]
    return left


def test_repeated_lines_equal_a_direct_comparison(spark):
    rng = np.random.default_rng(3)
    texts = {i: "\n".join(f"line {x} é" for x in rng.integers(0, 25, rng.integers(0, 30))) for i in range(150)}
    texts |= {900: "\n".join(f"own line {i}" for i in range(30_000)), 901: "\n\n" + texts[3] + "\n\n"}
    rows = [(i, t, 5, "kept") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, removed_bytes int, other string")
    got = {r.doc_id: r for r in line_duplicates.remove_repeated_lines(documents).collect()}
    assert {i: [x for x in r.text.split("\n") if x] for i, r in got.items()} == _lines_left(texts)
    assert all(r.removed_bytes == len(texts[i].encode()) - len(r.text.encode()) and r.other == "kept" for i, r in got.items())


def test_pipeline_stages_keep_columns_with_clashing_names(spark, scratch_dir):
    names = ("topic", "tokens", "toxicity", "removed_bytes", "keep_rate", "Kept", "token_ids", "component_id")
    rows = [(i, f"{prose(i)}\n{prose(-i)}", "en", f"s{i % 3}", *[f"{n}{i}" for n in names]) for i in range(60)]
    rows += [(900, None, None, None, *names), (901, "", "en", "s1", *names), (902, "word " * 100_000, "de", "s2", *names)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(40)], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    for documents in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, documents, scratch_dir)
            assert found.columns == documents.columns
            before = {r.doc_id: r[4:] for r in documents.collect()}
            assert all(r[4:] == before[r.doc_id] for r in found.collect())
        assert Counter(corpus_pipeline.tokenize(spark, documents, scratch_dir).columns) == Counter(["doc_id", "lang", "source", "token_ids", "n_tokens", "exact"])


def test_names_about_comments_are_not_comments():
    assert "*" in page_text.names_of(' class="reader-comments wide"')[1] and "*" in page_text.names_of(" id=commentList")[1]
    assert not any("*" in page_text.names_of(f' class="{name}"')[1] for name in ("has-comments", "comments-open", "recommended", "story"))
    assert re.match("article", next(iter(page_text.blocks("<article class='post'>x</article>")))[0])


def test_topics_come_from_all_texts(spark):
    # Made-up texts in three vocabularies, one of them rare; nulls and repeated rows.
    words = {k: [f"{k}{i}" for i in range(6)] for k in "abc"}
    rng = np.random.default_rng(1)
    rows = [(i, k, " ".join(rng.choice(words[k], 40))) for i, k in enumerate("a" * 1_500 + "b" * 1_500 + "c" * 12)] + [(9_000, "", None), (9_001, "a", "a1 " * 100_000)]
    documents = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    centres = mixing.fit_topics(documents, topics=3)
    found = {(r.kind, r.topic) for r in mixing.with_topics(documents.where("text IS NOT NULL"), centres).select("kind", "topic").distinct().collect()}
    assert len(found) == 3 == len({t for _, t in found})
    again = mixing.fit_topics(documents.repartition(7), topics=3)
    assert np.allclose(np.sort(centres, axis=0), np.sort(again, axis=0), atol=1e-6)
