"""Text operators on small tables made up for the tests, against direct computations."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from netpulse.llm import byte_pairs, licenses, line_duplicates, mixing, near_duplicates, page_text, toxicity
from netpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def table(spark, texts):
    """Documents with a column whose name clashes with a result column."""
    rows = [(i, t, "en" if i and i % 2 else None, f"s{(i or 0) % 3}", None if t is None else len(t), "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=60):
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:5] for i in range(words))


def shingles(text, size):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(50, 50), (None, 3), (70, 60), (60, 65)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)} | {50: 50, 60: 60, 65: 60, 70: 60}
    assert got == want


@pytest.mark.parametrize("block_texts", [400, 5])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    base = prose("base").split()
    texts = [(i, " ".join(w if (j + 7 * i) % (15 + i % 40) else f"new{i}" for j, w in enumerate(base))) for i in range(40)]
    texts += [(100 + i, prose(i)) for i in range(20)] + [(200, prose(3).upper()), (201, prose(3) + "\n")]
    texts += [(300, None), (301, ""), (302, " \t\n"), (303, "One two"), (304, "one  TWO"), (305, "one"), (None, prose(3)), (5, texts[5][1])]
    sets = {i: shingles(t, 4) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = near_duplicates.near_duplicates(table(spark, texts), shingle_words=4).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_repeated_line_runs_go_and_the_first_stays(spark):
    shared = "\n".join(prose(f"line{i}", 8) for i in range(60))
    texts = [(1, "own one\n" + shared + "\nend one"), (2, shared), (3, "intro three\n\n" + shared + "\nend three"), (4, prose(4)), (5, None), (6, ""), (None, shared), (2, shared)]
    rows = line_duplicates.remove_repeated_lines(table(spark, texts))
    assert rows.columns == [*table(spark, []).columns, "removed_bytes"]
    got = {}
    for r in rows.collect():
        got.setdefault(r.doc_id, set()).add((r.text, r.n_chars))
    assert got[1] == {(texts[0][1], len(texts[0][1]))} and got[4] == {(prose(4), len(prose(4)))}
    assert got[5] == {(None, None)} and got[6] == {("", 0)} and got[None] == {(shared, len(shared))}
    (second,), (third,) = got[2], got[3]
    assert len(second[0]) < len(shared) / 4 and second[1] == len(second[0])
    assert third[0].startswith("intro three") and third[0].endswith("end three") and len(third[0]) < len(texts[2][1]) / 2
    assert line_duplicates.remove_repeated_lines(table(spark, [])).count() == 0


def test_short_repeated_runs_of_lines_go_as_a_whole(spark):
    runs = ["\n".join(prose(f"run{k}-{i}", 8) for i in range(2 + k % 3)) for k in range(30)]
    texts = [(k, f"first {k}\n{run}\nafter {k}") for k, run in enumerate(runs)] + [(100 + k, f"second {k}\n\n{run}\nend {k}") for k, run in enumerate(runs)]
    texts += [(200, "alone\n" + runs[0].split("\n")[0] + "\nalone too"), (201, "a\nb\nc\na\nb\nd")]
    got = {r.doc_id: r.text for r in line_duplicates.remove_repeated_lines(table(spark, texts)).collect()}
    assert all(got[k] == texts[k][1] and got[100 + k] == f"second {k}\n\nend {k}" for k in range(30))
    assert got[200] == texts[60][1] and got[201] == "a\nb\nc\nd"


def test_toxicity_finds_held_out_texts(spark):
    def text(i):
        words = prose(i, 30).split()
        return " ".join(words + (["Blarg!", "snorkface", words[0]] if i % 4 == 0 else []))

    docs = table(spark, [(i, text(i)) for i in range(400)] + [(900, None), (901, ""), (None, text(0))])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    rows = toxicity.with_toxicity(docs, toxicity.fit_examples(docs, labels)).collect()
    assert len(rows) == 403 and all(0 <= r.toxicity <= 1 for r in rows)
    assert all((r.toxicity >= 0.3) == (r.doc_id % 4 == 0) for r in rows if r.doc_id is not None and 300 <= r.doc_id < 400)
    assert all(r.toxicity < 0.3 for r in rows if r.doc_id in (900, 901))
    none = toxicity.with_toxicity(docs, toxicity.fit_examples(docs, labels.limit(0))).collect()
    assert {(r.toxicity, r.nearest_example) for r in none} == {(0.0, None)}


def test_nearest_examples_equal_a_full_scan():
    import numpy as np

    rng = np.random.default_rng(2)
    examples = []
    for i in range(900):
        terms = np.sort(rng.choice(40, rng.integers(0, 6), replace=False))
        examples.append((i, int(rng.random() < 0.3), terms, rng.integers(1, 4, len(terms))))
    index = toxicity.build_index(np.arange(40, dtype=np.uint64), rng.random(40) + 1, examples)
    dense = np.zeros((len(index.counts), 41))
    for e, t, w in zip(index.entry_terms, np.repeat(np.arange(41), np.diff(np.append(index.starts[:, 0], len(index.entry_terms)))), index.entry_weights, strict=True):
        dense[e, t] = w
    for _, _, terms, counts in examples[:100]:
        numbers, weights = index.vector(terms, counts)
        best, scores = index.nearest(numbers, weights)
        every = dense[:, numbers] @ weights
        assert np.allclose(scores, np.sort(every)[::-1][: len(scores)]) and np.allclose(every[best], scores)


def test_every_example_takes_part_in_calibration(monkeypatch):
    import numpy as np

    skipped = []
    nearest = toxicity.ExampleIndex.nearest
    monkeypatch.setattr(toxicity.ExampleIndex, "nearest", lambda self, *a, skip=-1, **k: skipped.append(skip) or nearest(self, *a, skip=skip, **k))
    examples = [(i, i % 2, np.array([i % 60]), np.array([1 + i // 60])) for i in range(3_600)]
    toxicity.build_index(np.arange(60, dtype=np.uint64), np.ones(60), examples)
    assert sorted(skipped) == list(range(3_600))


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    import random

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    ranks = byte_pairs.read_ranks(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(4)
    parts = ["'", " ", "\n", "s", "ll", "re", "é", "7", "!", " ", "\x1c", "😀", "漢", "word", "\t", "<|endoftext|>", "a" * 300]
    texts = [(i, "".join(pick.choice(parts) for _ in range(pick.randrange(25)))) for i in range(500)] + [(900, None), (901, "x " * 50_000)]
    docs = byte_pairs.with_token_ids(table(spark, texts), ranks).withColumn("back", byte_pairs.decoded("token_ids", ranks))
    for r in docs.collect():
        assert r.token_ids == library.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()


def test_licence_notices_and_clean_lines(spark):
    texts = [(1, "Hello\nLicensed under the apache license - version 2.0!\nbye"), (2, "the license of a license"), (3, None), (4, ""), (5, "RELEASED under the MIT License.")]
    found = table(spark, texts).select("doc_id", licenses.license_notices(F.col("text"), licenses.NOTICES).alias("found"))
    got = {r.doc_id: [(f.license, round(f.similarity, 6)) for f in r.found] for r in found.collect()}
    assert got == {1: [("Apache-2.0", 1.0)], 2: [], 3: [], 4: [], 5: [("MIT", 1.0)]}


def test_licence_texts_across_lines_and_inside_longer_lines(spark):
    import textwrap

    whole = {name: wording for name, wording in licenses.NOTICES if name in ("MIT", "GPL-3.0") and ("NONINFRINGEMENT" in wording or "any later" in wording)}
    inside = "Copyright (c) 2020 Jane Doe. Released under the MIT License."
    texts = [(1, prose(1) + "\n\n" + textwrap.fill(whole["MIT"], 78) + "\n" + prose(2)), (2, "# " + "\n# ".join(textwrap.wrap(whole["GPL-3.0"], 70))), (3, inside), (4, inside + "\n" + prose(4) + "\nLicensed under CC BY 4.0")]
    found = table(spark, texts).select("doc_id", licenses.license_notices(F.col("text"), licenses.NOTICES).alias("found"))
    got = {r.doc_id: [(f.license, f.notice) for f in r.found] for r in found.collect()}
    assert {i: [name for name, _ in f] for i, f in got.items()} == {1: ["MIT"], 2: ["GPL-3.0"], 3: ["MIT"], 4: ["MIT", "CC-BY-4.0"]}
    assert got[1][0][1].split() == whole["MIT"].split() and got[3][0][1] == "Released under the MIT License."


def test_article_text_without_what_stands_around_it(spark):
    def page(i, body):
        return (f"<html><head><title>t</title><script>var a='</p>'</script></head><body><div class='site-menu'>Home</div><aside>Side</aside>"
                f"<div id='story'><h1>Title {i}</h1>{body}<form>Mail <input></form></div><div class='comments'>Me too</div><footer>(c)</footer></body></html>")

    body = "<p>Caf&eacute; &amp;\n tea</p><p>{} <b>bold</b> end<!-- x --><ul><li>one<li>two</ul>"
    rows = [(i, "http://a.example/x", page(i, body.format(prose(i)))) for i in range(5)] + [(7, None, None), (8, "http://b.example/", "plain < text"), (9, "bad", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.with_main_text(pages).collect()}
    assert got[3] == f"Title 3\n\nCafé & tea\n\n{prose(3)} bold end\n\none\n\ntwo"
    assert got[7] == "" and got[8] == "plain < text" and got[9] == "" and len(got) == len(rows)


def test_article_inside_elements_named_like_asides(spark):
    def page(host, i):
        text = f"<h1>Title {i}</h1><p>{prose(i)}</p><p>{prose(-i - 1)}</p>"
        side = "<div class='sidebar'><p>About us</p></div><footer>Imprint</footer>"
        return {
            "form": f"<body><form id='aspnetForm'><div id='text'>{text}</div>{side}</form></body>",
            "class": f"<body><div class='content has-sidebar'><div>{text}</div>{side}</div></body>",
            "widget": f"<body><div class='elementor-element-{i}f elementor-widget-text-editor'>{text}</div>{side}</body>",
        }[host]

    rows = [(i, f"http://{host}.example/{i}", page(host, i)) for host in ("form", "class", "widget") for i in range(4)]
    got = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 12 and all(r.text == f"Title {r.page_id}\n\n{prose(r.page_id)}\n\n{prose(-r.page_id - 1)}" for r in got)


def test_each_template_of_a_host_has_its_own_article_element(spark):
    def page(i):
        if i % 10:
            return f"<body><div id='story'><p>{prose(i)}</p></div></body>"
        return f"<body><div id='story'><p>Teaser {i}</p></div><div id='long'><p>{prose(i)}</p></div></body>"

    rows = [(i, "http://a.example/", page(i)) for i in range(60)] + [(100 + i, "http://a.example/", "<body><div id='login'>Log in</div></body>") for i in range(40)]
    got = {r.page_id: r.text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 100 and all(prose(i) in got[i] for i in range(60))


def test_fixed_texts_far_down_a_long_page_count_as_fixed(spark):
    links = "".join(f"<p>Link number {i}</p>" for i in range(2_000))
    rows = [(i, "http://a.example/", f"<body><div id='story'><p>{prose(i)}</p></div><div id='links'>{links}</div></body>") for i in range(4)]
    got = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: prose(i) for i in range(4)}


def test_mixing_meets_margins(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20), ("c", None, 0)], "source string, lang string, tokens long")
    fitted = mixing.rake(cells, {"source": {"a": 0.5, "b": 0.5}, "lang": 0.0}).collect()
    for column, value in (("source", "a"), ("source", "b"), ("lang", "x"), ("lang", "y")):
        assert sum(r.weight for r in fitted if r[column] == value) == pytest.approx(0.5, abs=0.01)
    docs = table(spark, [(i, prose(i, 20 + i % 9)) for i in range(600)] + [(900, None), (901, "")])
    kept = mixing.mix_documents(docs, share=0.5)
    words = sum(r.tokens for r in kept.collect())
    assert words == pytest.approx(0.5 * sum(20 + i % 9 for i in range(600)), rel=0.15)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_margins_fit_alike_on_the_driver_and_in_spark(spark):
    # Made-up token counts, with null values and a cell without tokens.
    rows = [(s, lang, t, (7 * i * i) % 900) for i, (s, lang, t) in enumerate((s, lang, t) for s in ("a", "b", None) for lang in ("id", None) for t in range(4))]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    margins = {"source": {"a": 0.3, "b": 0.7}, "lang": 0.5, "topic": 0.0}
    here, by_spark = ({(r.source, r.lang, r.topic): r.weight for r in mixing.rake(cells, margins, small=n).collect()} for n in (100, 0))
    assert here.keys() == by_spark.keys() and len(here) == len(rows) - 1
    assert all(abs(here[k] - by_spark[k]) < 1e-12 for k in here)
    assert abs(sum(w for k, w in here.items() if k[0] == "b") - 0.7) < 0.01
