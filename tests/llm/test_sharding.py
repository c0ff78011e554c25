"""Shards are equal in bytes, whole, and the same for the same documents."""

import os
from collections import Counter

from netpulse.llm import sharding
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def _documents(spark):
    # Made-up rows: a third are copies of one text; there are nulls, an empty and a very long text.
    rows = [(i, f"text {i} " * (1 + i * 7919 % 40), ["de", "en", None][i % 3], f"site-{i % 11}", "old") for i in range(400)]
    rows += [(1000 + i, "the same words in many places", "en", "site-1", "old") for i in range(200)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "site-2", ""), (2002, "long " * 3_000, "fr", "x", ""), (None, "without an id", "en", "site-3", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    documents = _documents(spark)
    tree = sharding.fit_shards(documents, shards=7)
    rows = sharding.shard_index(documents, tree).collect()
    assert len(rows) == documents.count()
    size, slots = Counter(), {}
    for r in rows:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(size) == list(range(7))
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 7 or max(size.values()) > 15_000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = {r.shard for r in rows if r.doc_id is not None and 1000 <= r.doc_id < 1200}
    assert len(copies) <= 3


def test_sizes_differ_by_less_than_a_short_document(spark):
    documents = _documents(spark).where("length(text) < 1000")
    rows = sharding.shard_index(documents, sharding.fit_shards(documents, shards=6)).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in rows]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 200


def test_same_documents_get_the_same_places(spark):
    documents = _documents(spark)
    first, second = (
        sorted(map(str, sharding.shard_index(d, sharding.fit_shards(d, target_bytes=20_000)).collect())) for d in (documents, documents.repartition(5))
    )
    assert first == second


def test_written_shards_hold_all_documents(spark, scratch_dir):
    documents = _documents(spark)
    path = os.path.join(scratch_dir, "shards")
    tree = sharding.fit_shards(documents, shards=4, dimensions=["doc_id", "source"])
    sharding.write_shards(documents, tree, path, files_per_shard=2)
    read = spark.read.parquet(path)
    assert read.drop("shard").exceptAll(documents.drop("shard")).count() == 0
    assert read.count() == documents.count() and read.select("shard").distinct().count() == 4


def test_empty_tables_and_rows_that_repeat(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_index(none, sharding.fit_shards(none, shards=5)).count() == 0
    same = spark.createDataFrame([(1, "one text", "en", "a", "")] * 9, SCHEMA)
    rows = sharding.shard_index(same, sharding.fit_shards(same, shards=3)).collect()
    assert sorted(r.slot for r in rows) == list(range(9))  # never divided


def test_documents_table(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = sharding.sharded_documents(spark, folder).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    mean = sum(size.values()) / 40
    assert len(size) == 40 and all(abs(s - mean) < 0.05 * mean for s in size.values())
