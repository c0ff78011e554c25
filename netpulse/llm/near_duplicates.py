"""Near-duplicate documents: MinHash banding, checks on full shingle sets, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.components import connected_components
from netpulse.llm.storage import Store, bound_text_batches, marked_rows, stored, working_tables
from netpulse.llm.words import mix, shingle_sets
from netpulse.sources.tables import read_table

BANDS, ROWS_PER_BAND = 32, 5

# Texts compared with each other in one task: at most about this many, or this many shingles.
BLOCK_TEXTS, BLOCK_SHINGLES = 400, 2_000_000

_RNG = np.random.default_rng(7)
_SCALE = _RNG.integers(0, 2**31, BANDS * ROWS_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, BANDS * ROWS_PER_BAND, dtype=np.uint32)

# Five standard errors of the share of equal minima at a similarity of 0.8.
SIGNATURE_SLACK = 5 * (0.8 * 0.2 / (BANDS * ROWS_PER_BAND)) ** 0.5


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash ``scale * x + shift`` (mod 2^32) over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SCALE), 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(x), 256):
        values = x[i : i + 256, None] * _SCALE
        values += _SHIFT
        np.minimum(least, values.min(axis=0), out=least)
    return least


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; equal keys mean equal minima in that band."""
    rows = minima.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        key = mix(key ^ rows[:, k]) + np.uint64(k)
    return key.view(np.int64)


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, a 128-bit digest of the shingle set and the band keys of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(shingles))
                digests.append((mix(shingles).sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()))
                keys.append(band_keys(signature(shingles)) if len(shingles) else None)
            low, high = np.array(digests, dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(low), pa.array(high), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "low", "high", "keys"],
            )

    return documents.mapInArrow(sketch, "id long, n_shingles long, low long, high long, keys array<long>")


def _hub_groups(sketches: DataFrame, store: Store) -> DataFrame:
    """Group the texts that share a band bucket around the text that shares most: ``hub``, ``id``.

    Two texts with an equal band key always meet in a group, that of their bucket's hub.
    """
    keys = sketches.select("id", "n_shingles", F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = store(keys.join(sizes, "key"))
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    hubs = members.join(reach, "id").groupBy("key").agg(F.max(F.struct("reach", (-F.col("id")).alias("id"))).alias("top"))
    return members.join(hubs.select("key", (-F.col("top.id")).alias("hub")), "key").select("hub", "id", "n_shingles").distinct()


def _shingles_of(documents: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Full shingle sets of the documents with the ``ids``, and of a few others, as packed 64-bit values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed], names=["id", "shingles"])

    wanted = marked_rows(documents, F.col("id"), ids, "wanted").where("wanted").select("id", "text")
    return wanted.mapInArrow(pack, "id long, shingles binary")


def _link_rows(ids: np.ndarray, labels: np.ndarray, asks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of equal ``labels`` where a text that asks is similar to another.

    Pairs that already are in one group are skipped, so the links are as few as the joins.
    Signatures rule out most other pairs; the rest are decided on the full sets.
    """
    labels = np.unique(labels, return_inverse=True)[1]
    if labels.max(initial=0) == 0:
        return []
    sizes = np.array([len(s) for s in sets])
    minima = np.stack([signature(s) for s in sets])
    spaces = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    own = np.zeros(int(spaces.max()) + 1, dtype=bool)
    links = []
    for i in np.flatnonzero(asks):
        rest = labels != labels[i]
        rest[: i + 1] &= ~asks[: i + 1]
        rest &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        others = np.flatnonzero(rest)
        if len(others) == 0:
            continue
        agree = (minima[others] == minima[i]).mean(axis=1)
        order = np.argsort(-agree, kind="stable")
        others = others[order][agree[order] >= percent / 100 - SIGNATURE_SLACK]
        mine = spaces[bounds[i] : bounds[i + 1]]
        own[mine] = True
        for j in others:
            if labels[j] == labels[i]:
                continue
            common = int(np.count_nonzero(own[spaces[bounds[j] : bounds[j + 1]]]))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((int(ids[i]), int(ids[j])))
                labels[labels == labels[j]] = labels[i]
        own[mine] = False
    return links


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Compare the texts of each (``hub``, ``block``): columns id, label, asks, shingles.

    Small groups share a task; a large one comes in blocks of bounded size.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hub", "ascending"), ("block", "ascending"), ("asks", "descending"), ("lead", "descending"), ("id", "ascending")])
        hub, block, ids, labels = (table.column(c).to_numpy() for c in ("hub", "block", "id", "label"))
        asks = table.column("asks").to_numpy().astype(bool)
        shingles = table.column("shingles").combine_chunks()
        cuts = np.flatnonzero((np.diff(hub) != 0) | (np.diff(block) != 0)) + 1
        links = []
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in shingles[a:b]]
            links += _link_rows(ids[a:b], labels[a:b], asks[a:b], sets, percent)
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return rows.groupBy("task").applyInArrow(compare, "a long, b long")


def _similar(documents: DataFrame, sketches: DataFrame, shingle_words: int, percent: int, store: Store) -> DataFrame:
    """Links (``a``, ``b``) that connect every text with all texts similar to it, over others or not."""
    groups = store(_hub_groups(sketches, store))
    sizes = groups.groupBy("hub").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = store(sizes.select("hub", blocks.alias("blocks"), "shingles"))
    shingles = store(_shingles_of(documents, groups.select("id").distinct(), shingle_words))
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    tasks = F.lit(max(1, total // BLOCK_SHINGLES * 4))
    small = F.pmod(F.xxhash64("hub"), tasks)

    # Every text with its hub and with the others of its block.
    near = groups.join(sizes, "hub").withColumn("lead", F.expr("id = hub"))
    block = F.when(F.col("lead"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    )
    rows = near.select("hub", "id", "lead", "blocks", F.explode(block).alias("block")).join(shingles, "id")
    rows = rows.select(
        F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("hub", "block")).alias("task"),
        "hub", "block", "id", F.col("id").alias("label"), F.lit(True).alias("asks"), "lead", "shingles",
    )
    links = store(_links(rows, percent))

    # In groups of several blocks, texts apart from their hub may be similar to one of another block.
    large = sizes.where("blocks > 1").select("hub")
    if large.isEmpty():
        return links
    labels = connected_components(links)
    members = groups.join(large, "hub").join(labels, F.col("id") == F.col("node"), "left")
    members = members.select("hub", "id", "n_shingles", F.coalesce("component", "id").alias("label"))
    leads = members.where("id = hub").select("hub", F.col("label").alias("lead_label"))
    members = store(members.join(leads, "hub").withColumn("apart", F.expr("label <> lead_label")))
    parts = members.groupBy("hub").agg(
        *(
            F.ceil(F.greatest(F.count_if(c) / BLOCK_TEXTS, F.sum(F.when(c, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int").alias(name)
            for c, name in ((F.col("apart"), "askers"), (F.lit(True), "others"))
        )
    ).where("askers > 0")
    members = members.join(parts, "hub")
    asker, other = F.pmod(F.xxhash64("id"), "askers").cast("int"), F.pmod(F.xxhash64("id"), "others").cast("int")
    asking = members.where("apart").select("*", F.lit(True).alias("asks"), asker.alias("row"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("column"))
    asked = members.select("*", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("askers") - 1)).alias("row"), other.alias("column"))
    rows = asking.unionByName(asked).join(shingles, "id").select(
        F.xxhash64("hub", "row", "column").alias("task"),
        "hub", (F.col("row") * F.col("others") + F.col("column")).alias("block"), "id", "label", "asks", F.lit(False).alias("lead"), "shingles",
    )
    return links.union(_links(rows, percent))


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-shingle sets are similar, directly or over others.

    A document's set holds its distinct runs of ``shingle_words`` words, A-Z in lower case; a
    shorter text is one shingle, and a null text or one without words has none and links with
    nothing. Two documents link if their intersection has at least ``percent`` hundredths of
    their union.

    Returns one row for each input row: the id, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether the document is that one). Rows that repeat
    an id count as one document. A row with a null id links with nothing: its ``component_id``
    is null and it is kept.

    Texts with equal sets are represented by one of them. Banded MinHash signatures propose
    groups of the others; those are compared in blocks of bounded size, so a group may hold any
    share of the corpus. At 80 % similarity a pair shares no band with a chance of 3 in a million.
    """
    bound_text_batches(documents)
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    digest = ["n_shingles", "low", "high"]
    with working_tables(documents.sparkSession, "near_duplicates") as store:
        sketches = store(_sketches(documents, shingle_words))
        with_words = sketches.where("id IS NOT NULL AND n_shingles > 0")
        classes = store(with_words.groupBy(*digest).agg(F.min("id").alias("first")))
        firsts = with_words.join(classes.select(F.col("first").alias("id"), *digest), ["id", *digest], "left_semi").dropDuplicates(["id", *digest])
        links = store(_similar(documents.where("id IS NOT NULL"), firsts, shingle_words, percent, store))
        labels = connected_components(links.union(_repeated_ids(with_words, classes)))
        classes = classes.join(labels, F.col("first") == F.col("node"), "left").select(*digest, F.coalesce("component", "first").alias("component_id"))
        found = sketches.join(classes, digest, "left").withColumn("component_id", F.expr("if(id IS NULL, NULL, coalesce(component_id, id))"))
        return stored(
            found.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.expr("id = component_id"), F.lit(True)).alias("kept")),
            "near_duplicates",
        )


def _repeated_ids(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of different texts under one id."""
    several = sketches.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    rows = sketches.join(several, "id").join(classes, ["n_shingles", "low", "high"])
    return rows.select(F.col("id").alias("a"), F.col("first").alias("b"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
