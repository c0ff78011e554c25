"""Sampling a corpus so that its tokens meet target shares of source, language and topic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.storage import bound_text_batches, stored, working_tables
from netpulse.llm.words import NOT_ALPHANUMERIC, hash_spans, text_runs, word_spans
from netpulse.sources.tables import read_table

TOPICS = 8
DIMENSIONS = 64

# Texts that k-means picks its first centres from, and its rounds over all texts.
START_TEXTS, TOPIC_ROUNDS = 1_000, 12

# Margins are met when no source, language or topic is off by more than this share of its target.
TOLERANCE = 0.01
ROUNDS_PER_PASS, MAX_PASSES = 4, 10

# Up to this many combinations of source, language and topic are fitted on the driver, in a few MB.
SMALL_TABLE = 100_000


def word_profiles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of a run of texts, and unit vectors of how often hashed words occur."""
    starts, ends, bounds = word_spans(data, offsets, NOT_ALPHANUMERIC)
    texts = len(offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(bounds))
    cells = text * DIMENSIONS + (hash_spans(data, starts, ends, lower=True) % np.uint64(DIMENSIONS)).astype(np.int64)
    profile = np.sqrt(np.bincount(cells, minlength=texts * DIMENSIONS)).reshape(texts, DIMENSIONS)
    return np.diff(bounds), profile / np.maximum(1e-9, np.linalg.norm(profile, axis=1, keepdims=True))


def fit_topics(documents: DataFrame, *, text_column: str = "text", topics: int = TOPICS, rounds: int = TOPIC_ROUNDS) -> np.ndarray:
    """Centres of the word profiles of all texts, by k-means.

    A few texts, picked by hash, only give the centres to start from. Each round then assigns every text in
    its task and sums the profiles by centre, so only the sums reach the driver.
    """
    bound_text_batches(documents)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column("text")):
                found = word_profiles(data, offsets)[1].astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in found], pa.binary())], names=["profile"])

    with working_tables(documents.sparkSession, "topics") as store:
        points = store(documents.select(F.col(text_column).alias("text")).where("text IS NOT NULL").mapInArrow(profiles, "profile binary"))
        key = F.xxhash64("profile")
        last = points.select(key.alias("key")).distinct().orderBy("key").limit(START_TEXTS).agg(F.max("key")).first()[0]
        if last is None:
            return np.zeros((1, DIMENSIONS))
        starts = points.where(key <= last).distinct().orderBy(key, "profile").collect()
        centres = _spread_out(np.array([np.frombuffer(r[0], np.float32) for r in starts], dtype=np.float64), topics)
        for _ in range(rounds):
            moved = _mean_profiles(points, centres)
            still = np.allclose(moved, centres, atol=1e-3)
            centres = moved
            if still:
                break
        return centres


def _spread_out(profiles: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the profiles, each as far as possible from those before."""
    picked = [0]
    near = profiles @ profiles[0]
    while len(picked) < min(n, len(profiles)):
        picked.append(int(near.argmin()))
        near = np.maximum(near, profiles @ profiles[picked[-1]])
    return profiles[picked]


def _mean_profiles(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The unit vector of the sum of all profiles nearest to each centre."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape)
        for batch in batches:
            profiles = np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.float32).reshape(-1, DIMENSIONS).astype(np.float64)
            nearest = np.argmax(profiles @ centres.T, axis=1)
            sums += np.stack([profiles[nearest == c].sum(axis=0) for c in range(len(centres))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "part"])

    sums = np.zeros(centres.size)
    for cell, total in points.mapInArrow(add, "cell long, part double").groupBy("cell").agg(F.sum("part")).collect():
        sums[cell] = total
    sums = sums.reshape(centres.shape)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    # Sums differ in their last digits with the order of tasks.
    return np.where(length > 0, np.round(sums / np.maximum(length, 1e-300), 9), centres)


def with_topics(documents: DataFrame, centres: np.ndarray, *, text_column: str = "text") -> DataFrame:
    """Add ``topic`` (the nearest centre) and ``tokens`` (words); null texts have topic 0 and none."""
    bound_text_batches(documents)
    documents = documents.drop("topic", "tokens")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, topics = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, _, data, offsets in text_runs(batch.column(text_column)):
                words, profile = word_profiles(data, offsets)
                counts.append(words)
                topics.append(np.argmax(profile @ centres.T, axis=1))
            added = [pa.array(np.concatenate(topics), pa.int32()), pa.array(np.concatenate(counts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "topic", "tokens"])

    schema = T.StructType([*documents.schema.fields, T.StructField("topic", T.IntegerType()), T.StructField("tokens", T.LongType())])
    return documents.mapInArrow(assign, schema)


def rake(cells: DataFrame, margins: dict[str, dict | float], small: int = SMALL_TABLE) -> DataFrame:
    """Iterative proportional fitting of ``weight`` to the margins of every column named.

    ``cells`` has one row for each combination and a ``tokens`` column. A margin is either
    target shares by value (values without one get none), or a power: the shares then follow the
    tokens of each value raised to it, so that 1 keeps the corpus as it is and 0 evens it out.
    Where margins contradict each other, fitting ends when it gets no nearer; the last one is met.
    A table of up to ``small`` rows is fitted on the driver, a larger one by Spark, with equal weights.
    """
    cells = stored(cells.where("tokens > 0"), "mixing")
    everything = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.col("tokens") / F.lit(everything))
    targets = {}
    for name, margin in margins.items():
        if isinstance(margin, dict):
            known = [x for value, share in margin.items() for x in (F.lit(value), F.lit(float(share)))]
            target = cells.select(name).distinct().withColumn("target", F.coalesce(F.element_at(F.create_map(*known), F.col(name)), F.lit(0.0)))
        else:
            target = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(float(margin))).alias("target"))
        total = target.agg(F.sum("target")).first()[0] or 1.0
        targets[name] = target.select(F.col(name).alias("value"), (F.col("target") / total).alias(f"target_{name}"))
    for name, target in targets.items():
        cells = cells.join(target, F.col(name).eqNullSafe(F.col("value"))).drop("value")
    cells = stored(cells, "mixing")
    fit = _fit_here if cells.count() <= small else _fit_by_spark
    before = None
    for _ in range(MAX_PASSES):
        cells, worst = fit(cells, list(margins))
        if worst < TOLERANCE or before is not None and worst > 0.8 * before:
            break
        before = worst
    return cells


def _fit_here(cells: DataFrame, names: list[str]) -> tuple[DataFrame, float]:
    """Some rounds of fitting on the driver, and how far the last one still moved a margin."""
    table = cells.orderBy(*names).toArrow()
    weight, off = table["weight"].to_numpy(), np.zeros(len(table))
    margins = [(table[n].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(), table[f"target_{n}"].to_numpy()) for n in names]
    for _ in range(ROUNDS_PER_PASS):
        off = np.zeros(len(table))
        for value, target in margins:
            share = np.bincount(value, weight)[value]
            ratio = np.divide(target, share, out=np.zeros(len(table)), where=share > 0)
            weight, off = weight * ratio, np.maximum(off, np.abs(ratio - 1))
    table = table.set_column(table.schema.get_field_index("weight"), "weight", pa.array(weight))
    return cells.sparkSession.createDataFrame(table, cells.schema), float(off[weight > 0].max(initial=0.0))


def _fit_by_spark(cells: DataFrame, names: list[str]) -> tuple[DataFrame, float]:
    """The same rounds over a table of any size; each margin is a grouped sum."""
    for _ in range(ROUNDS_PER_PASS):
        off = F.lit(0.0)
        for name in names:
            cells = cells.withColumn("share", F.sum("weight").over(Window.partitionBy(name)))
            ratio = F.when(F.col("share") > 0, F.col(f"target_{name}") / F.col("share")).otherwise(0.0)
            cells = cells.withColumn("ratio", ratio).withColumn("weight", F.col("weight") * F.col("ratio"))
            cells = cells.withColumn("off", F.greatest(off, F.abs(F.col("ratio") - 1)))
            off = F.col("off")
    cells = stored(cells.drop("share", "ratio"), "mixing")
    return cells.drop("off"), cells.agg(F.max(F.when(F.col("weight") > 0, F.col("off")))).first()[0] or 0.0


def _rates(cells: DataFrame, share: float) -> Column:
    """Chance to keep a document of a cell, so that ``share`` of all tokens is expected to stay.

    No text is repeated, so a chance ends at 1; the factor before that is found by narrowing a
    grid, for which each step sums the cells once.
    """
    density = F.col("weight") / F.col("tokens")
    total, least, most = cells.agg(F.sum("tokens"), F.min(F.when(density > 0, density)), F.max(density)).first()
    if not total or not most:
        return F.lit(0.0)
    low, high = 0.0, 1 / least
    for _ in range(4):
        grid = np.linspace(low, high, 17)
        sums = cells.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), density * float(f))) for f in grid)).first()
        at = int(np.searchsorted(np.array(sums), share * total))
        low, high = grid[max(0, at - 1)], grid[min(at, 16)]
    return F.least(F.lit(1.0), density * float(high))


def mix_documents(
    documents: DataFrame, *, share: float = 0.5, source: dict | float = 0.5, language: dict | float = 0.5, topic: dict | float = 0.5,
    source_column: str = "source", language_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Sample whole documents so that tokens meet target shares of source, language and topic.

    Margins are target shares by value or a power, as in ``rake``. ``share`` is the part of all
    tokens to keep. Adds ``topic``, ``tokens`` and ``keep_rate``, or replaces them; the choice
    depends on the id and text only, so a run can be repeated. Null sources and languages are
    values of their own. Texts without words weigh nothing, say nothing and are left out.
    """
    documents = documents.drop("topic", "tokens", "keep_rate")
    centres = fit_topics(documents, text_column=text_column)
    keys = {source_column: source, language_column: language, "topic": topic}
    counted = with_topics(documents.select(source_column, language_column, text_column), centres, text_column=text_column)
    cells = rake(counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), keys)
    rates = stored(cells.select(*(F.col(k).alias(f"__{k}") for k in keys), _rates(cells, share).alias("keep_rate")), "mixing")
    found = with_topics(documents, centres, text_column=text_column).where("tokens > 0")
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    chance = F.pmod(F.xxhash64(F.lit("mix"), id_column, text_column), F.lit(2**53)) / F.lit(float(2**53))
    return found.join(rates, same).where(chance < F.col("keep_rate")).drop(*(f"__{k}" for k in keys))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the tokens of ``documents``, with rare sources, languages and topics raised."""
    return mix_documents(read_table(spark, folder, "documents"))
