"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.near_duplicates import signature
from netpulse.llm.storage import bound_text_batches, stored
from netpulse.llm.words import NOT_ALPHANUMERIC, hash_spans, shingle_sets, text_runs, word_spans
from netpulse.sources.tables import read_table

NEIGHBOURS = 12
BLOCK = 64
STEM_BYTES = 4

# What a text's words outside the vocabulary weigh together, next to one tell-tale word.
REST_WEIGHT = 4.0


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a run of texts, with each text's offsets: every word and its first bytes.

    Words are runs of letters and digits, A-Z in lower case. The first bytes stand for the
    inflected and compound forms that a labelled sample does not show.
    """
    starts, ends, bounds = word_spans(data, offsets, NOT_ALPHANUMERIC)
    terms = np.empty((len(starts), 2), dtype=np.uint64)
    terms[:, 0] = hash_spans(data, starts, ends, lower=True)
    terms[:, 1] = hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES), lower=True) ^ np.uint64(1)
    return terms.ravel(), bounds * 2


@dataclass
class ExampleIndex:
    """Labelled vectors in an inverted index with the largest weight of each term and block.

    Equal vectors are one entry with counts. Entries lie in blocks of ``BLOCK``; neighbours in
    order share their strongest terms, so that most blocks can be ruled out by their bounds.
    """

    terms: np.ndarray  # sorted hashes; column 0 of the weights is the rest of a text
    idf: np.ndarray
    entry_terms: np.ndarray  # postings, by term and entry
    entry_weights: np.ndarray
    starts: np.ndarray  # first posting of each term and block
    block_max: np.ndarray
    counts: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    steps: np.ndarray  # calibration: raw votes and the shares of toxic examples there
    shares: np.ndarray

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit TF-IDF vector: term numbers and weights."""
        weights = np.concatenate([[REST_WEIGHT], (1 + np.log(counts)) * self.idf[terms]])
        return np.concatenate([[0], terms + 1]), weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of the largest cosine, exactly, ties to the first entry."""
        bounds = weights @ self.block_max[terms]
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if len(best) == k and bounds[block] < scores[-1] - 1e-9:
                break
            first = block * BLOCK
            found = np.zeros(min(BLOCK, len(self.counts) - first))
            for term, weight in zip(terms, weights, strict=True):
                a, b = self.starts[term, block], self.starts[term, block + 1]
                found[self.entry_terms[a:b] - first] += weight * self.entry_weights[a:b]
            if first <= skip < first + len(found):
                found[skip - first] = -1
            entries = np.concatenate([best, np.arange(first, first + len(found))])
            scores = np.concatenate([scores, found])
            order = np.lexsort((entries, -scores))[:k]
            best, scores = entries[order], scores[order]
        return best, scores

    def votes(self, best: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic examples among the neighbours, near ones counting more."""
        near = 1 / (0.02 + np.maximum(0, 1 - scores)) ** 2
        counts = np.sqrt(self.counts[best])
        return float((near * counts * self.toxic[best] / self.counts[best]).sum() / (near * counts).sum())

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, int, float]:
        """Calibrated score, the id of the nearest example and its cosine."""
        best, scores = self.nearest(*self.vector(terms, counts))
        return float(np.interp(self.votes(best, scores), self.steps, self.shares)), int(self.examples[best[0]]), float(min(1.0, scores[0]))


def build_index(terms: np.ndarray, idf: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> ExampleIndex:
    """Index examples (id, label, term numbers, term counts) and calibrate their votes."""
    merged: dict[bytes, list] = {}
    for example, label, numbers, counts in examples:
        entry = merged.setdefault(numbers.tobytes() + counts.tobytes(), [example, 0, 0, numbers, counts])
        entry[1] += 1
        entry[2] += label
    index = ExampleIndex(terms, idf, *[np.zeros(0)] * 6, np.zeros(0, np.int64), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    if not merged:
        return index
    vectors = [(index.vector(e[3], e[4]), e) for e in merged.values()]
    vectors.sort(key=lambda v: tuple(v[0][0][np.argsort(-v[0][1], kind="stable")]))
    entry = np.repeat(np.arange(len(vectors)), [len(v[0][0]) for v in vectors])
    term = np.concatenate([v[0][0] for v in vectors])
    weight = np.concatenate([v[0][1] for v in vectors])
    order = np.lexsort((entry, term))
    entry, term, weight = entry[order], term[order], weight[order]
    blocks = -(-len(vectors) // BLOCK)
    cells = term * blocks + entry // BLOCK
    index.entry_terms, index.entry_weights = entry, weight
    index.starts = np.searchsorted(cells, np.arange(len(terms) + 1)[:, None] * blocks + np.arange(blocks + 1))
    index.block_max = np.zeros((len(terms) + 1) * blocks)
    np.maximum.at(index.block_max, cells, weight)
    index.block_max = index.block_max.reshape(-1, blocks)
    index.examples, index.counts, index.toxic = (np.array([v[1][k] for v in vectors]) for k in range(3))
    _calibrate(index, [v[0] for v in vectors])
    return index


def _calibrate(index: ExampleIndex, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Map votes to shares of toxic examples, without falling, over all examples.

    An entry that stands for one example votes without itself.
    """
    if len(vectors) < 2:
        return
    raw = np.array([index.votes(*index.nearest(*vectors[i], skip=i if index.counts[i] == 1 else -1)) for i in range(len(vectors))])
    order = np.argsort(raw, kind="stable")
    raw, n, toxic = raw[order], index.counts[order], index.toxic[order]
    pools: list[list[float]] = []
    for x, size, hits in zip(raw, n, toxic, strict=True):
        pools.append([x * size, size, hits])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    at, size, hits = np.array(pools).T
    index.steps, index.shares = at / size, (hits + 0.5) / (size + 1)
    index.shares = np.maximum.accumulate(index.shares)


def _example_terms(examples: DataFrame) -> DataFrame:
    """Terms of each example with their counts, and four minima that near copies mostly share."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for _, _, data, offsets in text_runs(batch.column("text")):
                hashes, bounds = term_hashes(data, offsets)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    values, n = np.unique(hashes[a:b], return_counts=True)
                    found.append(values.view(np.int64))
                    counts.append(n)
            minima = np.array([signature(s)[:4] for s in shingle_sets(batch.column("text"), 5)], dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64())), *map(pa.array, minima.T.copy())],
                names=["id", "label", "terms", "counts", "m0", "m1", "m2", "m3"],
            )

    return examples.mapInArrow(terms, "id long, label int, terms array<long>, counts array<long>, m0 long, m1 long, m2 long, m3 long")


def _positions(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes the sorted vocabulary holds, and where."""
    if len(vocabulary) == 0:
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return vocabulary[at] == hashes, at


def _document_counts(examples: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many examples each vocabulary term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            hit, at = _positions(vocabulary, batch.column("terms").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            total += np.bincount(at[hit], minlength=len(vocabulary))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["at", "n"])

    rows = examples.select("terms").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    out = np.zeros(len(vocabulary), np.int64)
    for at, n in rows:
        out[at] = n
    return out


def fit_examples(
    documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    max_examples: int = 20_000, max_candidates: int = 65_536, max_terms: int = 4_096, min_texts: int = 5, min_deviation: float = 6.0,
) -> ExampleIndex:
    """Index labelled documents for nearest-example scores.

    At most ``max_examples`` labelled ids are used, picked by a hash of the id. The vocabulary
    holds the terms that occur in toxic examples more often than in others by at least
    ``min_deviation`` standard errors, in ``min_texts`` toxic examples or more; near copies
    among the examples count once there. Rows with a null id or label are left out; an id with
    several labels counts as toxic if one of them says so.
    """
    bound_text_batches(documents)
    picked = (
        labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_examples)
    )
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    examples = stored(_example_terms(texts.join(F.broadcast(picked), "id")), "toxicity").dropDuplicates(["id"])
    apart = examples
    for minimum in ("m0", "m1", "m2", "m3"):
        apart = apart.dropDuplicates([minimum])
    apart = stored(apart.select("label", "terms"), "toxicity")

    toxic = apart.where("label = 1")
    common = toxic.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts)
    candidates = np.array([r[0] for r in common.orderBy(F.desc("n"), "term").limit(max_candidates).collect()], dtype=np.int64).view(np.uint64)
    candidates.sort()
    total, positive = apart.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    n, hits = _document_counts(apart, candidates), _document_counts(toxic, candidates)
    rate = n / max(1, total)
    error = np.sqrt(rate * (1 - rate) * (1 / max(1, positive) + 1 / max(1, total - positive))) + 1e-12
    deviation = (hits / max(1, positive) - (n - hits) / max(1, total - positive)) / error
    chosen = np.argsort(-deviation, kind="stable")[:max_terms]
    chosen = np.sort(chosen[deviation[chosen] >= min_deviation])
    terms, idf = candidates[chosen], np.log(1 + total / np.maximum(1, n[chosen]))

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, counts = [], []
            for hashes, n in zip(batch.column("terms"), batch.column("counts"), strict=True):
                hit, found = _positions(terms, hashes.values.to_numpy().view(np.uint64))
                at.append(found[hit])
                counts.append(n.values.to_numpy()[hit])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(at, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                names=["id", "label", "terms", "counts"],
            )

    vectors = examples.select("id", "label", "terms", "counts").mapInArrow(restrict, "id long, label int, terms array<long>, counts array<long>")
    rows = sorted(vectors.collect())
    return build_index(terms, idf, [(r[0], r[1], np.array(r[2], np.int64), np.array(r[3], np.int64)) for r in rows])


def with_toxicity(documents: DataFrame, index: ExampleIndex, *, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``nearest_example`` and ``example_cosine`` to every row.

    Columns of these names in the input are replaced. A null or empty text has the score of
    texts without any tell-tale term; without examples every score is 0 and the evidence null.
    """
    bound_text_batches(documents)
    documents = documents.drop("toxicity", "nearest_example", "example_cosine")
    found = [("toxicity", T.DoubleType()), ("nearest_example", T.LongType()), ("example_cosine", T.DoubleType())]
    schema = T.StructType([*documents.schema.fields, *(T.StructField(name, kind) for name, kind in found)])
    if len(index.counts) == 0:
        return documents.selectExpr("*", "0D AS toxicity", "CAST(NULL AS LONG) AS nearest_example", "CAST(NULL AS DOUBLE) AS example_cosine")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, int, float]] = {}
        for batch in batches:
            results = []
            for _, _, data, offsets in text_runs(batch.column(text_column)):
                hashes, bounds = term_hashes(data, offsets)
                hit, at = _positions(index.terms, hashes)
                places = np.flatnonzero(hit)
                cuts = np.searchsorted(places, bounds)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    found, counts = np.unique(at[places[a:b]], return_counts=True)
                    key = found.tobytes() + counts.tobytes()
                    if key not in known:
                        if len(known) >= 100_000:
                            known.clear()
                        known[key] = index.score(found, counts)
                    results.append(known[key])
            scores, examples, cosines = zip(*results, strict=True) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(examples, pa.int64()), pa.array(cosines, pa.float64())],
                names=[*batch.schema.names, "toxicity", "nearest_example", "example_cosine"],
            )

    return documents.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ids.

    Ids whose CRC-32 leaves 2 modulo 4 are held out of the examples; ``predicted`` is 1 from a
    score of 0.3 on.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    index = fit_examples(documents, read_table(spark, folder, "labels").where(~held_out))
    return with_toxicity(documents, index).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "nearest_example", "example_cosine",
    )
