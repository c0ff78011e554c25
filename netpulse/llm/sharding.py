"""Dividing a corpus into shards of equal size whose documents have similar metadata.

A k-d tree divides the documents: every node is cut at a weighted median along the dimension in
which its documents differ most. The finished tree is a few column expressions, so a table gets its
shard numbers without a shuffle, and later batches can use the same tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.storage import stored, working_tables
from netpulse.sources.tables import read_table

# A document's size is its text in UTF-8 and this many bytes for what is stored beside it.
BYTES_BESIDE_TEXT = 16

BINS = 256

# When so few rows are left around a median, they are looked at one by one.
LAST_ROWS = 500

# Rows numbered by one window when slots are given out.
ROWS_PER_WINDOW = 100_000

Place = tuple[float, float, float]


@dataclass(frozen=True)
class Cut:
    """A cut of a node: rows after ``place`` along ``dimension`` go to shard ``middle`` on, and ``moved`` changes sides."""

    middle: int
    dimension: int
    place: Place
    moved: tuple[float, float] = (-1.0, -1.0)


@dataclass
class ShardTree:
    """Which of ``shards`` parts a document belongs to, by its text, id and metadata.

    A node is named by its first shard; ``levels`` holds the cuts of the nodes at each depth.
    """

    shards: int
    id_column: str
    text_column: str
    dimensions: list[Column]
    levels: list[dict[int, Cut]] = field(default_factory=list)

    def place(self, documents: DataFrame) -> DataFrame:
        """Add the column ``shard``, or replace it; nothing is shuffled."""
        mark, key = _marks(self.text_column, self.id_column)
        placed = documents.withColumn("__place", F.struct(F.array(*self.dimensions).alias("dimensions"), mark.alias("mark"), key.alias("key"))).withColumn("__node", F.lit(0))
        for cuts in self.levels:
            placed = placed.withColumn("__node", next_node(cuts, F.col("__node"), *(F.col(f"__place.{name}") for name in ("dimensions", "mark", "key"))))
        return placed.withColumn("shard", F.col("__node")).drop("__place", "__node")


def _by_node(values: dict[int, float] | dict[int, int], node: Column, kind: str = "double") -> Column:
    """A number for each row by its node; null for nodes without one."""
    row = ", ".join(repr(values[n]) + "D" * (kind == "double") if n in values else "NULL" for n in range(max(values) + 1))
    return F.get(F.expr(f"CAST(array({row}) AS array<{kind}>)"), node)


def next_node(cuts: dict[int, Cut], node: Column, dimensions: Column, mark: Column, key: Column) -> Column:
    """The half of its node that a row falls into; the node itself where it has no cut."""
    value = F.get(dimensions, _by_node({n: c.dimension for n, c in cuts.items()}, node, "int"))
    place = F.struct(*(_by_node({n: c.place[i] for n, c in cuts.items()}, node) for i in range(3)))
    moved = F.struct(*(_by_node({n: c.moved[i] for n, c in cuts.items()}, node) for i in range(2)))
    right = (F.struct(value, mark, key) > place) != (F.struct(mark, key) == moved)
    return F.when(value.isNotNull() & right, _by_node({n: c.middle for n, c in cuts.items()}, node, "int")).otherwise(node)


def document_size(text_column: str = "text") -> Column:
    """Bytes that a document takes; a null text takes none."""
    return (F.coalesce(F.octet_length(text_column), F.lit(0)) + BYTES_BESIDE_TEXT).cast("long")


def _marks(text_column: str, id_column: str) -> tuple[Column, Column]:
    """Hashes of the text and the id as whole doubles; they order rows that are equal in a dimension."""
    return tuple(F.shiftrightunsigned(F.xxhash64(c), 11).cast("double") for c in (text_column, id_column))


def _dimensions(documents: DataFrame, names: Sequence[str]) -> list[Column]:
    """The columns named as numbers from 0 to 1; without names, one dimension in which all rows are equal.

    Texts are ordered by the first six bytes after what all of them start with. Nulls come first.
    """
    if not names:
        return [F.lit(0.0)]
    text = {f.name for f in documents.schema.fields if isinstance(f.dataType, T.StringType)}
    ends = documents.agg(*(f(F.col(n) if n in text else F.col(n).cast("double")) for n in names for f in (F.min, F.max))).first()
    numbers = []
    for i, name in enumerate(names):
        low, high = ends[2 * i], ends[2 * i + 1]
        if name in text:
            low, high = (low or "").encode(), (high or "").encode()
            same = next((k for k, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
            piece = F.rpad(F.substring(F.encode(name, "utf-8"), same + 1, 6), 6, F.lit(b"\0"))
            numbers.append(F.conv(F.hex(piece), 16, 10).cast("double"))
        else:
            value = F.col(name).cast("double")
            numbers.append(F.when(~F.isnan(value), value))
    spans = documents.agg(*(f(n) for n in numbers for f in (F.min, F.max))).first()
    out = []
    for i, number in enumerate(numbers):
        low, high = spans[2 * i] or 0.0, spans[2 * i + 1] or 0.0
        width = high - low if 0 < high - low < float("inf") else 1.0
        out.append(F.coalesce(F.least(F.lit(1.0), F.greatest(F.lit(0.0), (number - low) / width)), F.lit(-0.01)))
    return out


def _medians(rows: DataFrame, axes: dict[int, int], wanted: dict[int, float]) -> dict[int, tuple[Place, float]]:
    """For each node the place up to which its rows come nearest to the bytes ``wanted``, and the bytes up to there.

    The rows of a node are ordered by its axis, then by the hashes of text and id. Every round counts
    the bytes in bins of one of these values for all nodes at once and goes on inside the bin of the
    median, so no rows are moved. The last few rows of each node are compared one by one.
    """
    node = F.col("node")
    rows = rows.withColumn("at", F.get("dimensions", _by_node(axes, node, "int"))).where("at IS NOT NULL")
    parts = ("at", "mark", "key")
    spans = {part: {n: (-1.0, 2.0**53) for n in axes} for part in parts}  # what is left around each median
    part = dict.fromkeys(axes, 0)
    before = dict.fromkeys(axes, 0)
    left = set(axes)

    def inside() -> Column:
        borders = ((F.col(p), *(_by_node({n: x[i] for n, x in spans[p].items()}, node) for i in (0, 1))) for p in parts)
        return reduce(Column.__and__, (value.between(low, high) for value, low, high in borders))

    while left:
        bounds = {n: (-0.01, 1.0) if part[n] == 0 and spans["at"][n][0] == -1.0 else spans[parts[part[n]]][n] for n in left}
        value = F.get(F.array(*parts), _by_node({n: part[n] for n in left}, node, "int"))
        low, width = _by_node({n: x[0] for n, x in bounds.items()}, node), _by_node({n: max(x[1] - x[0], 1e-300) for n, x in bounds.items()}, node)
        counted = rows.where(inside()).select("node", value.alias("value"), "size", low.alias("low"), width.alias("width")).where("value IS NOT NULL")
        slot = F.least(F.lit(BINS), F.floor((F.col("value") - F.col("low")) / F.col("width") * BINS))
        bins = counted.groupBy("node", slot.alias("bin")).agg(F.sum("size"), F.count("*"), F.min("value"), F.max("value")).collect()
        for n in list(left):
            for _, _, size, count, first, last in sorted(b for b in bins if b[0] == n):
                if before[n] + size >= wanted[n]:
                    break
                before[n] += size
            else:
                before[n] -= size
            spans[parts[part[n]]][n] = first, last
            if count <= LAST_ROWS or first == last and part[n] == 2:
                left.remove(n)
            elif first == last:
                part[n] += 1
    last_rows = rows.where(inside()).groupBy("node", "at", "mark", "key").agg(F.sum("size")).collect()
    found = {}
    for n in axes:
        total, best = before[n], None
        for place, size in sorted((tuple(r[1:4]), r[4]) for r in last_rows if r[0] == n):
            total += size
            if best is None or abs(total - wanted[n]) < abs(best[1] - wanted[n]):
                best = place, total
        found[n] = best
    return found


def _moves(rows: DataFrame, excess: dict[int, float]) -> dict[int, tuple[float, float]]:
    """For each node the row that evens out its halves best when it changes sides.

    ``excess`` is by how many bytes the left half is too large; a row of about this size is sought there,
    or in the right half if it is negative.
    """
    rows = rows.withColumn("need", _by_node(excess, F.col("node"))).withColumn("rest", F.abs(F.abs("need") - F.col("size")))
    fit = rows.where("right = (need < 0) AND rest < abs(need)").groupBy("node").agg(F.min(F.struct("rest", "mark", "key")))
    return {r[0]: (r[1][1], r[1][2]) for r in fit.collect()}


def fit_shards(
    documents: DataFrame, *, shards: int | None = None, target_bytes: int | None = None,
    dimensions: Sequence[str] = ("lang", "source"), id_column: str = "doc_id", text_column: str = "text",
) -> ShardTree:
    """Divide documents into ``shards`` parts, or as many as make parts of about ``target_bytes``.

    Parts are equal in bytes up to about one short document. A node is cut along the column of
    ``dimensions`` that spreads widest in it, as a share of the whole table's spread. Texts that are equal stay together unless a cut goes through them, so a text that makes up a
    third of the corpus fills several shards. Rows that repeat both id and text are never divided.
    """
    values = _dimensions(documents, dimensions)
    mark, key = _marks(text_column, id_column)
    with working_tables(documents.sparkSession, "shards") as store:
        rows = store(documents.select(
            F.lit(0).alias("node"), document_size(text_column).alias("size"), F.array(*values).alias("dimensions"), mark.alias("mark"), key.alias("key")
        ))
        if shards is None:
            shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
        tree = ShardTree(shards, id_column, text_column, values)
        ends = {0: shards}  # of the nodes that hold rows
        while True:
            spreads = rows.groupBy("node").agg(F.sum("size"), *(F.max(d) - F.min(d) for d in (F.col("dimensions")[i] for i in range(len(values))))).collect()
            spreads = {r[0]: (r[1], r[2:]) for r in spreads if ends[r[0]] - r[0] > 1}
            if not spreads:
                return tree
            middles = {n: (n + ends[n]) // 2 for n in spreads}
            axes = {n: max(range(len(values)), key=spreads[n][1].__getitem__) for n in spreads}
            wanted = {n: spreads[n][0] * (middles[n] - n) / (ends[n] - n) for n in spreads}
            medians = _medians(rows, axes, wanted)
            cuts = {n: Cut(middles[n], axes[n], medians[n][0]) for n in spreads}
            halves = F.col("node"), F.col("dimensions"), F.col("mark"), F.col("key")
            moves = _moves(rows.withColumn("right", next_node(cuts, *halves) != F.col("node")), {n: medians[n][1] - wanted[n] for n in spreads})
            cuts = {n: replace(cut, moved=moves.get(n, cut.moved)) for n, cut in cuts.items()}
            tree.levels.append(cuts)
            rows = store(rows.withColumn("node", next_node(cuts, *halves)))
            ends |= {middle: ends[n] for n, middle in middles.items()} | middles


def shard_index(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """Where each document goes: its id, size, text_crc32, shard and slot, a number from 0 on in the shard.

    Slots follow hashes of id and text, so they mix the documents of a shard and are the same in
    every run. A null text has the checksum of an empty one.
    """
    mark, key = _marks(tree.text_column, tree.id_column)
    text = F.coalesce(F.col(tree.text_column).cast("binary"), F.lit(b""))
    rows = tree.place(documents).select(
        F.col(tree.id_column).alias("id"), document_size(tree.text_column).alias("size"), F.crc32(text).alias("text_crc32"), "shard", mark.alias("mark"), key.alias("key")
    )
    rows = stored(rows, "shard_index")
    windows = max(1, -(-rows.count() // (tree.shards * ROWS_PER_WINDOW)))
    rows = rows.withColumn("window", F.pmod(F.xxhash64("key", "mark"), F.lit(windows)))
    sizes = rows.groupBy("shard", "window").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "window", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "window").orderBy("key", "mark")) - 1
    slots = rows.withColumn("place", place).join(starts, ["shard", "window"])
    return slots.select(F.col("id").alias(tree.id_column), "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))


def write_shards(documents: DataFrame, tree: ShardTree, path: str, files_per_shard: int = 1) -> None:
    """Write the documents as Parquet, one folder ``shard=<number>`` for each shard.

    An input column named ``shard`` is replaced. ``path`` must not exist.
    """
    part = F.pmod(F.xxhash64(tree.id_column, tree.text_column), F.lit(files_per_shard))
    tree.place(documents).repartition(tree.shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every row of ``documents``, in shards of equal bytes.

    ``grown_shard`` is null: with one shard more, the borders of most shards move.
    """
    documents = read_table(spark, folder, "documents")
    index = shard_index(documents, fit_shards(documents, shards=shards))
    return index.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
