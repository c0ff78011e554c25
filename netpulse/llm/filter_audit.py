"""How text filters work together: what each removes, in every order in which they could be applied."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.llm.storage import stored, working_tables
from netpulse.llm.word_matrix import clashing_words, term_matrix, word_dictionary, word_totals
from netpulse.sources.tables import read_table

# Letters of the filters, in the order of their bits in ``failed``.
FILTERS = "ABCDE"


def failed_filters(
    documents: DataFrame, *, min_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5, marks: str = "#$%&*|",
    id_column: str = "doc_id", text_column: str = "text", part_column: str = "source",
) -> DataFrame:
    """``id``, ``part``, ``digest`` of the text and ``failed``, whose bits say which filters each document fails.

    A: fewer than ``min_words`` words. B: fewer distinct words than ``distinct_percent`` hundredths of its
    words. C: more than ``capital_percent`` hundredths of its characters are A to Z. D: holds one of
    ``marks``. Words are runs without ASCII white space, and case counts. Null texts count as empty.
    E needs the other documents; ``count_failures`` adds it.
    """
    text = F.coalesce(text_column, F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(text, F.lit(mark))
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), (100 * capitals > capital_percent * F.char_length(text)).alias("c"), marked.alias("d"), text.alias("text"),
    )
    with working_tables(documents.sparkSession, "dictionary") as store:
        clashes = clashing_words(store(word_dictionary(documents, text_column=text_column)))
    totals = word_totals(term_matrix(rows, clashes))
    fails = [F.col("words") < min_words, 100 * F.col("distinct_words") < distinct_percent * F.col("words"), F.col("c"), F.col("d")]
    failed = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return totals.select("id", "part", "digest", failed.alias("failed"))


def count_failures(rows: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", quality_column: str = "quality", toxic_column: str = "toxic") -> DataFrame:
    """Documents by ``part`` and ``failed``, with filter E added: ``docs``, and the ``good`` and ``toxic`` ones.

    E fails for a document whose text also stands under a smaller id. Rows under the smallest id of a text,
    and rows without an id, don't fail it. A label counts if any row of the id has it.
    """
    labels = labels.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        *(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in ((quality_column, "good"), (toxic_column, "toxic")))
    )
    kinds = ["part", "failed", "good", "toxic"]
    rows = rows.join(labels, "id", "left").fillna(False, ["good", "toxic"])
    # Copies of a text are summed up before they meet, however many there are.
    copies = rows.groupBy("digest", "id", *kinds).agg(F.count("*").alias("n")).groupBy("digest", *kinds).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.coalesce(F.min_by("n", "id"), F.lit(0)).alias("at_first"), F.coalesce(F.sum(F.when(F.isnull("id"), F.col("n"))), F.lit(0)).alias("without_id"),
    )
    copies = copies.withColumn("smallest", F.min("first").over(Window.partitionBy("digest")))
    passed = F.col("without_id") + F.when(F.col("first") == F.col("smallest"), F.col("at_first")).otherwise(0)
    sides = F.array(F.struct(F.col("failed").alias("failed"), passed.alias("docs")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - passed).alias("docs")))
    split = copies.select("part", "good", "toxic", F.inline(sides))
    return split.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def compare_orders(failures: DataFrame) -> DataFrame:
    """What every filter does at its step of every order, for each part.

    Counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed documents
    with these labels), and ``shapley``, what the filter removes in all orders together.
    """
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append(f"struct('{name}' AS filter_order, {step} AS step, {before} AS before, {1 << i} AS bit)")
            before |= 1 << i
    rows = failures.select("*", F.inline(F.expr(f"array({', '.join(steps)})")))
    fails = "(failed & bit) <> 0"
    removed = f"{fails} AND (failed & before) = 0"
    counts = {
        "kept": "if((failed & (before | bit)) = 0, docs, 0)",
        "removed": f"if({removed}, docs, 0)",
        "redundant": f"if({fails} AND (failed & before) <> 0, docs, 0)",
        "unique_fails": "if(failed = bit, docs, 0)",
        "good_lost": f"if({removed}, good, 0)",
        "toxic_lost": f"if({removed}, toxic, 0)",
        # Of the filters that a document fails, each comes first in the same number of orders.
        "shapley": f"if({fails}, docs * {len(steps) // len(FILTERS)} div bit_count(failed), 0)",
    }
    return rows.groupBy("part", "filter_order", "step").agg(*(F.expr(f"CAST(sum({sql}) AS BIGINT)").alias(name) for name, sql in counts.items()))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over ``documents`` in all orders, by source, with what they cost in ``labels``."""
    rows = failed_filters(read_table(spark, folder, "documents"))
    return compare_orders(stored(count_failures(rows, read_table(spark, folder, "labels")), "filter_audit"))


AUDIT_FILTERS_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
),
f AS (
    SELECT part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN d.doc_id > min(d.doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
    FROM d LEFT JOIN labels l ON l.doc_id = d.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
    SELECT filter_order, step, filter_order[step] AS x, filter_order[1:step - 1] AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
),
r AS (
    SELECT *, contains(failed, x) AS fails,
           len(list_intersect(string_split(failed, ''), string_split(before, ''))) > 0 AND before <> '' AND failed <> '' AS gone
    FROM (SELECT part, failed, good, toxic, count(*) AS n FROM f GROUP BY ALL), steps
),
counts AS (
    SELECT part, filter_order, step, x,
           coalesce(sum(n) FILTER (WHERE NOT fails AND NOT gone), 0) AS kept,
           coalesce(sum(n) FILTER (WHERE fails AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (WHERE fails AND gone), 0) AS redundant,
           coalesce(sum(n) FILTER (WHERE failed = x), 0) AS unique_fails,
           coalesce(sum(n) FILTER (WHERE fails AND NOT gone AND good), 0) AS good_lost,
           coalesce(sum(n) FILTER (WHERE fails AND NOT gone AND toxic), 0) AS toxic_lost
    FROM r GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, x) AS shapley
FROM counts
"""
