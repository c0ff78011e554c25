"""Reports on what users ask the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.operators.enrich import inventory_ids
from netpulse.operators.generation import materialise
from netpulse.operators.latest import newest_enriched_rows
from netpulse.operators.questions import _trim_sql, validate_questions
from netpulse.operators.retrieval import DEFAULT_K, ID_MISS_BRANCHES, _retrieval_cte, route_questions


def branch_counts(questions: DataFrame, parsed: DataFrame, logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Questions per answer branch, with rejected questions as their own group."""
    routes = route_questions(parsed, logs, devices)
    rejected = validate_questions(questions).where(~F.col("accepted")).select(
        "question_id", F.lit("rejected").alias("branch")
    )
    return routes.unionByName(rejected).groupBy("branch").agg(F.count_distinct("question_id").alias("questions"))


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Dense 1..n position of every row in ``order``, without a single-partition window.

    Rows are range-partitioned and sorted, numbered within their partition, and offset by
    the row counts of earlier partitions (one small row per partition). The partitioned
    table is written once first, so both uses see the same partition assignment.
    """
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_p", F.spark_partition_id())
    parts = materialise(parts, "global-rank")
    local = Window.partitionBy("_p").orderBy(*order)
    numbered = parts.withColumn("_i", F.row_number().over(local))
    sizes = parts.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, ordered in a single task.
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_p", "_off")
    ranked = numbered.join(offsets, "_p").withColumn(name, (F.col("_off") + F.col("_i")).cast("int"))
    return ranked.drop("_p", "_i", "_off")


def asked_device_counts(parsed: DataFrame, logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Questions per extracted device id, whether the id has enriched activity, and its rank."""
    asked = parsed.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_distinct("question_id").alias("questions")
    )
    active = newest_enriched_rows(logs, devices, DEFAULT_K).select("device_id").distinct().withColumn("found", F.lit(True))
    flagged = asked.join(active, "device_id", "left").select(
        "device_id", "questions", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )
    return global_rank(flagged, [F.col("questions").desc(), F.col("device_id").asc()], "hot_rank").select(
        "device_id", "questions", "found", "hot_rank"
    )


def missing_device_requests(parsed: DataFrame, logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Asked ids without enriched activity, how often they were asked, and whether the
    inventory lists them (known but silent, or logged under another spelling)."""
    routes = route_questions(parsed, logs, devices, keep_parse=True)
    missing = routes.where(F.col("branch").isin(list(ID_MISS_BRANCHES))).groupBy("device_id").agg(
        F.count_distinct("question_id").alias("questions")
    )
    listed = inventory_ids(devices).withColumn("in_inventory", F.lit(True))
    return missing.join(listed, "device_id", "left").select(
        "device_id", "questions", F.coalesce(F.col("in_inventory"), F.lit(False)).alias("in_inventory")
    )


# Test SQL (DuckDB dialect) used to test the jobs.
BRANCH_COUNTS_SQL = _retrieval_cte() + f""",
vq AS (SELECT DISTINCT question_id, message FROM questions),
rejected AS (
    SELECT question_id, 'rejected' AS branch FROM vq
    WHERE message IS NULL OR {_trim_sql("message")} = ''
)
SELECT branch, count(DISTINCT question_id) AS questions
FROM (SELECT question_id, branch FROM routes UNION ALL SELECT question_id, branch FROM rejected)
GROUP BY branch
"""

ASKED_DEVICE_COUNTS_SQL = _retrieval_cte() + """,
asked AS (
    SELECT device_id, count(DISTINCT question_id) AS questions FROM parsed
    WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT a.device_id, a.questions, i.device_id IS NOT NULL AS found,
       CAST(row_number() OVER (ORDER BY a.questions DESC, a.device_id ASC) AS INTEGER) AS hot_rank
FROM asked a LEFT JOIN ids i ON a.device_id = i.device_id
"""

MISSING_DEVICE_REQUESTS_SQL = _retrieval_cte() + """
SELECT r.device_id, count(DISTINCT r.question_id) AS questions,
       EXISTS (SELECT 1 FROM device_info d WHERE d.device_id = r.device_id) AS in_inventory
FROM routes r WHERE r.branch IN ('id_miss', 'id_miss_model_hit', 'id_miss_model_miss')
GROUP BY r.device_id
"""
