"""Volume and delivery profiles of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timefmt import seconds_between, utc_day, utc_hour


def hourly_status_counts(logs: DataFrame) -> DataFrame:
    """Events and distinct reporting devices per UTC hour and status (as written)."""
    rows = logs.where(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
    return rows.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")
    )


def approx_daily_active_devices(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting devices per UTC day.

    The sketch merges map-side, so a day's work is spread over all tasks; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    rows = logs.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_devices")
    )


def model_load_by_minute(arrivals: DataFrame) -> DataFrame:
    """Chunks delivered, answers started and finished, and the most answers in progress at once, per UTC minute.

    An answer is in progress from its first chunk to its last. The sum runs within a minute and goes on from
    the minutes before, which are one row each.
    """
    deliveries = arrivals.groupBy(F.date_trunc("minute", "arrived_at").alias("minute")).agg(F.count(F.lit(1)).alias("deliveries"))
    answers = arrivals.groupBy("request_id").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("ended")), F.struct(F.col("last").alias("at"), F.lit(0).alias("began"), F.lit(1).alias("ended")))
    moments = answers.select(F.inline(ends)).groupBy("at").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended")).withColumn("minute", F.date_trunc("minute", "at"))
    in_minute = Window.partitionBy("minute").orderBy("at")
    # Answers that end at a moment are still in progress at it.
    running = F.sum(F.col("began") - F.col("ended")).over(in_minute) + F.col("ended")
    minutes = moments.withColumn("running", running).groupBy("minute").agg(
        F.sum("began").alias("started"), F.sum("ended").alias("finished"), F.max("running").alias("most")
    )
    minutes = deliveries.join(minutes, "minute", "left").fillna(0, ["started", "finished", "most"])
    before = F.coalesce(F.sum(F.col("started") - F.col("finished")).over(Window.partitionBy(F.lit(0)).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return minutes.withColumn("before", before).select(
        "minute", "deliveries", "started", "finished", (F.col("before") + F.greatest(F.col("most"), F.lit(0))).alias("peak_requests")
    )


def delivery_delay_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of received_at - timestamp per UTC day of the event.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank error is
    at most n / accuracy.
    """
    rows = logs.where(F.col("timestamp").isNotNull()).select(
        utc_day(F.col("timestamp")).alias("day"),
        seconds_between(F.col("timestamp"), F.col("received_at")).alias("delay"),
    )
    q = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return q.select("day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


# Test SQL (DuckDB dialect) used to test the jobs.
HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, status,
       count(*) AS events, count(DISTINCT device_id) AS devices
FROM activity_log WHERE timestamp IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""

MODEL_LOAD_BY_MINUTE_SQL = """
WITH r AS (SELECT request_id, min(arrived_at) AS lo, max(arrived_at) AS hi FROM chunk_arrivals GROUP BY 1),
m AS (SELECT date_trunc('minute', arrived_at) AS minute, count(*) AS deliveries FROM chunk_arrivals GROUP BY 1),
moments AS (SELECT minute, minute AS moment FROM m UNION SELECT date_trunc('minute', lo), lo FROM r),
counts AS (SELECT minute, moment, count(r.request_id) AS n FROM moments LEFT JOIN r ON lo <= moment AND hi >= moment GROUP BY 1, 2)
SELECT minute, deliveries, (SELECT count(*) FROM r WHERE date_trunc('minute', lo) = m.minute) AS started,
       (SELECT count(*) FROM r WHERE date_trunc('minute', hi) = m.minute) AS finished,
       (SELECT max(n) FROM counts c WHERE c.minute = m.minute) AS peak_requests
FROM m
"""
