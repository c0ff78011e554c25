"""Data-quality reports on the raw log and the inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.status import is_listed
from netpulse.functions.timefmt import seconds_between

LOG_COLUMNS = ["log_id", "device_id", "timestamp", "status", "received_at"]


def dimension_violations(devices: DataFrame) -> DataFrame:
    """One row per (device_id, violation): null_key, duplicate_key, null_model, null_location.

    One grouped pass over the inventory, then the counts are unpivoted with ``stack``.
    """
    per_id = devices.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("device_model").isNull()).alias("null_models"),
        F.count_if(F.col("location").isNull()).alias("null_locations"),
    )
    keyed = F.col("device_id").isNotNull()
    def entry(name: str, count):
        return F.struct(F.lit(name).alias("violation"), count.cast("bigint").alias("row_count"))

    candidates = per_id.select(
        "device_id",
        F.explode(
            F.array(
                entry("null_key", F.when(~keyed, F.col("rows"))),
                entry("duplicate_key", F.when(keyed & (F.col("rows") >= 2), F.col("rows"))),
                entry("null_model", F.when(keyed & (F.col("null_models") > 0), F.col("null_models"))),
                entry("null_location", F.when(keyed & (F.col("null_locations") > 0), F.col("null_locations"))),
            )
        ).alias("v"),
    )
    return candidates.select(
        "device_id", F.col("v.violation").alias("violation"), F.col("v.row_count").cast("bigint").alias("row_count")
    ).where(F.col("row_count").isNotNull())


def duplicate_logs(logs: DataFrame) -> DataFrame:
    """Log ids with two or more rows, with the number of distinct versions among them."""
    row = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    grouped = logs.where(F.col("log_id").isNotNull()).groupBy("log_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("versions")
    )
    return grouped.where(F.col("row_count") >= 2).select(
        "log_id", "row_count", "versions", (F.col("versions") > 1).alias("conflicting")
    )


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """One row per log id, the latest received version; NULL-id rows kept once each.

    Ids are nearly unique, so the window groups are tiny; rows without an id skip the
    window and are only de-duplicated.
    """
    keyed = logs.where(F.col("log_id").isNotNull())
    w = Window.partitionBy("log_id").orderBy(
        F.col("received_at").desc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
        F.col("device_id").asc_nulls_last(),
    )
    newest = keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(*LOG_COLUMNS)
    unkeyed = logs.where(F.col("log_id").isNull()).select(*LOG_COLUMNS).distinct()
    return newest.unionByName(unkeyed)


def unlisted_statuses(logs: DataFrame) -> DataFrame:
    """Status values outside the vocabulary (NULL included), with rows and distinct devices."""
    odd = logs.where(F.col("status").isNull() | ~is_listed(F.col("status")))
    return odd.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices")
    )


def top_active_devices(logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` device ids with most log rows; the sort-and-limit plans as a top-k."""
    counts = logs.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    top = counts.orderBy(F.col("events").desc(), F.col("device_id").asc()).limit(n)
    # At most n rows reach this window, so a single ordered partition is bounded.
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("events").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "events")


def late_arrivals(logs: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Rows received more than ``lateness`` after the event they record."""
    delay = seconds_between(F.col("timestamp"), F.col("received_at"))
    late = logs.where(F.col("timestamp").isNotNull()).withColumn("delay_seconds", delay)
    return late.where(F.col("delay_seconds") > F.lit(lateness.total_seconds())).select(*LOG_COLUMNS, "delay_seconds")


# Test SQL (DuckDB dialect) used to test the jobs.
DIMENSION_VIOLATIONS_SQL = """
WITH g AS (
    SELECT device_id, count(*) AS n,
           count(*) FILTER (WHERE device_model IS NULL) AS nm,
           count(*) FILTER (WHERE location IS NULL) AS nl
    FROM device_info GROUP BY device_id
)
SELECT NULL::VARCHAR AS device_id, 'null_key' AS violation, n AS row_count FROM g WHERE device_id IS NULL
UNION ALL SELECT device_id, 'duplicate_key', n FROM g WHERE device_id IS NOT NULL AND n >= 2
UNION ALL SELECT device_id, 'null_model', nm FROM g WHERE device_id IS NOT NULL AND nm > 0
UNION ALL SELECT device_id, 'null_location', nl FROM g WHERE device_id IS NOT NULL AND nl > 0
"""

DUPLICATE_LOGS_SQL = """
WITH v AS (
    SELECT log_id, count(*) AS c FROM activity_log WHERE log_id IS NOT NULL
    GROUP BY log_id, device_id, timestamp, status, received_at
)
SELECT log_id, sum(c)::BIGINT AS row_count, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY log_id HAVING sum(c) >= 2
"""

DEDUPE_LOGS_SQL = """
WITH d AS (SELECT DISTINCT log_id, device_id, timestamp, status, received_at FROM activity_log)
SELECT log_id, device_id, timestamp, status, received_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY log_id ORDER BY received_at DESC NULLS LAST, status ASC NULLS LAST,
                                     timestamp ASC NULLS LAST, device_id ASC NULLS LAST) AS rn
    FROM d WHERE log_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT log_id, device_id, timestamp, status, received_at FROM d WHERE log_id IS NULL
"""

UNLISTED_STATUSES_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT device_id) AS devices
FROM activity_log WHERE status IS NULL OR status NOT IN ('online', 'offline', 'standby')
GROUP BY status
"""

TOP_ACTIVE_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id ASC) AS INTEGER) AS rank, device_id, events
FROM (SELECT device_id, count(*) AS events FROM activity_log WHERE device_id IS NOT NULL GROUP BY device_id)
ORDER BY rank LIMIT 20
"""

LATE_ARRIVALS_SQL = """
SELECT log_id, device_id, timestamp, status, received_at,
       (epoch_us(received_at) - epoch_us(timestamp)) / 1000000.0 AS delay_seconds
FROM activity_log
WHERE timestamp IS NOT NULL AND epoch_us(received_at) - epoch_us(timestamp) > 3600000000
"""
