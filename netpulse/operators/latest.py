"""Newest activity per device.

A device's newest enriched rows are always among its newest raw log rows (ordered by time,
then status), because the inventory columns only break ties between rows that share time and
status. So the raw log is cut to the top ``k`` rows per device first. Spark plans
``row_number() <= k`` as a partial WindowGroupLimit before the shuffle, so each map task
ships at most ``k`` rows per device and a hot device never lands whole in one task. All
later work runs on this per-device table, whose size grows with devices, not events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.ordering import log_recency_order, recency_order
from netpulse.operators.enrich import ENRICHED_ROWS_CTE
from netpulse.schemas import ACTIVITY_COLUMNS


def newest_log_rows(logs: DataFrame, k: int) -> DataFrame:
    """The ``k`` newest raw log rows of each device (timestamp desc NULLS LAST, status asc)."""
    w = Window.partitionBy("device_id").orderBy(*log_recency_order())
    return (
        logs.where(F.col("device_id").isNotNull())
        .select("device_id", "timestamp", "status")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= k)
        .drop("_n")
    )


def newest_enriched_rows(logs: DataFrame, devices: DataFrame, k: int) -> DataFrame:
    """Joined rows from each device's ``k`` newest log rows; holds every device's top ``k``
    enriched rows in the full recency order."""
    recent = newest_log_rows(logs, k)
    inv = devices.select("device_id", "device_model", "location")
    return recent.join(inv, "device_id").select(*ACTIVITY_COLUMNS)


def first_per_device(rows: DataFrame, order: list[Column] | None = None) -> DataFrame:
    w = Window.partitionBy("device_id").orderBy(*(order or recency_order()))
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def latest_status(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Each device's newest enriched row: timestamp desc NULLS LAST, then status, model and
    location ascending NULLS LAST."""
    return first_per_device(newest_enriched_rows(logs, devices, 1)).select(*ACTIVITY_COLUMNS)


def status_as_of(logs: DataFrame, devices: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Each device's newest enriched row at or before ``as_of`` (a time or a scalar column);
    a literal time reaches the Parquet scan as a pushed predicate."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    bounded = logs.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= bound))
    return latest_status(bounded, devices)


def currently_online_devices(logs: DataFrame, devices: DataFrame) -> DataFrame:
    latest = latest_status(logs, devices)
    return latest.where(F.col("status") == "online").select(
        "device_id", "device_model", "location", F.col("timestamp").alias("last_seen")
    )


def current_status_by_location(logs: DataFrame, devices: DataFrame) -> DataFrame:
    latest = latest_status(logs, devices)
    return latest.groupBy("location", "status").agg(F.count(F.lit(1)).alias("devices"))


def stale_devices(logs: DataFrame, devices: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Devices whose last activity is more than ``gap_hours`` older than the newest activity
    of the whole log. The log maximum enters as a scalar subquery."""
    t_max = logs.agg(F.max("timestamp").alias("t_max")).scalar()
    per_device = logs.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("timestamp").alias("last_seen")
    )
    joined_ids = per_device.join(devices.select("device_id").distinct(), "device_id", "left_semi")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_hours * 3600.0))
    stale = F.col("last_seen").isNull() | (F.col("last_seen") < t_max - gap)
    hours = (F.unix_micros(t_max) - F.unix_micros(F.col("last_seen"))) / F.lit(3_600_000_000.0)
    return joined_ids.where(stale).select("device_id", "last_seen", hours.alias("hours_silent"))


# Test SQL (DuckDB dialect) used to test the jobs: a full window over every joined row.
LATEST_ROWS_CTE = ENRICHED_ROWS_CTE + """,
latest AS (
    SELECT device_id, device_model, location, timestamp, status FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id
            ORDER BY timestamp DESC NULLS LAST, status ASC NULLS LAST,
                     device_model ASC NULLS LAST, location ASC NULLS LAST) AS rn
        FROM joined) WHERE rn = 1
)"""

LATEST_STATUS_SQL = "WITH" + LATEST_ROWS_CTE + "\nSELECT * FROM latest"

CURRENTLY_ONLINE_DEVICES_SQL = "WITH" + LATEST_ROWS_CTE + """
SELECT device_id, device_model, location, timestamp AS last_seen FROM latest WHERE status = 'online'
"""

CURRENT_STATUS_BY_LOCATION_SQL = "WITH" + LATEST_ROWS_CTE + """
SELECT location, status, count(*) AS devices FROM latest GROUP BY location, status
"""

STALE_DEVICES_SQL = "WITH" + ENRICHED_ROWS_CTE + """,
tmax AS (SELECT max(timestamp) AS t FROM activity_log),
seen AS (SELECT device_id, max(timestamp) AS last_seen FROM joined GROUP BY device_id)
SELECT s.device_id, s.last_seen,
       (epoch_us(tmax.t) - epoch_us(s.last_seen)) / 3600000000.0 AS hours_silent
FROM seen s, tmax
WHERE s.last_seen IS NULL OR s.last_seen < tmax.t - INTERVAL 24 HOUR
"""

# Status as of the midpoint of the log's time range (the job's default moment).
STATUS_AS_OF_MIDPOINT_SQL = "WITH" + ENRICHED_ROWS_CTE + """,
bound AS (
    SELECT make_timestamp(CAST((epoch_us(min(timestamp)) + epoch_us(max(timestamp))) // 2 AS BIGINT))
           AT TIME ZONE 'UTC' AS as_of
    FROM activity_log
),
ranked AS (
    SELECT j.*, row_number() OVER (
        PARTITION BY j.device_id
        ORDER BY j.timestamp DESC, j.status ASC NULLS LAST, j.device_model ASC NULLS LAST,
                 j.location ASC NULLS LAST) AS rn
    FROM joined j, bound b WHERE j.timestamp IS NOT NULL AND j.timestamp <= b.as_of
)
SELECT device_id, device_model, location, timestamp, status FROM ranked WHERE rn = 1
"""
