"""Per-device status history: transitions, periods of unchanged status and uptime.

Ordering a device's whole history in one window would put a hot device's events into a
single task. Instead the history is cut into fixed time buckets per device. Rows are
ordered within a (device, bucket) window, and a small per-bucket table carries the state
across bucket edges: the last status of the previous bucket, and how many status changes
came before. That table has one row per device and bucket. The result equals a single
ordered pass over each device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timefmt import seconds_between, utc_hour
from netpulse.functions.vocabulary import STATUSES

DEFAULT_BUCKET_SECONDS = 3600


def status_reports(logs: DataFrame, statuses: Sequence[str] = STATUSES) -> DataFrame:
    """The log rows that tell a device's status at a time, copies included."""
    return logs.where(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("status").isin(list(statuses))
    ).select("device_id", "timestamp", "status")


def status_sequence(
    logs: DataFrame, statuses: Sequence[str] = STATUSES, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each clean row with its predecessor's status and the index of its status period.

    Columns: device_id, timestamp, status, prev_status (NULL for a device's first row),
    changed (the row starts a period), run (0-based period index within the device).
    Order within a device: timestamp, then status ascending.
    """
    # Statuses travel as their place in the alphabet: it sorts alike, and aggregates over numbers need no further sort.
    names = F.array(*[F.lit(s) for s in sorted(set(statuses))])
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    # One shuffle by (device, bucket) serves the ordered window and the join with the bucket table
    # below: both need rows clustered by these keys.
    rows = status_reports(logs, statuses).select(
        "device_id", "timestamp", F.array_position(names, F.col("status")).cast("int").alias("code"), bucket.alias("bucket")
    ).repartition("device_id", "bucket")
    w = Window.partitionBy("device_id", "bucket").orderBy("timestamp", "code")
    rows = rows.select(
        "*", F.lag("code").over(w).alias("local_prev"), F.lead("code").over(w).alias("local_next"),
        F.lag("timestamp").over(w).alias("prev_timestamp"),
    )
    local_change = F.col("local_prev").isNotNull() & (F.col("local_prev") != F.col("code"))
    up_to_here = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("local_changes", F.sum(local_change.cast("long")).over(up_to_here))

    edges = rows.groupBy("device_id", "bucket").agg(
        F.max(F.when(F.col("local_prev").isNull(), F.col("code"))).alias("first_code"),
        F.max(F.when(F.col("local_next").isNull(), F.col("code"))).alias("last_code"),
        F.max("local_changes").alias("inner_changes"),
    )
    wb = Window.partitionBy("device_id").orderBy("bucket")
    edges = edges.withColumn("carry_code", F.lag("last_code").over(wb))
    edge_change = F.col("carry_code").isNull() | (F.col("carry_code") != F.col("first_code"))
    edges = edges.withColumn("edge_change", edge_change.cast("long"))
    edges = edges.withColumn("bucket_changes", F.col("inner_changes") + F.col("edge_change"))
    edges = edges.withColumn(
        "changes_before",
        F.coalesce(F.sum("bucket_changes").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("device_id", "bucket", "carry_code", "edge_change", "changes_before")

    # Copies of a row follow it directly and change nothing, so they are left out only here.
    copy = F.col("prev_timestamp").eqNullSafe(F.col("timestamp")) & F.col("local_prev").eqNullSafe(F.col("code"))
    seq = rows.where(~copy).join(edges, ["device_id", "bucket"])
    prev = F.coalesce(F.col("local_prev"), F.col("carry_code"))
    changed = prev.isNull() | (prev != F.col("code"))
    # Periods are numbered by the changes up to and including this row, minus one: the
    # device's first row always counts as a change.
    run = F.col("changes_before") + F.col("edge_change") + F.col("local_changes") - F.lit(1)
    return seq.select(
        "device_id", "timestamp", F.element_at(names, F.col("code")).alias("status"),
        F.when(prev.isNotNull(), F.element_at(names, prev)).alias("prev_status"), changed.alias("changed"), run.alias("run"),
    )


def status_transition_counts(logs: DataFrame, **kw) -> DataFrame:
    seq = status_sequence(logs, **kw)
    moves = seq.where(F.col("prev_status").isNotNull() & F.col("changed"))
    return moves.groupBy(
        "device_id", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def flapping_devices(logs: DataFrame, threshold: int = 3, **kw) -> DataFrame:
    """Device hours with at least ``threshold`` status changes (by the later row's hour)."""
    seq = status_sequence(logs, **kw)
    moves = seq.where(F.col("prev_status").isNotNull() & F.col("changed"))
    per_hour = moves.groupBy("device_id", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if(F.col("status") == "offline").alias("offline_entries"),
    )
    return per_hour.where(F.col("transitions") >= threshold)


def _periods(seq: DataFrame) -> DataFrame:
    """One row per device and period. The row that starts a period also ends the one before."""
    no_time = F.lit(None).cast("timestamp")
    own = F.struct("run", "status", F.col("timestamp").alias("at"), no_time.alias("end"))
    before = F.struct((F.col("run") - 1).alias("run"), F.col("prev_status").alias("status"), no_time.alias("at"), F.col("timestamp").alias("end"))
    ends_one = F.col("changed") & F.col("prev_status").isNotNull()
    parts = seq.select("device_id", F.inline(F.when(ends_one, F.array(own, before)).otherwise(F.array(own))))
    return parts.groupBy("device_id", "run", "status").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_at"), F.count("at").alias("events"), F.min("end").alias("ended_at")
    )


def status_intervals(logs: DataFrame, **kw) -> DataFrame:
    """Maximal runs of unchanged status: start, end (next period's start) and event count.

    Periods are put together by (device, period) rather than by device, so a long history spreads over tasks.
    """
    return _periods(status_sequence(logs, **kw)).select("device_id", "status", "started_at", "ended_at", "events")


def open_outages(logs: DataFrame, devices: DataFrame, **kw) -> DataFrame:
    """Devices whose current status period is offline: since when, last report, and hours
    offline up to the newest timestamp of the whole log.

    The open period of each device is its last one (no next period); the inventory adds
    model and location (a device listed twice appears twice).
    """
    periods = _periods(status_sequence(logs, **kw))
    t_max = logs.agg(F.max("timestamp")).scalar()
    open_offline = periods.where(F.col("ended_at").isNull() & (F.col("status") == "offline"))
    hours = (F.unix_micros(t_max) - F.unix_micros(F.col("started_at"))) / F.lit(3_600_000_000.0)
    return open_offline.join(devices.select("device_id", "device_model", "location"), "device_id").select(
        "device_id", "device_model", "location",
        F.col("started_at").alias("offline_since"), F.col("last_at").alias("last_seen"),
        F.col("events").alias("reports"), hours.alias("hours_offline"),
    )


def uptime_share(logs: DataFrame, statuses: Sequence[str] = STATUSES, **kw) -> DataFrame:
    """Seconds spent in each status over closed periods, and the online share of the
    observed span (last minus first timestamp). Devices with one distinct time are omitted."""
    periods = _periods(status_sequence(logs, statuses, **kw))
    # Sum whole microseconds, then divide once: the result does not depend on summation order.
    micros = F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))
    sums = [
        (F.coalesce(F.sum(F.when(F.col("status") == s, micros)), F.lit(0)) / F.lit(1_000_000.0)).alias(f"{s}_seconds")
        for s in statuses
    ]
    per_device = periods.groupBy("device_id").agg(
        F.min("started_at").alias("first_ts"), F.max("last_at").alias("last_ts"), *sums
    )
    observed = seconds_between(F.col("first_ts"), F.col("last_ts"))
    out = per_device.withColumn("observed_seconds", observed).where(F.col("observed_seconds") > 0)
    return out.select(
        "device_id", "observed_seconds", *[f"{s}_seconds" for s in statuses],
        (F.col("online_seconds") / F.col("observed_seconds")).alias("online_share"),
    )


# Test SQL (DuckDB dialect) used to test the jobs: one ordered window per device.
STATUS_SEQUENCE_CTE = """
clean AS (
    SELECT DISTINCT device_id, timestamp, status FROM activity_log
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND status IN ('online', 'offline', 'standby')
),
seq AS (
    SELECT *, lag(status) OVER (PARTITION BY device_id ORDER BY timestamp, status) AS prev_status
    FROM clean
),
runs AS (
    SELECT *, sum(CASE WHEN prev_status IS NULL OR prev_status <> status THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY timestamp, status
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS run
    FROM seq
),
periods AS (
    SELECT device_id, run, min(status) AS status, min(timestamp) AS started_at,
           max(timestamp) AS last_at, count(*) AS events
    FROM runs GROUP BY device_id, run
),
closed AS (
    SELECT p.*, n.started_at AS ended_at FROM periods p
    LEFT JOIN periods n ON n.device_id = p.device_id AND n.run = p.run + 1
)"""

STATUS_TRANSITION_COUNTS_SQL = "WITH" + STATUS_SEQUENCE_CTE + """
SELECT device_id, prev_status AS from_status, status AS to_status, count(*) AS transitions
FROM seq WHERE prev_status IS NOT NULL AND prev_status <> status GROUP BY 1, 2, 3
"""

FLAPPING_DEVICES_SQL = "WITH" + STATUS_SEQUENCE_CTE + """
SELECT device_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS transitions, count(*) FILTER (WHERE status = 'offline') AS offline_entries
FROM seq WHERE prev_status IS NOT NULL AND prev_status <> status
GROUP BY 1, 2 HAVING count(*) >= 3
"""

STATUS_INTERVALS_SQL = "WITH" + STATUS_SEQUENCE_CTE + """
SELECT device_id, status, started_at, ended_at, events FROM closed
"""

UPTIME_SHARE_SQL = "WITH" + STATUS_SEQUENCE_CTE + """,
lens AS (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM closed),
dev AS (
    SELECT device_id, (epoch_us(max(last_at)) - epoch_us(min(started_at))) / 1000000.0 AS observed_seconds,
           CAST(coalesce(sum(micros) FILTER (WHERE status = 'online'), 0) AS BIGINT) / 1000000.0 AS online_seconds,
           CAST(coalesce(sum(micros) FILTER (WHERE status = 'offline'), 0) AS BIGINT) / 1000000.0 AS offline_seconds,
           CAST(coalesce(sum(micros) FILTER (WHERE status = 'standby'), 0) AS BIGINT) / 1000000.0 AS standby_seconds
    FROM lens GROUP BY device_id
)
SELECT device_id, observed_seconds, online_seconds, offline_seconds, standby_seconds,
       online_seconds / observed_seconds AS online_share
FROM dev WHERE observed_seconds > 0
"""

OPEN_OUTAGES_SQL = "WITH" + STATUS_SEQUENCE_CTE + """,
tmax AS (SELECT max(timestamp) AS t FROM activity_log)
SELECT c.device_id, d.device_model, d.location, c.started_at AS offline_since, c.last_at AS last_seen,
       c.events AS reports, (epoch_us(tmax.t) - epoch_us(c.started_at)) / 3600000000.0 AS hours_offline
FROM closed c JOIN device_info d ON c.device_id = d.device_id, tmax
WHERE c.ended_at IS NULL AND c.status = 'offline'
"""
