"""Streams over the activity log: hourly counts, the device state table and incremental
enrichment. The log arrives as files in received_at order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse import schemas
from netpulse.functions.timefmt import utc_day, utc_hour
from netpulse.streaming.common import compact_versions, read_stream, run, start, write_batch_version


# --- hourly status counts ----------------------------------------------------------------

def hourly_status_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    late_path: str,
    checkpoint: str,
    max_delay: dt.timedelta = dt.timedelta(hours=3),
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Hourly (hour, status) counts of rows delivered at most ``max_delay`` after their event.

    Later rows go to ``late_path`` (a Parquet file sink). On-time rows are counted per
    (hour, status, device) in a stateful aggregation. Its watermark follows
    ``least(timestamp, received_at)``, which never runs ahead of arrival time, so a row dated
    in the future cannot push it past rows still to come. Rows arrive in received_at order,
    so no on-time row falls behind the watermark, and a group's state is dropped once the
    watermark passes its hour. Each micro-batch writes the updated groups as a versioned
    partition; ``read_hourly_status`` combines them.
    """
    logs = read_stream(spark, source, schemas.ACTIVITY_LOG, files_per_batch)
    valid = logs.where(F.col("timestamp").isNotNull() & F.col("status").isNotNull())
    late_cond = F.col("received_at") > F.col("timestamp") + F.lit(max_delay)
    late = valid.where(late_cond)
    on_time = valid.where(~late_cond).withColumn("event_time", F.least(F.col("timestamp"), F.col("received_at")))

    late_q = start(
        late.writeStream.format("parquet").option("path", late_path).outputMode("append"),
        f"{checkpoint}/late", once,
    )
    delay = f"{int(max_delay.total_seconds())} seconds"
    per_device = (
        on_time.withWatermark("event_time", delay)
        .groupBy(
            F.window("event_time", "1 hour").alias("w"), utc_hour(F.col("timestamp")).alias("hour"), "status", "device_id"
        )
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "hour", "status", "device_id", "events")
    )
    counts_q = start(
        per_device.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write_batch_version(batch, batch_id, out_path)
        ),
        f"{checkpoint}/counts", once,
    )
    run(late_q, once)
    run(counts_q, once)
    return read_hourly_status(spark, out_path)


def read_hourly_status(spark: SparkSession, path: str) -> DataFrame:
    """Final (hour, status) counts from the versioned group rows: each group keeps its newest
    version, then events are summed and devices counted once per hour and status."""
    # Most groups have one version, so summing up before the shuffle would only fill a task's memory.
    # With these keys, one shuffle serves both aggregations.
    rows = spark.read.parquet(path).repartition("hour", "status", "device_id")
    newest = rows.groupBy("window_start", "hour", "status", "device_id").agg(
        F.max_by("events", "batch").alias("events")
    )
    return newest.groupBy("hour", "status").agg(
        F.sum("events").alias("events"), F.count_distinct("device_id").alias("devices")
    )


# --- device state table ------------------------------------------------------------------

def device_state_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Upsert each device's newest status, first and last times and event count.

    A streaming aggregation keyed by device_id keeps the merged state in the checkpointed
    state store: counts add up, the first time is a minimum, and the newest row is a
    minimum over a recency key, so a late row never replaces newer state and arrival order
    does not matter. Each micro-batch writes the devices it changed as a versioned
    partition of ``out_path``; ``read_device_state`` keeps each device's newest version.
    """
    logs = read_stream(spark, source, schemas.ACTIVITY_LOG, files_per_batch)
    ts, status = F.col("timestamp"), F.col("status")
    recency = F.struct(
        ts.isNull().alias("k1"), F.coalesce(-F.unix_micros(ts), F.lit(0)).alias("k2"),
        status.isNull().alias("k3"), F.coalesce(status, F.lit("")).alias("k4"),
        ts.alias("timestamp"), status.alias("status"),
    )
    state = logs.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.min(recency).alias("newest"), F.min(ts).alias("first_timestamp"), F.count(F.lit(1)).alias("events")
    ).select(
        "device_id", F.col("newest.timestamp").alias("last_timestamp"), F.col("newest.status").alias("last_status"),
        "first_timestamp", "events",
    )
    q = start(
        state.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write_batch_version(batch, batch_id, out_path)
        ),
        checkpoint, once,
    )
    run(q, once)
    return read_device_state(spark, out_path)


def read_device_state(spark: SparkSession, path: str) -> DataFrame:
    """The state table: each device's newest version among the batch partitions."""
    # Shuffled first, since otherwise each task also sorts all versions that it reads from files.
    rows = spark.read.parquet(path).repartition("device_id")
    w = Window.partitionBy("device_id").orderBy(F.col("batch").desc())
    newest = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return newest.select("device_id", "last_timestamp", "last_status", "first_timestamp", "events")


def compact_device_state(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Write the merged state table (one row per device) to ``out_path`` and read it back."""
    compact_versions(spark.read.parquet(path), ["device_id"], out_path)
    return spark.read.parquet(out_path)


# --- incremental enrichment ----------------------------------------------------------------

def enrich_incremental(
    spark: SparkSession,
    source: str,
    devices: DataFrame,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Append each arriving batch of log files, joined to the inventory, to a table
    partitioned by event day.

    A stream-static inner join enriches each micro-batch. The Parquet file sink only adds
    files to the days a batch touches, late rows included. Its commit log and the query
    checkpoint record processed batches, so a rerun or restart adds nothing twice.
    """
    logs = read_stream(spark, source, schemas.ACTIVITY_LOG, files_per_batch)
    inv = devices.select("device_id", "device_model", "location")
    enriched = logs.select("device_id", "timestamp", "status").join(inv, "device_id").select(
        *schemas.ACTIVITY_COLUMNS, utc_day(F.col("timestamp")).alias("day")
    )
    q = start(
        enriched.writeStream.format("parquet").option("path", out_path).partitionBy("day").outputMode("append"),
        checkpoint, once,
    )
    run(q, once)
    return read_enriched_days(spark, out_path)


def read_enriched_days(spark: SparkSession, path: str) -> DataFrame:
    """The incremental table; the file sink's log lists only committed files."""
    table = spark.read.parquet(path)
    return table.select(*schemas.ACTIVITY_COLUMNS, F.col("day").cast("date").alias("day"))


# Test SQL (DuckDB dialect) for the final content of the streamed tables.
HOURLY_STATUS_STREAM_SQL = """
SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, status,
       count(*) AS events, count(DISTINCT device_id) AS devices
FROM activity_log
WHERE timestamp IS NOT NULL AND status IS NOT NULL
  AND epoch_us(received_at) - epoch_us(timestamp) <= 10800000000
GROUP BY 1, 2
"""

DEVICE_STATE_SQL = """
SELECT device_id, last_timestamp, last_status, first_timestamp, events FROM (
    SELECT device_id,
           first(timestamp ORDER BY timestamp DESC NULLS LAST, status ASC NULLS LAST) AS last_timestamp,
           first(status ORDER BY timestamp DESC NULLS LAST, status ASC NULLS LAST) AS last_status,
           min(timestamp) AS first_timestamp, count(*) AS events
    FROM activity_log WHERE device_id IS NOT NULL GROUP BY device_id)
"""

ENRICH_INCREMENTAL_SQL = """
SELECT d.device_id, d.device_model, d.location, a.timestamp, a.status,
       CAST(a.timestamp AT TIME ZONE 'UTC' AS DATE) AS day
FROM activity_log a JOIN device_info d ON a.device_id = d.device_id
"""
