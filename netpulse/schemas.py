"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS = T.StringType(), T.TimestampType()

# Inventory of devices, as held in the operators' database.
DEVICE_INFO = T.StructType(
    [T.StructField("device_id", S), T.StructField("device_model", S), T.StructField("location", S)]
)

# The collector's CSV layout: four fields bound by position.
ACTIVITY_CSV = T.StructType(
    [
        T.StructField("log_id", S),
        T.StructField("device_id", S),
        T.StructField("timestamp", TS),
        T.StructField("status", S),
    ]
)

# The stored log, with the collector's arrival time.
ACTIVITY_LOG = T.StructType(ACTIVITY_CSV.fields + [T.StructField("received_at", TS)])

# Enriched activity: the log joined to the inventory.
DEVICE_ACTIVITY = T.StructType(
    [
        T.StructField("device_id", S),
        T.StructField("device_model", S),
        T.StructField("location", S),
        T.StructField("timestamp", TS),
        T.StructField("status", S),
    ]
)

LOG_FILES = T.StructType(
    [T.StructField("file_name", S), T.StructField("line_no", T.IntegerType()), T.StructField("line", S)]
)

QUESTIONS = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("message", S)])

CHUNK_LINES = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("seq", T.IntegerType()), T.StructField("line", S)]
)

CHUNK_ARRIVALS = T.StructType([*CHUNK_LINES.fields, T.StructField("arrived_at", TS)])

FRAMES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("text", S),
        T.StructField("error", S),
    ]
)

ACTIVITY_COLUMNS = [f.name for f in DEVICE_ACTIVITY.fields]
