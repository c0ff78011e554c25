"""Sort orders shared by the lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recency_order(with_device: bool = False) -> list[Column]:
    """Newest first: timestamp descending with NULL last, then the remaining columns
    ascending with NULL last, so that every row of a device has a total order."""
    cols = [F.col("timestamp").desc_nulls_last()]
    if with_device:
        cols.append(F.col("device_id").asc_nulls_last())
    cols += [F.col(c).asc_nulls_last() for c in ("status", "device_model", "location")]
    return cols


def log_recency_order() -> list[Column]:
    """Recency order restricted to the columns of the raw log."""
    return [F.col("timestamp").desc_nulls_last(), F.col("status").asc_nulls_last()]
