"""Parameterised lookups on the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.text import contains_pattern
from netpulse.schemas import ACTIVITY_COLUMNS


def lookup_activity(
    activity: DataFrame,
    column: str | None = None,
    value: str | None = None,
    like: bool = False,
    limit: int | None = None,
    order_column: str | None = None,
    descending: bool = True,
) -> DataFrame:
    """Optional filter, optional sort, optional limit, as one lazy plan.

    An empty value skips the filter; an unknown filter column raises; an unknown sort column
    leaves the rows unordered; a limit of 0 or None keeps every row. Equality and literal
    LIKE filters are pushed to the Parquet scan; sort plus limit plans as a top-k.
    """
    df = activity.select(*ACTIVITY_COLUMNS)
    if column and value:
        if column not in df.columns:
            raise ValueError(f"unknown filter column: {column}")
        target = F.col(column)
        df = df.where(target.like(f"%{value}%") if like else target == F.lit(value))
    if order_column and order_column in df.columns:
        key = F.col(order_column)
        df = df.orderBy(key.desc_nulls_last() if descending else key.asc_nulls_first())
    if limit:
        df = df.limit(limit)
    return df


def model_search(activity: DataFrame, term: str, case_sensitive: bool = True) -> DataFrame:
    """Rows whose device_model matches LIKE '%term%' ('_' and '%' are wildcards, backslash
    escapes); with ``case_sensitive=False`` both sides are lower-cased first."""
    model = F.col("device_model")
    pattern = contains_pattern(F.lit(term))
    cond = F.like(model, pattern) if case_sensitive else F.like(F.lower(model), F.lower(pattern))
    return activity.where(cond).select(*ACTIVITY_COLUMNS)


# Test SQL (DuckDB dialect): the model search for the term 'Router', case-sensitive.
MODEL_SEARCH_ROUTER_SQL = """
SELECT d.device_id, d.device_model, d.location, a.timestamp, a.status
FROM activity_log a JOIN device_info d ON a.device_id = d.device_id
WHERE d.device_model LIKE '%Router%'
"""

# The lookup of every offline event (no limit), as test SQL.
LOOKUP_OFFLINE_SQL = """
SELECT d.device_id, d.device_model, d.location, a.timestamp, a.status
FROM activity_log a JOIN device_info d ON a.device_id = d.device_id
WHERE a.status = 'offline'
"""
