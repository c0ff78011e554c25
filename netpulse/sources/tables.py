"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table. With a schema only its columns are scanned (pruned at the reader)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the newest version of the table at ``path``.

    A version is a folder of its own, complete once Spark has marked it with ``_SUCCESS``. A run
    that fails leaves an unmarked folder that readers pass over, so earlier versions stay as they
    are. Old versions are kept until the table's owner deletes them.
    """
    df.write.parquet(os.path.join(path, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))


def newest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of a table."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "version-*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(str(status.getPath().getParent().toString()) for status in found or [])
    if not folders:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return folders[-1]
