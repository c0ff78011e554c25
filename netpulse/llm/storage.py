"""Intermediate tables below the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.session import remove_run_folder, run_dir

# An id filter has this many bits, 8 MB, whatever the number of ids. They come in bitmaps of 32,768 bits.
FILTER_BITS, BITMAP_BITS = 2**26, 2**15

# Texts are long, so Python workers take fewer rows at a time than Spark's default of 10,000.
TEXTS_PER_BATCH = "1000"

Store = Callable[[DataFrame], DataFrame]


def bound_text_batches(df: DataFrame) -> None:
    """Keep the memory of Python workers small for jobs over whole texts in this session."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it as read back.

    Later steps start from the files, so neither a lost executor nor a second use computes
    ``df`` again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Like ``stored``, for tables that nothing reads after the block; they are deleted at its end."""
    path = run_dir(spark, name)
    numbers = count()

    def store(df: DataFrame) -> DataFrame:
        table = f"{path}/{next(numbers)}"
        df.write.parquet(table)
        return spark.read.schema(df.schema).parquet(table)

    try:
        yield store
    finally:
        remove_run_folder(spark, path)


def marked_rows(rows: DataFrame, row_id: Column, ids: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: false for rows whose id is certainly not among ``ids`` (one long column), else true.

    This spares most rows a shuffle before an exact join with ``ids``. The filter that is broadcast has
    a fixed size; with very many ids it lets more rows pass.
    """
    bit = F.pmod(F.xxhash64(row_id.cast("long")), F.lit(FILTER_BITS))
    own = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("long")), F.lit(FILTER_BITS))
    bitmaps = ids.select(own.alias("bit")).groupBy(F.floor(F.col("bit") / BITMAP_BITS).alias("__bitmap")).agg(
        F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("__bits")
    )
    at = bit % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bitmaps), F.floor(bit / BITMAP_BITS) == F.col("__bitmap"), "left")
    return joined.select(*(rows[c] for c in rows.columns), found.alias(mark))
