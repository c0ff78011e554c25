"""How long answers took to arrive, and whether they agree with the devices' status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.text import unicode_trim
from netpulse.functions.vocabulary import STATUSES
from netpulse.operators.chunks import classify_chunk_lines, gate_chunks


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def question_answer_latency(arrivals: DataFrame) -> DataFrame:
    """Per request: first and last arrival, the longest wait, and the time until text was visible.

    Of a chunk that arrived several times the first arrival counts. Text is visible once the chunk
    of the first text frame and all chunks before it have arrived. A request's chunks are bounded
    by the model's output length, so one window holds them.
    """
    first = F.min(F.struct("arrived_at", "line")).alias("first")
    rows = arrivals.groupBy("request_id", "seq").agg(first).select("request_id", "seq", "first.*")
    frames = gate_chunks(classify_chunk_lines(rows)).where(F.col("text").isNotNull())
    shown = frames.groupBy("request_id").agg(F.min("seq").alias("shown"))
    in_time = Window.partitionBy("request_id").orderBy("arrived_at", "seq")
    waits = rows.withColumn("wait", _seconds(F.lag("arrived_at").over(in_time), F.col("arrived_at"))).join(shown, "request_id", "left")
    visible = F.max(F.when(F.col("seq") <= F.col("shown"), F.col("arrived_at")))
    times = waits.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("chunks"), F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"),
        F.coalesce(F.max("wait"), F.lit(0.0)).alias("longest_wait_seconds"), visible.alias("visible_at"),
    )
    return times.select(
        "request_id", "chunks", "first_at", "last_at", _seconds(F.col("first_at"), F.col("last_at")).alias("total_seconds"),
        "longest_wait_seconds", _seconds(F.col("first_at"), F.col("visible_at")).alias("first_text_seconds"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def check_stored_answers(found: DataFrame, answers: DataFrame) -> DataFrame:
    """Compare answers about single devices with the devices' newest status.

    ``found`` is the result of ``retrieve_by_id`` and ``answers`` that of ``assemble_answers``.
    An answer is ``silent`` if it names no status, ``agrees`` if it names only the device's,
    ``mixed`` if it names others too, and ``contradicts`` if it names only others.
    """
    rows = found.where("found").join(answers.withColumnRenamed("request_id", "question_id"), "question_id")
    answer, status = _ascii_lower(F.col("answer")), _ascii_lower(unicode_trim(F.col("status")))
    named = F.array_compact(F.array(*(F.when(F.contains(answer, F.lit(s)), F.lit(s)) for s in STATUSES)))
    own = F.coalesce(F.array_contains(named, status), F.lit(False))
    verdict = (
        F.when(F.size(named) == 0, "silent").when(own & (F.size(named) == 1), "agrees").when(own, "mixed").otherwise("contradicts")
    )
    return rows.select("question_id", "device_id", "status", verdict.alias("verdict"))
