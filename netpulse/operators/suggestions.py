"""Device ids that users probably meant when they asked about one that doesn't exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.operators.enrich import inventory_ids
from netpulse.operators.insights import MISSING_DEVICE_REQUESTS_SQL


def _with_deletions(text: Column, letters: int) -> Column:
    """The text and every text that is left when up to ``letters`` of its characters are deleted."""
    every = last = F.array(text)
    for _ in range(letters):
        shorter = F.transform(last, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t)))))
        last = F.array_distinct(F.flatten(shorter))
        every = F.array_union(every, last)
    return every


def suggest_device_ids(missing: DataFrame, logs: DataFrame, devices: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each asked id that the inventory doesn't list, the most similar ids that have activity.

    ``missing`` is the result of ``missing_device_requests``. Ids are compared without regard to case. Two texts
    within ``max_distance`` edits become equal when at most as many characters are deleted from each, so an
    equi-join on such shortened texts finds all near ids. Only ids about as long as an asked one are shortened.
    """
    asked = missing.where(~F.col("in_inventory")).select("device_id", "questions", F.upper("device_id").alias("wanted"))
    lengths = asked.select(F.char_length("wanted").alias("n")).distinct()
    near_lengths = lengths.select(F.explode(F.sequence(F.col("n") - max_distance, F.col("n") + max_distance)).alias("n")).distinct()
    active = inventory_ids(devices).join(logs.select("device_id").distinct(), "device_id")
    known = active.select(F.col("device_id").alias("suggested_id"), F.upper("device_id").alias("written"))
    known = known.join(near_lengths, F.char_length("written") == F.col("n"), "left_semi")
    a = asked.select("*", F.explode(_with_deletions(F.col("wanted"), max_distance)).alias("short"))
    b = known.select("*", F.explode(_with_deletions(F.col("written"), max_distance)).alias("short"))
    # The rows of one id differ in the shortened text only and shrink to a fraction when they are shuffled.
    # By that size Spark would take one side for small and build a table of all its rows on the driver.
    pairs = a.hint("merge").join(b, "short").select("device_id", "questions", "suggested_id", F.levenshtein("wanted", "written").alias("distance")).distinct()
    near = pairs.where(F.col("distance") <= max_distance)
    least = near.groupBy("device_id").agg(F.min("distance").alias("distance"))
    return near.join(least, ["device_id", "distance"]).select("device_id", "suggested_id", "distance", "questions")


# Test SQL (DuckDB dialect): every asked id is compared with every candidate.
SUGGEST_DEVICE_IDS_SQL = f"""
WITH missing AS ({MISSING_DEVICE_REQUESTS_SQL}),
known AS (SELECT DISTINCT device_id FROM device_info WHERE device_id IN (SELECT device_id FROM activity_log WHERE device_id IS NOT NULL)),
pairs AS (
    SELECT m.device_id, k.device_id AS suggested_id, levenshtein(upper(m.device_id), upper(k.device_id)) AS distance, questions
    FROM missing m, known k WHERE NOT in_inventory
)
SELECT * FROM pairs p WHERE distance <= 2 AND distance = (SELECT min(distance) FROM pairs q WHERE q.device_id = p.device_id)
"""
