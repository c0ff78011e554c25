"""Outages of several devices at once: peaks per location, and devices that fail together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timefmt import seconds_between, utc_day, utc_hour
from netpulse.operators.generation import materialise
from netpulse.operators.retrieval import _retrieval_cte
from netpulse.operators.timeline import STATUS_SEQUENCE_CTE, status_intervals, status_reports, status_sequence

# From so many failures on, devices are compared as rows of a matrix, in blocks of at most about so many devices and failures.
OFTEN = 128
BLOCK_DEVICES = 4_096
BLOCK_FAILURES = 4_000_000
FAILURES_PER_TASK = 50_000

PAIRS = "device_a string, device_b string, together bigint, failures_a bigint, failures_b bigint"


def location_outage_peaks(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """The most devices of each location that were offline at the same moment of each day, and when.

    Outages are swept in time: each adds one device at its start and takes it away at its end. The sums
    run within an hour of a location and go on from the hours before, which a small table of one row per
    location and hour carries over. Status changes find their location by device and day, as a device has
    reported on each day it changed. So neither a large location nor a busy device lands in one task.
    Days have a row if one of the location's devices reported on them.
    """
    places = devices.where("device_id IS NOT NULL AND location IS NOT NULL").select("device_id", "location").distinct()
    reports = status_reports(logs).select("device_id", utc_day(F.col("timestamp")).alias("day")).distinct().join(places, "device_id")
    days = reports.select("location", "day").distinct()
    sizes = reports.groupBy("location").agg(F.count_distinct("device_id").alias("devices"))

    moves = status_sequence(logs).where("changed AND (status = 'offline' OR prev_status = 'offline')").select(
        "device_id", utc_day(F.col("timestamp")).alias("day"), F.col("timestamp").alias("at"), F.when(F.col("status") == "offline", 1).otherwise(-1).alias("change")
    )
    changes = moves.join(reports, ["device_id", "day"]).select("location", "at", "change")
    # Every reported day has a moment at midnight, where devices still offline from before count.
    midnights = days.select("location", F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("change"))
    moments = changes.union(midnights).groupBy("location", "at").agg(F.sum("change").alias("change")).withColumn("hour", utc_hour(F.col("at")))
    earlier = Window.partitionBy("location").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("location", "hour").agg(F.sum("change").alias("total"))
    before = hours.select("location", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    running = F.sum("change").over(Window.partitionBy("location", "hour").orderBy("at"))
    offline = moments.withColumn("running", running).join(before, ["location", "hour"]).select(
        "location", utc_day(F.col("at")).alias("day"), (F.col("before") + F.col("running")).alias("offline"), (-F.unix_micros("at")).alias("earliness")
    )
    peaks = offline.groupBy("location", "day").agg(F.max(F.struct("offline", "earliness")).alias("peak"))
    return peaks.join(days, ["location", "day"], "left_semi").join(sizes, "location").select(
        "location", "day", F.col("peak.offline").alias("offline_devices"),
        F.when(F.col("peak.offline") > 0, F.timestamp_micros(-F.col("peak.earliness"))).alias("peak_at"), "devices",
    )


def devices_failing_together(logs: DataFrame, min_together: int = 3, min_share: float = 0.5, minutes: int = 15) -> DataFrame:
    """Pairs of devices that go offline in the same quarter hours, at least ``min_together`` times and in ``min_share`` of each one's failures.

    Comparing all devices that fail in one quarter hour would take a number of pairs that grows with the square
    of the log. Devices with fewer than ``OFTEN`` failures are compared only if they share three quarter hours out
    of a choice that every listed pair has to meet in; chance rarely brings two devices together so often. The few
    others fail together by chance as well, so they are compared as rows of a matrix, block by block.
    """
    min_together = max(1, min_together)
    quarter = F.floor(F.unix_micros("timestamp") / (minutes * 60_000_000))
    moves = status_sequence(logs).where("changed AND prev_status IS NOT NULL AND status = 'offline'")
    fails = materialise(moves.select("device_id", quarter.alias("quarter")).distinct(), "failures")
    sizes = fails.groupBy("quarter").agg(F.count("*").alias("size"))
    # One row per device with all its failures: at most one for each quarter hour of the log.
    by_rarity = F.sort_array(F.collect_list(F.struct("size", "quarter")))
    histories = fails.join(sizes, "quarter").groupBy("device_id").agg(by_rarity.alias("failures")).select(
        "device_id", F.col("failures.quarter").alias("quarters"), F.size("failures").cast("long").alias("n")
    )
    histories = materialise(histories.where(F.col("n") >= min_together), "failure-histories")
    return _rarely_failing_pairs(histories, min_together, min_share).union(_often_failing_pairs(histories, min_together, min_share))


def _rarely_failing_pairs(histories: DataFrame, min_together: int, min_share: float) -> DataFrame:
    """The pairs of devices that both have fewer than ``OFTEN`` failures."""
    pairs = _meetings(histories, min_together, min_share).distinct()
    for x in "ab":
        pairs = pairs.join(histories.select(F.col("device_id").alias(f"device_{x}"), F.col("quarters").alias(f"quarters_{x}"), F.col("n").alias(f"failures_{x}")), f"device_{x}")
    pairs = pairs.withColumn("together", F.size(F.array_intersect("quarters_a", "quarters_b")).cast("long"))
    enough = (F.col("together") >= min_together) & (F.col("together") >= min_share * F.greatest("failures_a", "failures_b"))
    return pairs.where(enough).select("device_a", "device_b", "together", "failures_a", "failures_b")


def _meetings(histories: DataFrame, min_together: int, min_share: float) -> DataFrame:
    """Pairs of rarely failing devices to compare, once or more: all that are to be listed, and few others.

    A pair has to share k quarter hours, which follows from the larger number of failures. With n failures, the
    first n - k + m by rarity then hold m shared ones. They are dealt out to g groups by hash, and with
    m = 2 g + 1 one group gets three of them. So devices meet in a set of three from one group, and the number
    of such sets grows in proportion to n. Where fewer than three have to be shared, the sets are smaller.
    """
    together = min(3, max(1, min_together))
    sizes = []
    for low in (2**i for i in range(OFTEN.bit_length() - 1)):
        groups = max(1, max(min_together, math.ceil(min_share * low - 1e-9)) // 4)
        sizes.append(F.struct(F.lit(low).alias("low"), F.lit(groups).alias("groups"), F.lit((together - 1) * groups + 1).alias("shared")))
    # Each failure becomes about ten sets, so small files are split before.
    failures = histories.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    spread = histories.where(F.col("n") < OFTEN).repartition(1 + failures // FAILURES_PER_TASK)
    # A device has a part for each range, from low to twice low, that the larger number of failures of a pair can be in.
    parts = spread.select("device_id", "n", "quarters", F.inline(F.array(*sizes))).where(F.col("n") < 2 * F.col("low"))
    needed = F.greatest(F.lit(min_together), F.ceil(F.greatest("n", "low") * min_share - 1e-9))
    parts = parts.withColumn("needed", needed.cast("int")).where(F.col("n") >= F.col("needed"))
    chosen = F.slice("quarters", F.lit(1), (F.col("n") - F.col("needed") + F.col("shared")).cast("int"))
    parts = parts.select("device_id", "n", "low", "groups", chosen.alias("chosen"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    rest = F.filter("chosen", lambda q: F.pmod(F.xxhash64(q), F.col("groups")) == F.col("group"))
    sets = parts.select("device_id", "n", "low", rest.alias("rest"), F.xxhash64("low").alias("met"))
    for _ in range(together):
        sets = sets.select("device_id", "n", "low", "met", "rest", F.posexplode("rest").alias("at", "quarter")).select(
            "device_id", "n", "low", F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), F.xxhash64("met", "quarter").alias("met")
        )
    a, b = (sets.select("met", "low", F.col("device_id").alias(f"device_{x}"), F.col("n").alias(f"failures_{x}")) for x in "ab")
    alike = (F.col("failures_a") >= min_share * F.col("failures_b")) & (F.col("failures_b") >= min_share * F.col("failures_a"))
    in_range = F.greatest("failures_a", "failures_b") >= F.col("low")
    # The sets are far larger than the table they come from, so they must never be broadcast by its size.
    return a.join(b.hint("merge"), ["met", "low"]).where((F.col("device_a") < F.col("device_b")) & alike & in_range).select("device_a", "device_b")


def _often_failing_pairs(histories: DataFrame, min_together: int, min_share: float) -> DataFrame:
    """The pairs in which one device or both have at least ``OFTEN`` failures.

    Devices are dealt out to blocks of bounded size, and each task compares two blocks.
    """
    many = histories.where(F.col("n") >= min_share * OFTEN)
    devices, failures = many.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = max(1, math.ceil(devices / BLOCK_DEVICES), math.ceil(failures / BLOCK_FAILURES))
    dealt = many.withColumn("block", F.pmod(F.xxhash64("device_id"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("device_id", "quarters", "n", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    return dealt.groupBy("left", "right").applyInArrow(_compare_blocks(min_together, min_share), PAIRS)


def _compare_blocks(min_together: int, min_share: float):
    often, width = OFTEN, 2_048

    def compare(key, table):
        import numpy as np
        import pyarrow as pa

        table = table.sort_by("device_id").combine_chunks()
        n, block = table["n"].to_numpy(), table["block"].to_numpy()
        left, right = (np.flatnonzero(block == side.as_py()) for side in key)
        quarters = pa.concat_arrays(table["quarters"].chunks).flatten().to_numpy()
        _, column = np.unique(quarters, return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column = np.repeat(np.arange(len(n)), n)[order], column[order]
        together = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(column[-1]) + 1, width):
            part = slice(*np.searchsorted(column, (start, start + width)))
            failed = np.zeros((len(n), width), np.float32)
            failed[row[part], column[part] - start] = 1
            together += failed[left] @ failed[right].T
        enough = (together >= min_together) & (together >= min_share * n[left, None]) & (together >= min_share * n[right])
        enough &= (n[left, None] >= often) | (n[right] >= often)
        if key[0] == key[1]:
            enough = np.triu(enough, 1)
        x, y = np.nonzero(enough)
        # Rows are sorted by device id, so the smaller row is the smaller id.
        a, b = np.minimum(left[x], right[y]), np.maximum(left[x], right[y])
        names = table["device_id"]
        return pa.table({
            "device_a": names.take(pa.array(a)), "device_b": names.take(pa.array(b)), "together": together[x, y].astype(np.int64), "failures_a": n[a], "failures_b": n[b],
        })

    return compare


def outage_questions(parsed: DataFrame, arrivals: DataFrame, logs: DataFrame) -> DataFrame:
    """Outages during which users asked about the device, how often, and how soon after the start.

    A question counts as asked when the first chunk of its answer arrived. Outages are matched through the
    hours that they cover, so a device with a long history is spread over tasks.
    """
    hour_micros = 3_600_000_000
    asked = arrivals.groupBy(F.col("request_id").alias("question_id")).agg(F.min("arrived_at").alias("asked_at"))
    named = parsed.where("device_id IS NOT NULL").select("question_id", "device_id").distinct().join(asked, "question_id")
    named = named.withColumn("hour", F.floor(F.unix_micros("asked_at") / hour_micros))
    # An outage that still lasts is followed up to the last question.
    last = named.agg(F.max("asked_at")).first()[0]
    start, end = F.col("started_at"), F.least(F.coalesce("ended_at", F.lit(last)), F.lit(last))
    covered = F.sequence(F.floor(F.unix_micros(start) / hour_micros), F.floor(F.unix_micros(end) / hour_micros))
    outages = status_intervals(logs).where("status = 'offline'").where(start <= end).select("device_id", "started_at", "ended_at", F.explode(covered).alias("hour"))
    during = (F.col("started_at") <= F.col("asked_at")) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("asked_at")))
    found = named.join(outages, ["device_id", "hour"]).where(during).groupBy("device_id", "started_at", "ended_at").agg(
        F.count_distinct("question_id").alias("questions"), F.min("asked_at").alias("first_asked_at")
    )
    return found.withColumn("noticed_after_seconds", seconds_between(F.col("started_at"), F.col("first_asked_at")))


# Test SQL (DuckDB dialect): counts at every moment at which an outage starts or a day begins, and all pairs.
LOCATION_OUTAGE_PEAKS_SQL = "WITH" + STATUS_SEQUENCE_CTE + """,
places AS (SELECT DISTINCT device_id, location FROM device_info WHERE device_id IS NOT NULL AND location IS NOT NULL),
reports AS (SELECT location, device_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM clean JOIN places USING (device_id)),
days AS (SELECT DISTINCT location, day FROM reports),
outages AS (SELECT location, device_id, started_at, ended_at FROM closed JOIN places USING (device_id) WHERE status = 'offline'),
moments AS (
    SELECT location, started_at AS moment FROM outages
    UNION SELECT location, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' FROM days
),
counts AS (
    SELECT m.location, m.moment, count(DISTINCT o.device_id) AS offline
    FROM moments m LEFT JOIN outages o
      ON o.location = m.location AND o.started_at <= m.moment AND (o.ended_at IS NULL OR o.ended_at > m.moment)
    GROUP BY 1, 2
),
peaks AS (
    SELECT location, CAST(moment AT TIME ZONE 'UTC' AS DATE) AS day, max(offline) AS offline_devices,
           first(moment ORDER BY offline DESC, moment) AS peak_at
    FROM counts GROUP BY 1, 2
)
SELECT location, day, offline_devices, CASE WHEN offline_devices > 0 THEN peak_at END AS peak_at,
       (SELECT count(DISTINCT device_id) FROM reports r WHERE r.location = p.location) AS devices
FROM peaks p JOIN days USING (location, day)
"""

DEVICES_FAILING_TOGETHER_SQL = "WITH" + STATUS_SEQUENCE_CTE + """,
fails AS (
    SELECT DISTINCT device_id, epoch_us(timestamp) // 900000000 AS quarter FROM seq
    WHERE prev_status <> status AND status = 'offline'
),
totals AS (SELECT device_id, count(*) AS n FROM fails GROUP BY 1),
pairs AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS together
    FROM fails a JOIN fails b ON a.quarter = b.quarter AND a.device_id < b.device_id GROUP BY 1, 2
)
SELECT device_a, device_b, together, a.n AS failures_a, b.n AS failures_b
FROM pairs JOIN totals a ON a.device_id = device_a JOIN totals b ON b.device_id = device_b
WHERE together >= 3 AND together >= 0.5 * a.n AND together >= 0.5 * b.n
"""

OUTAGE_QUESTIONS_SQL = _retrieval_cte() + "," + STATUS_SEQUENCE_CTE + """,
asked AS (SELECT request_id AS question_id, min(arrived_at) AS asked_at FROM chunk_arrivals GROUP BY 1),
named AS (SELECT DISTINCT question_id, device_id, asked_at FROM parsed JOIN asked USING (question_id) WHERE device_id IS NOT NULL)
SELECT c.device_id, started_at, ended_at, count(DISTINCT question_id) AS questions, min(asked_at) AS first_asked_at,
       (epoch_us(min(asked_at)) - epoch_us(started_at)) / 1e6 AS noticed_after_seconds
FROM closed c JOIN named n ON n.device_id = c.device_id AND started_at <= asked_at AND (ended_at IS NULL OR ended_at > asked_at)
WHERE c.status = 'offline' GROUP BY 1, 2, 3
"""
