"""Outages and activity patterns on logs made up so that each has something to find."""

import datetime as dt
import os
import random
import re
from itertools import combinations

import pytest

from netpulse import schemas
from netpulse.operators import outages, suggestions, timeline
from tests.duck import rows_of_spark

START = dt.datetime(2025, 6, 1)


def _log(spark, rows):
    return spark.createDataFrame([(f"L{i}", device, at, status, at) for i, (device, at, status) in enumerate(rows)], schemas.ACTIVITY_LOG)


def test_pairs_that_fail_together_equal_all_pairs(spark):
    rng = random.Random(4)
    shared = {uplink: rng.sample(range(400), 12) for uplink in range(6)}
    fails = {}
    for device in range(60):
        fails[f"D{device:02}"] = {q for q in shared[device % 6] if rng.random() < 0.8} | set(rng.sample(range(400), rng.randrange(9))) | {50, 60}
    rows = [(d, START - dt.timedelta(hours=1), "online") for d in fails]
    for device, quarters in fails.items():
        for q in quarters:
            at = START + dt.timedelta(minutes=15 * q, seconds=rng.randrange(400))
            rows += [(device, at, "offline"), (device, at + dt.timedelta(seconds=300), "online")] * 2
    want = []
    for a, b in combinations(sorted(fails), 2):
        n = len(fails[a] & fails[b])
        if n >= 3 and 2 * n >= len(fails[a]) and 2 * n >= len(fails[b]):
            want.append((a, b, n, len(fails[a]), len(fails[b])))
    assert len(want) > 50 and rows_of_spark(outages.devices_failing_together(_log(spark, rows))) == want


@pytest.mark.parametrize("min_together, min_share", [(1, 0.5), (2, 0.3), (3, 0.5), (6, 0.0), (4, 1.0)])
def test_pairs_with_few_and_many_failures_equal_all_pairs(spark, monkeypatch, min_together, min_share):
    monkeypatch.setattr(outages, "OFTEN", 32)
    monkeypatch.setattr(outages, "BLOCK_DEVICES", 15)
    rng = random.Random(5)
    fails = {}
    for device in range(0, 90, 3):
        common = rng.sample(range(3_000), rng.choice([3, 6, 12, 28, 36, 70]))
        for i in range(3):
            fails[f"D{device + i:02}"] = {q for q in common if rng.random() < 0.8} | set(rng.sample(range(3_000), rng.randrange(1, 2 + len(common) // 3)))
    rows = [(d, START - dt.timedelta(hours=1), "online") for d in fails]
    for device, quarters in fails.items():
        for q in quarters:
            at = START + dt.timedelta(minutes=15 * q)
            rows += [(device, at, "offline"), (device, at + dt.timedelta(seconds=300), "online")]
    want = []
    for a, b in combinations(sorted(fails), 2):
        n = len(fails[a] & fails[b])
        if n >= min_together and n >= min_share * max(len(fails[a]), len(fails[b])):
            want.append((a, b, n, len(fails[a]), len(fails[b])))
    assert (want or min_share == 1) and rows_of_spark(outages.devices_failing_together(_log(spark, rows), min_together, min_share)) == want


def test_devices_that_meet_by_chance_are_not_compared(spark):
    rng = random.Random(6)
    fails = [(f"D{i}", rng.sample(range(2_700), rng.randrange(4, 60))) for i in range(600)]
    met = outages._meetings(spark.createDataFrame([(d, q, len(q)) for d, q in fails], "device_id string, quarters array<bigint>, n bigint"), 3, 0.5).distinct().count()
    together = sum(not set(a).isdisjoint(b) for (_, a), (_, b) in combinations(fails, 2))
    assert together > 30_000 and met < together / 100


def test_outages_of_a_busy_device_find_their_location_day_by_day(spark):
    rows = [("A", START + dt.timedelta(hours=h), "offline" if h % 2 else "online") for h in range(96)]
    rows += [("B", START + dt.timedelta(hours=5), "offline"), ("B", START + dt.timedelta(hours=5), "online")]
    devices = spark.createDataFrame([(d, "m", "x") for d in "AB"], schemas.DEVICE_INFO)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        peaks = outages.location_outage_peaks(_log(spark, rows), devices)
        joins = re.findall(r"SortMergeJoin \[(.*?)\]", peaks._jdf.queryExecution().executedPlan().toString())
        found = rows_of_spark(peaks)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any("device_id" in keys and "day" in keys for keys in joins)
    assert found == [("x", (START + dt.timedelta(days=i)).date(), 1, START + dt.timedelta(days=i, hours=1), 2) for i in range(4)]


def test_outages_go_on_over_midnight(spark):
    night = START + dt.timedelta(hours=23)
    rows = [("A", night, "offline"), ("B", night, "offline"), ("B", night + dt.timedelta(hours=1), "online"), ("A", START + dt.timedelta(days=2, hours=5), "online"), ("C", START + dt.timedelta(days=1, hours=9), "online")]
    devices = spark.createDataFrame([(d, "m", place) for d, place in (("A", "x"), ("A", "x"), ("B", "x"), ("C", "x"), ("A", "y"), ("C", None))], schemas.DEVICE_INFO)
    day = [(START + dt.timedelta(days=i)).date() for i in range(3)]
    midnight = [START + dt.timedelta(days=i) for i in range(3)]
    assert rows_of_spark(outages.location_outage_peaks(_log(spark, rows), devices)) == [
        ("x", day[0], 2, night, 3), ("x", day[1], 1, midnight[1], 3), ("x", day[2], 1, midnight[2], 3), ("y", day[0], 1, night, 1), ("y", day[2], 1, midnight[2], 1),
    ]


def test_near_ids_are_suggested(spark):
    missing = spark.createDataFrame([("RTR-A1B-001", 3, False), ("SWICH9", 1, False), ("X", 1, False), ("KNOWN1", 9, True)], "device_id string, questions bigint, in_inventory boolean")
    known = ["rtr-a1b-010", "RTR-A1B-002", "RTR-A1B-01", "SWITCH9", "SWITCH99", "ÄÖ", "KNOWN2", "RTR-A1B-0011 "]
    devices = spark.createDataFrame([(d, "m", "x") for d in known * 2 + ["silent"]], schemas.DEVICE_INFO)
    found = suggestions.suggest_device_ids(missing, _log(spark, [(d, START, "online") for d in known]), devices)
    assert rows_of_spark(found) == [
        ("RTR-A1B-001", "RTR-A1B-002", 1, 3), ("RTR-A1B-001", "RTR-A1B-01", 1, 3), ("SWICH9", "SWITCH9", 1, 1), ("X", "ÄÖ", 2, 1),
    ]


def test_shortened_ids_are_not_gathered_on_the_driver(spark):
    missing = spark.createDataFrame([("RTR-A01-001", 2, False)], "device_id string, questions long, in_inventory boolean")
    devices = spark.createDataFrame([("RTR-A01-002", "Router", "Depot")], schemas.DEVICE_INFO)
    found = suggestions.suggest_device_ids(missing, _log(spark, [("RTR-A01-002", START, "online")]), devices)
    assert [tuple(r) for r in found.collect()] == [("RTR-A01-001", "RTR-A01-002", 1, 2)]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [short#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_a_growing_history_is_cut_into_more_tasks(spark):
    # Made-up devices that change their status every minute.
    rows = [(f"D{i % 40}", START + dt.timedelta(minutes=i), ("online", "offline")[i // 40 % 2]) for i in range(4000)]
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert timeline.status_intervals(_log(spark, rows)).rdd.getNumPartitions() > 4
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
