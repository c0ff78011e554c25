"""Plan properties: no pair-generating joins, no Python UDFs, results independent of partitioning."""

import os

import pytest

from netpulse.operators import latest, lookup, questions, retrieval
from netpulse.plans import jobs
from tests.conftest import data_dir
from tests.duck import rows_of_spark
from tests.seed import devices_df, logs_df

JOBS = [
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pair_joins_or_python_udfs(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_batch_lookups_equal_one_lookup_per_question(spark):
    logs, devices = logs_df(spark), devices_df(spark)
    parsed = questions.parse_questions(spark.createDataFrame(
        [(1, "cek DEV101"), (2, "status DEV103 router"), (3, "status DEV777")], "question_id long, message string"))
    activity = latest.newest_enriched_rows(logs, devices, 100)
    for r in retrieval.retrieve_by_id(parsed, logs, devices).collect():
        one = lookup.lookup_activity(activity, "device_id", r.device_id, False, 10, "timestamp", True).collect()
        assert r.found == bool(one)
        if one:
            assert (r.timestamp, r.status) == (one[0].timestamp, min(o.status for o in one if o.timestamp == one[0].timestamp))


@pytest.mark.parametrize("name", ["status_intervals", "retrieve_by_model", "gate_chunks", "asked_device_counts"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    folder = os.path.join(data_dir(), "sf0.01")
    finely = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    many = spark.conf.get(finely)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set(finely, "3")
    try:
        few = rows_of_spark(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set(finely, many)
    assert few == rows_of_spark(getattr(jobs, name)(spark, folder))


@pytest.mark.parametrize("name, most", [
    ("outage_questions", 2),
    ("flapping_devices", 0),
    ("location_outage_peaks", 2),
    ("status_transition_counts", 0),
    ("open_outages", 0),
])
def test_status_histories_are_aggregated_without_further_sorts(spark, name, most):
    df = getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.001"))
    assert df._jdf.queryExecution().executedPlan().toString().count("SortAggregate") <= most
