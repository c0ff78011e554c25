"""Reports on the seed data, checked against values derived by hand."""

import datetime as dt

from netpulse.operators import latest, timeline
from tests.seed import devices_df, logs_df, t


def test_latest_status_seed(spark):
    got = {r.device_id: (r.status, r.timestamp) for r in latest.latest_status(logs_df(spark), devices_df(spark)).collect()}
    assert got == {
        "DEV101": ("offline", t(9, 30)),
        "DEV102": (None, t(7, 15)),
        "DEV103": ("offline", t(11, 5, 30)),
        "DEV104": ("online", t(6, 0)),
        "DEV105": ("standby", t(12, 0)),
    }


def test_null_and_tied_times_pick_by_remaining_order(spark):
    logs = logs_df(spark, [
        ("A", "DEV101", None, "online"), ("B", "DEV101", t(9, 0), "standby"), ("C", "DEV101", t(9, 0), "offline"),
        ("D", "DEV102", None, "standby"), ("E", "DEV102", None, "offline"),
    ])
    got = {r.device_id: (r.status, r.timestamp) for r in latest.latest_status(logs, devices_df(spark)).collect()}
    assert got == {"DEV101": ("offline", t(9, 0)), "DEV102": ("offline", None)}


def test_timeline_does_not_depend_on_bucket_size(spark):
    rows = []
    for i in range(300):
        status = ["online", "offline", "standby"][(i * 7) % 3 if i % 5 else 0]
        rows.append((f"L{i}", "DEV101" if i % 4 else "DEV102", t(0, 0) + dt.timedelta(minutes=17 * i), status))
    logs = logs_df(spark, rows)

    def collect(bucket):
        return sorted(tuple(r) for r in timeline.status_intervals(logs, bucket_seconds=bucket).collect())

    assert collect(60) == collect(3600) == collect(86400 * 400)


def test_status_periods_with_copies_and_equal_times(spark):
    logs = logs_df(spark, [
        ("A", "DEV101", t(8, 0), "online"), ("B", "DEV101", t(8, 0), "online"), ("C", "DEV101", t(9, 0), "online"),
        ("D", "DEV101", t(9, 0), "offline"), ("E", "DEV101", t(9, 30), "online"), ("F", "DEV101", t(9, 30), "online"),
    ])
    periods = timeline.status_intervals(logs)
    assert sorted(tuple(r)[1:] for r in periods.collect()) == [
        ("offline", t(9, 0), t(9, 0), 1), ("online", t(8, 0), t(9, 0), 1), ("online", t(9, 0), None, 2),
    ]
    # Rows are sorted once, and only the table of bucket edges is joined.
    plan = periods._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    assert "SortAggregate" not in periods._jdf.queryExecution().executedPlan().toString()


def test_days_with_reports_need_no_status_history(spark):
    logs = logs_df(spark, [("A", "DEV101", t(8, 0), "online"), ("B", "DEV101", t(8, 0), None), ("C", None, t(8, 0), "online"), ("D", "DEV102", None, "online")])
    assert [tuple(r) for r in timeline.status_reports(logs).collect()] == [("DEV101", t(8, 0), "online")]
