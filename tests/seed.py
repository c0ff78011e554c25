"""Small hand-made tables, made up for the tests: five devices and a log with
repeated rows, tied times, NULLs and an unknown device."""

from __future__ import annotations

import datetime as dt

from netpulse import schemas

DEVICES = [
    ("DEV101", "Router nova R7", "Depot North"),
    ("DEV102", "Switch alto S2", "Harbour"),
    ("DEV103", "Router alto R9", "Depot North"),
    ("DEV104", "Modem nova X1", None),
    ("DEV105", "Switch nova S4", "Mill Street"),
]


def t(hh: int, mm: int, sec: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2025, 6, 1, hh, mm, sec, micro)


LOGS = [
    ("A1", "DEV101", t(8, 0), "online"),
    ("A1", "DEV101", t(8, 0), "online"),  # sent twice
    ("A2", "DEV101", t(9, 30), "standby"),
    ("A3", "DEV101", t(9, 30), "offline"),  # same time, other status
    ("A4", "DEV102", None, "online"),
    ("A5", "DEV102", t(7, 15), None),
    ("A6", "DEV103", t(11, 5), "online"),
    ("A7", "DEV103", t(11, 5, 30), "offline"),
    ("A8", "DEV104", t(6, 0), "online"),
    ("A9", "DEV105", t(12, 0), "standby"),
    ("B1", None, t(12, 0), "online"),
    ("B2", "DEV999", t(12, 10), "online"),  # not in the inventory
]


def devices_df(spark, rows=DEVICES):
    return spark.createDataFrame(rows, schemas.DEVICE_INFO)


def logs_df(spark, rows=LOGS):
    full = [(*r, (r[2] or t(0, 0)) + dt.timedelta(seconds=5)) for r in rows]
    return spark.createDataFrame(full, schemas.ACTIVITY_LOG)
