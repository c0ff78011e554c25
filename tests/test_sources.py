"""CSV log lines, the JDBC inventory, the ETL table and NDJSON frames."""

import datetime as dt
import json
import os
import uuid

import pytest

from netpulse import schemas
from netpulse.operators import chunks
from tests.seed import  t

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby_url() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_frame_records_round_trip(spark, scratch_dir):
    frames = spark.createDataFrame([(1, 0, "Hi é", None), (1, 1, None, "overloaded")], schemas.FRAMES)
    records = chunks.frame_records(frames)
    path = os.path.join(scratch_dir, "frames")
    chunks.write_frame_records(records, path)
    written = sorted((json.loads(r.value) for r in spark.read.text(path).collect()), key=str)
    assert written == sorted([{"text": "Hi é"}, {"error": "overloaded"}], key=str)
