"""The command-line runner lists the jobs and writes a job's result."""

import os

from netpulse.__main__ import job_names, main
from tests.conftest import data_dir


def test_lists_every_folder_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names() and "latest_status" in listed and "_logs" not in listed


def test_runs_a_job_into_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["top_active_devices", os.path.join(data_dir(), "sf0.001"), out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
