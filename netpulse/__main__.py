"""Run one job over a folder of tables and write its result.

    spark-submit --py-files netpulse.zip netpulse/__main__.py latest_status /data/tables /data/out/latest
    python -m netpulse latest_status /data/tables /data/out/latest
    python -m netpulse --list

The result is written as Parquet (``--format`` picks another file format) with overwrite.
Session settings come from spark-submit; ``spark.checkpoint.dir`` must name shared storage
for the jobs that checkpoint.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from netpulse.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="netpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output file format")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in job_names() or not (args.folder and args.output):
        parser.error("give a known job, an input folder and an output path")
    from netpulse.session import build_session

    spark = build_session(app_name=f"netpulse-{args.job}")
    getattr(jobs, args.job)(spark, args.folder).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
