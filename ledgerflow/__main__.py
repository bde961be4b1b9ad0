"""Run one job from the command line.

    python -m ledgerflow JOB DATA_DIR [--show N | --out PATH]

``DATA_DIR`` holds the raw tables as ``<table>.parquet``. With ``--out`` the
result is written as Parquet; otherwise its first rows are printed. Jobs that
write several tables put them under the session's ``spark.checkpoint.dir``.
``python -m ledgerflow --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import analytics, building_blocks, current, dashboard, employees, feed, reports, sales, unified

PLAN_MODULES = (sales, employees, dashboard, analytics, feed, current, reports, building_blocks, unified)


def jobs() -> dict:
    """Every public plan function taking ``(spark, data_dir)``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run one ledgerflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
