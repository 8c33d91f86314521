"""Command line: run one job over a folder of raw exports.

With --stored the job reads the tables that earlier jobs stored for that folder.
With --gate the exit status is 1 when a row of the result has the status "fail",
so that a scheduler can stop a bad build.  It is also 1 when release_warehouse
holds back a table.

    python -m emporium --list
    python -m emporium category_revenue /data/raw --show 20
    python -m emporium build_warehouse /data/raw
    python -m emporium top_sellers /data/raw --stored
    python -m emporium quality_report /data/raw --gate
    python -m emporium release_warehouse /data/raw
    python -m emporium measures_by_month /data/raw --out /data/reports/measures_by_month.parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from emporium import jobs


def available_jobs() -> dict:
    """Public functions of emporium.jobs that take (spark, raw_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in ("warehouse", "stored_warehouse", "table_store"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "raw_dir"]:
            out[name] = fn
    return out


def exit_status(report) -> int:
    """1 if a check failed or a table was held back, else 0."""
    failed = "NOT released" if "released" in report.columns else "status = 'fail'"
    return int(not report.where(failed).isEmpty())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emporium", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("raw_dir", nargs="?", help="folder of raw exports")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result here instead (.csv for CSV, else Parquet)")
    parser.add_argument("--stored", action="store_true", help="read the stored tables of this folder")
    parser.add_argument("--gate", action="store_true", help="exit with 1 when a check of the result failed")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: the environment's")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name in sorted(found):
            print(name)
        return 0
    if not args.job or not args.raw_dir:
        parser.error("a job and a raw folder are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"emporium {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.stored and args.job in jobs.RAW_JOBS:
        parser.error(f"{args.job} starts from raw exports, not from stored tables")
    result = found[args.job](spark, jobs.stored_warehouse(spark, args.raw_dir) if args.stored else args.raw_dir)
    if args.gate and "status" not in result.columns:
        parser.error(f"{args.job} reports no checks")
    if args.gate:
        result = result.cache()  # a report is a few rows; compute it once
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.out.endswith(".csv") else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    status = exit_status(result) if args.gate or "released" in result.columns else 0
    spark.stop()
    return status


if __name__ == "__main__":
    sys.exit(main())
