"""Command line: ``python -m fareline list`` or ``python -m fareline run JOB --feeds FOLDER``.

Run it with ``spark-submit`` on a cluster; the session comes from the
submit settings, and ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from fareline.jobs import all_jobs
from fareline.plans.quality import failed_last_run

TESTED_JOBS = ("build_warehouse", "warehouse_data_tests")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareline", description="Taxi-trip jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--feeds", required=True, help="folder holding <name>.parquet for every feed")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    run.add_argument("--out", help="also write the result here as Parquet")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"fareline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.feeds)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    # Data tests that fail at error level leave their tables in place but fail the run.
    return int(args.job in TESTED_JOBS and failed_last_run(spark, args.feeds))


if __name__ == "__main__":
    sys.exit(main())
