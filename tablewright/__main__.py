"""Command line: ``python -m tablewright list`` or ``python -m tablewright run JOB BASE OUTPUT``.

``run`` reads the input tables below BASE, runs JOB and writes its result as
parquet to OUTPUT, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablewright.catalog import describe, jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewright")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("base", help="folder holding the input tables")
    run.add_argument("output", help="parquet folder to create")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in jobs():
            print(f"{name}\t{describe(name)}")
        return 0
    if args.job not in jobs():
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tablewright-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.base).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
