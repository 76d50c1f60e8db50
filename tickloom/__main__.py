"""Run one job over a folder of tables and write its result.

    python -m tickloom <job> <tables folder> <output folder> [--format parquet|csv] [--master local[*]]
    python -m tickloom --list

The output is written with Spark (mode overwrite); the input tables are never changed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickloom import jobs
from tickloom.session import configure


def available_jobs() -> dict[str, object]:
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "table":
            continue
        names[name] = fn
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:24s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not (args.tables and args.output):
        parser.error("give a job from --list, a tables folder and an output folder")
    builder = SparkSession.builder.appName(f"tickloom-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    existing = SparkSession.getActiveSession()
    spark = existing or configure(builder).getOrCreate()
    result = found[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
