"""Run a named query or job from the command line.

    python -m salesmart <name> --tables <folder> [--output <folder>] [--show N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing earlier output).  Exits with status 1 when a
job fails to read or publish, and 2 for an unknown name.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from salesmart.plans import (
    audits,
    corrections,
    insights,
    jobs,
    landing,
    ledger,
    marts,
    storage,
    streams,
    warehouse,
)
from salesmart.plans.jobs import JobFailed

MODULES = (marts, landing, ledger, audits, storage, jobs, warehouse, streams, corrections, insights)


def catalog() -> dict:
    """Every public ``(spark, folder, ...)`` function of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="query or job name; 'list' prints them")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    queries = catalog()
    if args.name == "list":
        for name in sorted(queries):
            print(name)
        return 0
    if args.name not in queries or not args.tables:
        parser.print_usage(sys.stderr)
        print(f"unknown query {args.name!r} or missing --tables", file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"salesmart-{args.name}").getOrCreate()
    try:
        result = queries[args.name](spark, args.tables)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    except JobFailed as exc:
        logging.error("%s failed: %s", args.name, exc)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
