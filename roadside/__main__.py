"""Command line: list the jobs, or run one and write or show its result.

    python -m roadside list
    python -m roadside run top_arrest_violations /data/stops --show 20
    python -m roadside run predict_stop_outcomes /data/stops --out /out/predictions

The session comes from the environment (spark-submit or local defaults);
`--master` sets one for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadside.plans import analysis, approximate, dashboard, learning, loading, prediction, storage
from roadside.streaming import jobs as streams

JOB_MODULES = [dashboard, analysis, prediction, approximate, learning, loading, storage, streams]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job taking (spark, tables_dir), by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == [
                "spark",
                "tables_dir",
            ]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadside", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding the <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see `python -m roadside list`")
    builder = SparkSession.builder.appName(f"roadside {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
