"""Run one report over a folder of input tables from the command line.

    python -m crustline daily_revenue /data/pizza --out /data/reports/daily_revenue
    python -m crustline category_ranking /data/pizza --show 20

The session takes its master and settings from the environment
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).

Without ``--out`` the first rows are printed; with it the result is published
as a new version of that dataset.  A job that cannot run exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crustline.plans import catalog, store
from crustline.plans.jobs import JobFailed


def reports() -> list[str]:
    return sorted(
        name
        for name, fn in vars(catalog).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == catalog.__name__
        and fn.__code__.co_varnames[:2] == ("spark", "folder")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crustline", description="Run a sales report over a folder of input tables.")
    parser.add_argument("report", choices=reports())
    parser.add_argument("folder", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--out", help="dataset folder to publish the result into")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not publishing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"crustline-{args.report}").getOrCreate()
    try:
        result = getattr(catalog, args.report)(spark, args.folder)
        if args.out:
            print(store.publish(result, args.out))
        else:
            result.show(args.show, truncate=False)
    except JobFailed as exc:
        print(f"{args.report} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
