"""Run the whole daily batch over delivered files and the categories database.

    python -m crustline.batch --sales /drop/sales --ingredients /drop/ingredients.json \
        --database jdbc:postgresql://db/pizza --out /data/pizza \
        --pizza margherita --date 2024-03-09 --time 18:30:00 --start 2024-03-01 --end 2024-03-08

User, password and driver of the database come from the environment
(``CRUSTLINE_JDBC_USER``, ``CRUSTLINE_JDBC_PASSWORD``, ``CRUSTLINE_JDBC_DRIVER``).
The command prints the rows and seconds of every dataset.  It exits with
status 1 when an input is missing or a stage fails; later stages do not start.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from crustline.plans import jobs
from crustline.sources import jdbc
from crustline.sources.csv import read_sales_csv
from crustline.sources.json import read_ingredients_json

log = logging.getLogger(__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crustline.batch", description="Run the daily batch: ingest, transform, analytics.")
    parser.add_argument("--sales", required=True, help="folder of delivered CSV files")
    parser.add_argument("--ingredients", required=True, help="the ingredients JSON file")
    parser.add_argument("--database", help="JDBC URL of the categories database (default: CRUSTLINE_JDBC_URL)")
    parser.add_argument("--table", default="pizza_categories", help="the categories table")
    parser.add_argument("--out", required=True, help="folder for the result datasets")
    parser.add_argument("--pizza", required=True, help="pizza whose orders are counted")
    parser.add_argument("--date", required=True, help="day of that count and of the ingredients question")
    parser.add_argument("--time", required=True, help="second of the ingredients question")
    parser.add_argument("--start", required=True, help="first day of the category ranking")
    parser.add_argument("--end", required=True, help="last day of the category ranking")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("crustline-batch").getOrCreate()
    try:
        settings = jdbc.JdbcSettings.resolve(args.database)
        result = jobs.daily_batch(
            spark,
            lambda: read_sales_csv(spark, args.sales),
            lambda: jdbc.read_table(spark, args.table, settings),
            lambda: read_ingredients_json(spark, args.ingredients),
            args.out.rstrip("/"),
            jobs.QuestionParams(args.pizza, args.date, args.date, args.time, args.start, args.end),
        )
        result.show(truncate=False)
    except Exception as failure:  # whatever stops the batch has to reach the scheduler as a status
        log.error("the batch stopped: %s", str(failure).splitlines()[0] if str(failure) else type(failure).__name__)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
