"""Monthly closes: revenue booked at a fixed cut-off, and later changes as adjustments.

A month closes some days after its end, with the order lines known then.
Every version of a line is known at a run of closes, from the first one after
its receipt until the next version's.  So a version is booked once and taken
back once at most, and no close has to look at all lines again.

The entries of each run are a version of their own in the ledger, which only
ever grows; entries of months already closed are never written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import sale_date
from crustline.operators.versions import LINE_VERSION_INTERVALS_SQL, line_version_intervals
from crustline.plans import store

ENTRY_SCHEMA = "booked_month string, sales_month string, lines long, amount double"


def _month(day: Column) -> Column:
    """Months are counted from year 0, January being 1."""
    return F.year(day) * 12 + F.month(day)


def _name(month: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor((month - 1) / 12), (month - 1) % 12 + 1)


def _number(name: str) -> int:
    return int(name[:4]) * 12 + int(name[5:7])


def _first_close(instant: Column, days: int) -> Column:
    """The first month whose close is at or after an instant."""
    cut = instant - F.make_dt_interval(F.lit(days))
    at_start = cut == F.trunc(cut.cast("date"), "month").cast("timestamp_ntz")
    return _month(cut) - F.when(at_start, 1).otherwise(0)


def close_entries(sales: DataFrame, days: int, last_month: str, closed: str | None = None) -> DataFrame:
    """The entries of all closes up to ``last_month``, or of those after ``closed``.

    A line counts in the month of its strict order date.  At a month's own
    close its revenue is booked in full.
    """
    value = F.when(F.col("quantity") > 0, F.col("quantity") * F.col("price"))
    known = line_version_intervals(sales).select("*", _month(sale_date("order_date")).alias("month"), value.alias("value"))
    known = known.where("month IS NOT NULL AND value != 0")
    begin = F.greatest(_first_close(F.col("valid_from"), days), "month")
    known = known.select("order_id", "pizza_name", "month", "value", begin.alias("begin"), _first_close(F.col("valid_to"), days).alias("end"))
    booked = F.struct(F.col("begin").alias("booked"), F.col("value").alias("change"))
    taken_back = F.struct(F.col("end").alias("booked"), (-F.col("value")).alias("change"))
    changes = known.where("end IS NULL OR begin < end").select("order_id", "pizza_name", "month", F.inline(F.array(booked, taken_back)))
    changes = changes.where((F.col("booked") <= _number(last_month)) & (F.col("booked") > (_number(closed) if closed else 0)))
    lines = changes.groupBy("booked", "month", "order_id", "pizza_name").agg(F.sum("change").alias("change")).where("change != 0")
    entries = lines.groupBy("booked", "month").agg(F.count(F.lit(1)).alias("lines"), F.sum("change").alias("amount"))
    return entries.select(_name(F.col("booked")).alias("booked_month"), _name(F.col("month")).alias("sales_month"), "lines", "amount")


def close_months(sales: DataFrame, ledger: str, days: int, last_month: str) -> None:
    """Write the entries of every month up to ``last_month`` that is not closed yet."""
    versions = store.committed_versions(sales.sparkSession, ledger)
    closed = max((name.split("~")[1] for name in versions), default=None)
    if closed is None or closed < last_month:
        store.publish(close_entries(sales, days, last_month, closed), ledger, mark=f"~{last_month}~")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    paths = [store.version_path(ledger, name) for name in store.committed_versions(spark, ledger)]
    return spark.read.schema(ENTRY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ENTRY_SCHEMA)


# Checking SQL (DuckDB): what is known at every close, compared with the close before.
MONTHLY_CLOSE_SQL = f"""
WITH v AS (SELECT *, date_trunc('month', {sqlf.sale_date('order_date')}) AS m,
                  CASE WHEN quantity > 0 THEN coalesce(quantity * price, 0) ELSE 0 END AS r FROM ({LINE_VERSION_INTERVALS_SQL})),
b AS (SELECT CAST(unnest(generate_series(coalesce((SELECT least(min(m), min(valid_from)) FROM v), DATE '2000-01-01')::DATE - 100,
             DATE '$last-01', INTERVAL 1 DAY)) AS DATE) AS b),
closes AS (SELECT b, CAST(b + INTERVAL 1 MONTH + INTERVAL ($days) DAY AS TIMESTAMP) AS t FROM b WHERE day(b) = 1),
known AS (SELECT b, order_id, pizza_name, m, r FROM closes JOIN v ON valid_from <= t AND (valid_to > t OR valid_to IS NULL) AND m <= b AND r <> 0),
changes AS (SELECT coalesce(n.b, o.b) AS b, coalesce(n.m, o.m) AS m, coalesce(n.r, 0) - coalesce(o.r, 0) AS d
  FROM known n FULL JOIN (SELECT * REPLACE (CAST(b + INTERVAL 1 MONTH AS DATE) AS b) FROM known) o
  ON n.b = o.b AND n.m = o.m AND n.order_id = o.order_id AND n.pizza_name = o.pizza_name)
SELECT strftime(b, '%Y-%m') AS booked_month, strftime(m, '%Y-%m') AS sales_month, count(*) AS lines, sum(d) AS amount
FROM changes WHERE d <> 0 AND b <= DATE '$last-01' GROUP BY 1, 2
"""
