"""Looking back along a key's timeline, and runs of events in quick succession.

A key may hold much of the table, so its timeline is cut into periods that are
sorted apart from each other.  What a period needs to know of all earlier ones
is a single value, found from one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import local_seconds, order_instant
from crustline.operators.versions import LATEST_SALES_LINES_SQL, latest_sales_lines
from crustline.session import stored

PERIOD_SECONDS = 7 * 24 * 3600


def with_latest(rows: DataFrame, key: list[str], at: str, value: str, name: str, same: bool = False) -> DataFrame:
    """``rows`` with ``name``: the highest ``value`` of the key's earlier rows, or null.

    ``at`` is a whole number and ``value`` begins with it, or is null in rows
    that have nothing to offer; so the highest is the latest.  With ``same``,
    rows at the same instant count too, the row itself included.
    """
    rows = rows.withColumn("period", F.floor(F.col(at) / PERIOD_SECONDS))
    periods = rows.groupBy(*key, "period").agg(F.max(value).alias("last"))
    before = Window.partitionBy(*key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select(*key, "period", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy(*key, "period").orderBy(at).rangeBetween(Window.unboundedPreceding, 0 if same else -1)
    found = rows.withColumn(name, F.max(value).over(within)).join(carried, [*key, "period"])
    return found.withColumn(name, F.coalesce(name, "carried")).drop("period", "carried")


def _numbered(rows: DataFrame, window: WindowSpec, start: str, end: str, gap: int) -> DataFrame:
    """``rows`` with ``run``, which rises where one starts more than ``gap`` after the end of the one before."""
    ordered = window.orderBy(start)
    apart = F.coalesce((F.col(start) - F.lag(end).over(ordered) > gap).cast("int"), F.lit(0))
    return rows.withColumn("apart", apart).withColumn("run", F.sum("apart").over(ordered)).drop("apart")


def sales_rushes(sales: DataFrame, gap: int, min_orders: int) -> DataFrame:
    """Each pizza's runs of orders that follow one another within ``gap`` seconds.

    The latest version of every order line with units and a strict date and
    time is one order.  Runs of fewer than ``min_orders`` orders are left out.
    """
    sold = order_instant("order_date", "order_time").alias("sold_at")
    orders = latest_sales_lines(sales).where("quantity > 0").select("pizza_name", sold, "quantity").where("sold_at IS NOT NULL")
    orders = orders.withColumn("at", local_seconds("sold_at")).withColumn("period", F.floor(F.col("at") / PERIOD_SECONDS))
    totals = F.min("sold_at").alias("started_at"), F.max("sold_at").alias("ended_at"), F.sum("orders").alias("orders"), F.sum("units").alias("units")

    # Runs within each period: one shuffle brings its orders together for every step.
    period = Window.partitionBy("pizza_name", "period")
    seconds = orders.repartition("pizza_name", "period").groupBy("pizza_name", "period", "at", "sold_at")
    seconds = seconds.agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    runs = _numbered(seconds, period, "at", "at", gap).groupBy("pizza_name", "period", "run")
    runs = runs.agg(*totals, F.min("at").alias("first"), F.max("at").alias("last"))
    outer = (F.col("run") == F.min("run").over(period)) | (F.col("run") == F.max("run").over(period))
    runs = stored(runs.withColumn("outer", outer), "sales-runs")

    # Only the first and the last run of a period can go on in another one.
    joined = _numbered(runs.where("outer"), Window.partitionBy("pizza_name"), "first", "last", gap).groupBy("pizza_name", "run")
    joined = joined.agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *totals[2:])
    columns = ["pizza_name", "started_at", "ended_at", "orders", "units"]
    return runs.where("NOT outer").select(*columns).unionByName(joined.select(*columns)).where(F.col("orders") >= min_orders)


# Checking SQL (DuckDB).
SALES_RUSHES_SQL = f"""
WITH o AS (SELECT * FROM (SELECT pizza_name, quantity, {sqlf.order_instant('order_date', 'order_time')} AS t
           FROM ({LATEST_SALES_LINES_SQL}) WHERE quantity > 0) WHERE t IS NOT NULL),
s AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL ($gap) SECOND THEN 0 ELSE 1 END AS fresh
      FROM o WINDOW w AS (PARTITION BY pizza_name ORDER BY t)),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY pizza_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT pizza_name, min(t) AS started_at, max(t) AS ended_at, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units
FROM r GROUP BY pizza_name, run HAVING count(*) >= $min_orders
"""
