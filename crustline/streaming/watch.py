"""Watching sales while they stream in: corrections of order lines, and pizzas that stop selling.

Both keep a log in partitions by month of receipt.  A micro-batch reads the
months that its rows may touch, works out what its rows change and appends that.
What an entry says only depends on the rows received, not on when they were
read; so late rows, other batches and a batch that runs again after a stop all
lead to the same result.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crustline.operators.versions import line_version_intervals
from crustline.sources import files
from crustline.streaming.jobs import _each_batch
from crustline.tables import SALES_COLUMNS, SALES_SCHEMA

MONTH = "receipt_month"
_LINE = ["order_id", "pizza_name"]
VERSION_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields]
    + [T.StructField("replaced_at", T.TimestampNTZType()), T.StructField("old_quantity", T.IntegerType())]
    + [T.StructField("old_price", T.DoubleType()), T.StructField("batch", T.LongType()), T.StructField(MONTH, T.DateType())]
)
SALE_SCHEMA = f"pizza_name string, sold_at timestamp_ntz, followed boolean, {MONTH} date"


def _log(spark: SparkSession, target: str, schema, since: datetime | None = None) -> DataFrame:
    """All entries, or those of the months from ``since`` on."""
    rows = spark.read.schema(schema).parquet(target) if files.exists(spark, target) else spark.createDataFrame([], schema)
    return rows.where(F.col(MONTH) >= since.date().replace(day=1)) if since else rows


def _append(rows: DataFrame, received: str, target: str) -> None:
    dated = rows.withColumn(MONTH, F.trunc(received, "month")).hint("rebalance", MONTH)
    dated.write.mode("append").partitionBy(MONTH).parquet(target)


def watch_corrections(stream: DataFrame, target: str, checkpoint: str, wait_days: int, trigger: dict | None = None) -> StreamingQuery:
    """Log every version of an order line with the one it replaces, if that came at most ``wait_days`` earlier."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*SALES_COLUMNS).where("order_id IS NOT NULL AND pizza_name IS NOT NULL AND received_at IS NOT NULL")
        first = rows.agg(F.min("received_at")).first()[0]
        if first is None:
            return
        known = _log(spark, target, VERSION_SCHEMA, first - timedelta(days=wait_days))
        known = known.join(rows.select(*_LINE).distinct(), _LINE, "left_semi").select(*SALES_COLUMNS)
        versions = line_version_intervals(known.unionByName(rows)).drop("valid_to").withColumnRenamed("valid_from", "received_at")
        before = F.lag(F.struct("received_at", "quantity", "price")).over(Window.partitionBy(*_LINE).orderBy("received_at"))
        paired = versions.withColumn("before", before).where(F.col("received_at") >= F.lit(first))
        recent = F.col("before.received_at") >= F.col("received_at") - F.make_dt_interval(F.lit(wait_days))
        old = {"replaced_at": "received_at", "old_quantity": "quantity", "old_price": "price"}
        entries = paired.withColumns({new: F.when(recent, F.col(f"before.{c}")) for new, c in old.items()}).drop("before")
        _append(entries.withColumn("batch", F.lit(batch_id).cast("long")), "received_at", target)

    return _each_batch(stream, step, checkpoint, trigger)


def read_corrections(spark: SparkSession, target: str) -> DataFrame:
    """The versions that changed the quantity or price of the one before, with both."""
    log = _log(spark, target, VERSION_SCHEMA)
    values = ("replaced_at", "old_quantity", "old_price", "quantity", "price", "source_file")
    # The entry written last has seen the most rows.
    last = log.groupBy(*_LINE, "received_at").agg(F.max_by(F.struct(*values), "batch").alias("v"))
    changed = ~F.col("v.quantity").eqNullSafe(F.col("v.old_quantity")) | ~F.col("v.price").eqNullSafe(F.col("v.old_price"))
    return last.where(F.col("v.replaced_at").isNotNull() & changed).select(
        *_LINE, F.col("received_at").alias("corrected_at"), "v.replaced_at", "v.old_quantity", "v.old_price",
        F.col("v.quantity").alias("new_quantity"), F.col("v.price").alias("new_price"), "v.source_file",
    )


def watch_silence(stream: DataFrame, target: str, checkpoint: str, seconds: int, trigger: dict | None = None) -> StreamingQuery:
    """Log the times at which each pizza sold, and whether it sold again within ``seconds``.

    An entry without a pizza tells how far time has run.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        if first is None:
            return
        since = first - timedelta(seconds=seconds)
        sales = batch.where("quantity > 0 AND pizza_name IS NOT NULL AND received_at IS NOT NULL")
        new = sales.select("pizza_name", F.col("received_at").alias("sold_at"), F.lit(None).cast("boolean").alias("followed"))
        known = _log(spark, target, SALE_SCHEMA, since).where((F.col("sold_at") >= F.lit(since)) & F.col("pizza_name").isNotNull())
        times = known.drop(MONTH).unionByName(new).groupBy("pizza_name", "sold_at").agg(F.bool_or("followed").alias("logged"))
        following = F.lead("sold_at").over(Window.partitionBy("pizza_name").orderBy("sold_at"))
        soon = F.coalesce(following <= F.col("sold_at") + F.make_dt_interval(secs=F.lit(seconds)), F.lit(False))
        entries = times.withColumn("followed", soon).where("logged IS NULL OR followed AND NOT logged").drop("logged")
        clock = spark.createDataFrame([(None, last, False)], "pizza_name string, sold_at timestamp_ntz, followed boolean")
        _append(entries.unionByName(clock), "sold_at", target)

    return _each_batch(stream, step, checkpoint, trigger)


def read_silences(spark: SparkSession, target: str, seconds: int) -> DataFrame:
    """Every time a pizza did not sell for more than ``seconds``, up to the last row received."""
    log = _log(spark, target, SALE_SCHEMA)
    now = log.agg(F.max("sold_at")).first()[0]
    silent = (F.col("last_sale_at") + F.make_dt_interval(secs=F.lit(seconds))).alias("silent_at")
    sales = log.where("pizza_name IS NOT NULL").groupBy("pizza_name", F.col("sold_at").alias("last_sale_at"))
    alone = sales.agg(F.bool_or("followed").alias("followed")).where("NOT followed")
    return alone.select("pizza_name", "last_sale_at", silent).where(F.col("silent_at") < F.lit(now).cast("timestamp_ntz"))


# Checking SQL (DuckDB) for the results once every row is read.
CORRECTIONS_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY order_id, pizza_name, received_at ORDER BY
             quantity DESC NULLS LAST, price DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
           FROM pizza_sales WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL),
p AS (SELECT *, lag(received_at) OVER w AS replaced_at, lag(quantity) OVER w AS old_quantity, lag(price) OVER w AS old_price
      FROM v WHERE rn = 1 WINDOW w AS (PARTITION BY order_id, pizza_name ORDER BY received_at))
SELECT order_id, pizza_name, received_at AS corrected_at, replaced_at, old_quantity, old_price,
       quantity AS new_quantity, price AS new_price, source_file
FROM p WHERE received_at <= replaced_at + INTERVAL ($days * 24) HOUR
  AND (quantity IS DISTINCT FROM old_quantity OR price IS DISTINCT FROM old_price)
"""

SILENCES_SQL = """
SELECT pizza_name, received_at AS last_sale_at, received_at + INTERVAL ($seconds) SECOND AS silent_at FROM (
  SELECT *, lead(received_at) OVER (PARTITION BY pizza_name ORDER BY received_at) AS following
  FROM (SELECT DISTINCT pizza_name, received_at FROM pizza_sales WHERE quantity > 0 AND pizza_name IS NOT NULL))
WHERE coalesce(following, (SELECT max(received_at) FROM pizza_sales)) > received_at + INTERVAL ($seconds) SECOND
"""
