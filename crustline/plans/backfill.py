"""Enriched sales that can be rebuilt for a period without rewriting other dates.

The dataset is a row of layers.  The first holds all dates; each backfill adds
a layer with the rows of its period, which then stand in place of all earlier
rows of those dates.  A layer counts once Spark has marked it complete, so a
stopped run changes nothing and a repeated one gives the same rows.  Files are
sorted by ``sale_date``, so readers skip what a later layer replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import sale_date
from crustline.operators.enrich import enrich_sales
from crustline.operators.questions import sales_in_period
from crustline.plans import store
from crustline.tables import SALES_CSV_COLUMNS

_ALL_DATES = "all"


def dated_enriched_sales(sales: DataFrame, categories: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Enriched sales lines with their strict ``sale_date``, without delivery columns."""
    enriched = enrich_sales(sales.select(*SALES_CSV_COLUMNS), categories, ingredients)
    added = ("category", "ingredients", "total_price", "day_of_week")
    return enriched.select(*SALES_CSV_COLUMNS, *added, sale_date("order_date").alias("sale_date"))


def _add_layer(rows: DataFrame, dataset: str, period: str) -> None:
    spread = rows.hint("rebalance", "sale_date").sortWithinPartitions("sale_date")
    store.publish(spread, dataset, mark=f"~{period}~")


def build(rows: DataFrame, dataset: str) -> None:
    """Start the dataset, or replace it as a whole, with ``rows``."""
    _add_layer(rows, dataset, _ALL_DATES)


def backfill(sales: DataFrame, categories: DataFrame, ingredients: DataFrame, dataset: str, start: str, end: str) -> None:
    """Replace the rows of the days ``start`` to ``end`` (ISO dates, inclusive) by the enriched ``sales`` of those days.

    Days without sales end up empty; a period that ends before it starts changes nothing.
    """
    if start <= end:
        _add_layer(dated_enriched_sales(sales_in_period(sales, start, end), categories, ingredients), dataset, f"{start}~{end}")


def read(spark: SparkSession, dataset: str) -> DataFrame:
    """The present rows: of every layer those whose date no later layer replaces."""
    layers, replaced = [], []
    for name in reversed(store.committed_versions(spark, dataset)):
        rows = spark.read.parquet(store.version_path(dataset, name))
        for start, end in replaced:
            day = F.col("sale_date")
            rows = rows.where(day.isNull() | (day < F.lit(start).cast("date")) | (day > F.lit(end).cast("date")))
        layers.append(rows)
        period = name.split("~")[1:-1]
        if period == [_ALL_DATES]:
            break
        replaced.append(period)
    if not layers:
        raise FileNotFoundError(f"no complete layer in {dataset}")
    present = layers[0]
    for rows in layers[1:]:
        present = present.unionByName(rows)
    return present


def _enriched_sql(table: str) -> str:
    return f"""SELECT s.order_id, s.order_date, s.order_time, s.pizza_name, s.quantity, s.price, c.category, i.ingredients,
       s.quantity * s.price AS total_price, {sqlf.day_of_week('s.order_date')} AS day_of_week,
       {sqlf.sale_date('s.order_date')} AS sale_date
FROM {table} s LEFT JOIN pizza_categories c ON s.pizza_name = c.pizza_name
LEFT JOIN pizza_ingredients i ON s.pizza_name = i.pizza_name WHERE s.quantity > 0"""


# Checking SQL (DuckDB): the enriched history with the days of the period taken from the sales.
BACKFILL_ENRICHED_SALES_SQL = f"""
SELECT * FROM ({_enriched_sql('sales_history')}) WHERE (sale_date BETWEEN DATE '$start' AND DATE '$end') IS NOT TRUE
UNION ALL
SELECT * FROM ({_enriched_sql('pizza_sales')}) WHERE sale_date BETWEEN DATE '$start' AND DATE '$end'
"""
