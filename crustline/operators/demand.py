"""Ingredient demand: daily units of every ingredient and their forecast for purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.functions.dates import sale_date
from crustline.functions.sales import sales_lines
from crustline.functions.text import normal_ingredients

HISTORY_DAYS = 56


def ingredient_daily_units(sales: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Units sold of each normal ingredient on each date with sales of it."""
    dated = sales_lines(sales).withColumn("sale_date", sale_date("order_date")).where("sale_date IS NOT NULL")
    per_pizza = dated.groupBy("pizza_name", "sale_date").agg(F.sum("quantity").alias("units"))
    entries = ingredients.select("pizza_name", F.explode(normal_ingredients("ingredients")).alias("ingredient"))
    return per_pizza.join(entries, "pizza_name").groupBy("ingredient", "sale_date").agg(F.sum("units").alias("units"))


def ingredient_demand_forecast(sales: DataFrame, ingredients: DataFrame, first_day: str, days: int = 14) -> DataFrame:
    """Expected units of every ingredient sold before ``first_day`` (ISO date) on each of ``days`` days from then on.

    An ingredient's level is its median day of the last eight weeks, days
    without sales included, so single huge orders do not raise it.  The level
    follows the week by factors that all ingredients share.  Later lines are
    not read.
    """
    first = F.lit(first_day).cast("date")
    # ISO dates sort as text, so this filter reaches the scan.
    past = ingredient_daily_units(sales.where(F.col("order_date") < first_day), ingredients)
    recent = F.when(F.col("sale_date") >= F.date_sub(first, HISTORY_DAYS), F.struct("sale_date", "units"))
    # At most one entry per day of the eight weeks.
    known = past.groupBy("ingredient").agg(F.map_from_entries(F.collect_list(recent)).alias("sold"))
    history = F.explode(F.sequence(F.date_sub(first, HISTORY_DAYS), F.date_sub(first, 1))).alias("sale_date")
    series = known.select("ingredient", "sold", history)
    series = series.select("ingredient", F.dayofweek("sale_date").alias("weekday"), "sale_date", F.coalesce(F.try_element_at("sold", "sale_date"), F.lit(0)).alias("units"))

    totals = series.groupBy("sale_date", "weekday").agg(F.sum("units").alias("units"))
    # Seven rows at most, one per weekday.
    week = totals.groupBy("weekday").agg(F.median("units").alias("median"))
    week = week.withColumn("usual", F.avg("median").over(Window.partitionBy(F.lit(1))))
    week = week.select("weekday", F.when(F.col("median") > 0, F.col("median") / F.col("usual")).otherwise(1.0).alias("factor"))
    levels = series.join(week, "weekday").groupBy("ingredient").agg(F.median(F.col("units") / F.col("factor")).alias("level"))
    future = levels.select("ingredient", "level", F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("sale_date"))
    expected = future.withColumn("weekday", F.dayofweek("sale_date")).join(week, "weekday")
    return expected.select("ingredient", "sale_date", (F.col("level") * F.col("factor")).alias("expected_units"))
