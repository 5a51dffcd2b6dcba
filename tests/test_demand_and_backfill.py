"""Backfilled periods and the ingredient forecast."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crustline.functions.sql_fragments import fill
from crustline.operators import demand
from crustline.plans import backfill, catalog, store
from crustline.tables import INGREDIENTS, SALES, read_table
from tests import fixtures as fx
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_backfill_replaces_only_its_period(spark, folder):
    sql = fill(backfill.BACKFILL_ENRICHED_SALES_SQL, start=catalog.BACKFILL_START, end=catalog.BACKFILL_END)
    assert_matches_sql(catalog.backfill_enriched_sales(spark, folder), folder, sql)


def test_backfill_again_with_gaps_and_empty_periods(spark):
    dataset = tempfile.mkdtemp(prefix="backfill-") + "/ds"
    dimensions = fx.categories(spark), fx.ingredients(spark)
    undated = [(11, "2020/03/01", "08:00:00", "b", 2, 4.50, "f1.csv", fx.RECEIVED)]
    backfill.build(backfill.dated_enriched_sales(fx.sales(spark, fx.SALES_ROWS + undated), *dimensions), dataset)
    ids = lambda: sorted(r.order_id for r in backfill.read(spark, dataset).collect())
    assert ids() == [1, 2, 3, 7, 8, 9, 10, 11]
    fresh = fx.sales(spark, [(20, "2020-03-01", "08:00:00", "b", 2, 4.50, "f2.csv", fx.RECEIVED)])
    for _ in range(2):
        backfill.backfill(fresh, *dimensions, dataset, "2020-03-01", "2020-03-03")
        assert ids() == [1, 10, 11, 20]
    backfill.backfill(fresh, *dimensions, dataset, "2020-03-03", "2020-03-01")
    assert ids() == [1, 10, 11, 20]


@pytest.mark.parametrize("first_day", ["2024-03-01", "2024-07-10", catalog.DEMAND_FIRST_DAY])
def test_demand_forecast_is_no_worse_than_the_mean(spark, folder, first_day):
    sales, ingredients = read_table(spark, folder, SALES), read_table(spark, folder, INGREDIENTS)
    forecast = demand.ingredient_demand_forecast(sales, ingredients, first_day)
    daily = demand.ingredient_daily_units(sales, ingredients).cache()
    first = F.lit(first_day).cast("date")
    mean = daily.where((F.col("sale_date") < first) & (F.col("sale_date") >= F.date_sub(first, 56)))
    mean = mean.groupBy("ingredient").agg((F.sum("units") / 56).alias("mean"))
    both = forecast.join(daily, ["ingredient", "sale_date"], "left").join(mean, "ingredient", "left").fillna(0)
    own, plain, rows = both.agg(
        F.sum(F.abs(F.col("expected_units") - F.col("units"))), F.sum(F.abs(F.col("mean") - F.col("units"))), F.count("*")
    ).first()
    assert rows == 14 * daily.where(F.col("sale_date") < first).select("ingredient").distinct().count()
    assert own <= 1.05 * plain
