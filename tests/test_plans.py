"""Plan checks: filters reach the Parquet scan, dimensions broadcast, no Python in the row path."""

import os

import pytest

from crustline.plans import catalog


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_to_the_scan(spark, folder):
    plan = _plan(catalog.category_ranking_by_units(spark, folder))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan


def test_positive_quantity_filter_is_pushed(spark, folder):
    assert "GreaterThan(quantity,0)" in _plan(catalog.daily_revenue(spark, folder))


def test_dimensions_join_without_shuffling_sales(spark, folder):
    df = catalog.enriched(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["price_outliers", "quantity_anomalies"])
def test_pizza_statistics_are_broadcast_to_large_sales(spark, data_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # less than the sales table
    try:
        plan = _plan(getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 1
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["enriched", "daily_revenue", "order_summary", "latest_sales_lines", "ingredient_popularity",
     "quarantine_bad_sales", "weekday_hour_heatmap", "pizza_pair_cooccurrence", "normalize_pizza_names"],
)
def test_no_python_evaluation(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
