"""Laws the reports must keep on the real tables, whatever the layout."""

import math
import os

import pytest
from pyspark.sql import functions as F

from crustline.functions.sales import sales_lines
from crustline.operators import calendar, enrich
from crustline.tables import CATEGORIES, INGREDIENTS, SALES, read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return read_table(spark, folder, SALES), read_table(spark, folder, CATEGORIES), read_table(spark, folder, INGREDIENTS)


def test_enrichment_keeps_one_row_per_line_with_unique_dimension_keys(tables):
    sales, cats, ings = tables
    unique_cats = cats.dropDuplicates(["pizza_name"])
    unique_ings = ings.dropDuplicates(["pizza_name"])
    assert enrich.enrich_sales(sales, unique_cats, unique_ings).count() == sales_lines(sales).count()


@pytest.mark.parametrize("width", [3, 17])
def test_results_do_not_depend_on_the_shuffle_width(spark, tables, width):
    sales = tables[0]
    before = sorted(map(str, calendar.daily_revenue(sales).select("sale_date", "lines", "units", "orders").collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    try:
        after = sorted(map(str, calendar.daily_revenue(sales.repartition(width)).select("sale_date", "lines", "units", "orders").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
