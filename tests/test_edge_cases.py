"""Enrichment, revenue and the questions on the hand-built edge cases."""

from pyspark.sql import functions as F

from crustline.operators import enrich, orders
from tests import fixtures as fx


def _enriched(spark, cats=None):
    return enrich.enrich_sales(fx.sales(spark), fx.categories(spark, cats), fx.ingredients(spark))


def test_enrichment_keeps_positive_quantities_with_weekdays(spark):
    rows = {r["order_id"]: r for r in _enriched(spark).collect()}
    assert sorted(rows) == [1, 2, 3, 7, 8, 9, 10]
    assert [rows[i]["day_of_week"] for i in sorted(rows)] == [7, 1, 1, 2, 3, 3, 4]
    assert rows[1]["total_price"] == 20.0
    assert rows[7]["total_price"] is None and rows[7]["ingredients"] is None
    assert rows[3]["ingredients"] == []
    assert rows[8]["category"] is None and rows[9]["category"] is None


def test_duplicate_dimension_rows_multiply_lines(spark):
    cats = fx.CATEGORY_ROWS + [("a", "x2")]
    assert _enriched(spark, cats).count() == 9


def test_repeat_orders_ignore_clock_changes(spark):
    """Seven days and 30 minutes apart by the clock, with a clock change between them, is not within a week."""
    rows = [(i, date, time, "a", 1, 1.0, "f", fx.RECEIVED) for i, (date, time) in enumerate([("2024-03-09", "12:00:00"), ("2024-03-16", "12:30:00"), ("2024-03-23", "12:30:00")])]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [tuple(r) for r in orders.repeat_order_pairs(fx.sales(spark, rows)).collect()] == [("a", 3, 1, 1 / 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
