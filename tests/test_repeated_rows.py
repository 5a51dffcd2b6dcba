"""How rows that repeat or correct others are brought together."""

from datetime import datetime
from crustline.streaming.jobs import merged_lines, unknown_rows
from crustline.tables import SALES_SCHEMA


def test_more_streamed_rows_are_compared_by_more_tasks(spark):
    rows = [(i, None, "12:00:00", "a", 1, 5.0, "f.csv", datetime(2024, 1, 1 + i % 3) if i else None) for i in range(300)]
    known = spark.createDataFrame(rows[:100], SALES_SCHEMA)
    fresh = unknown_rows(spark.createDataFrame(rows + rows[50:200], SALES_SCHEMA), known, 10)
    assert fresh.rdd.getNumPartitions() == 55
    assert sorted(r.order_id for r in fresh.collect()) == list(range(100, 300))


def test_more_order_lines_are_merged_by_more_tasks(spark):
    rows = [(i, "2024-01-01", "12:00:00", "a", 1, 5.0, "f.csv", datetime(2024, 1, 2)) for i in range(300)]
    later = [(*r[:4], 2, *r[5:7], datetime(2024, 1, 3)) for r in rows[:100]]
    merged = merged_lines(spark.createDataFrame(rows, SALES_SCHEMA), spark.createDataFrame(later, SALES_SCHEMA), 10)
    assert merged.rdd.getNumPartitions() == 40
    assert merged.count() == 300 and merged.where("quantity = 2").count() == 100
