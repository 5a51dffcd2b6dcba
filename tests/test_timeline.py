"""Rushes of orders."""

from datetime import datetime, timedelta

from crustline.operators.timeline import sales_rushes
from crustline.tables import SALES_SCHEMA

RECEIVED = datetime(2024, 6, 1)


def _rows(times):
    return [(i, t.strftime("%Y-%m-%d"), t.strftime("%H:%M:%S"), "a", 2, 5.0, "f.csv", RECEIVED) for i, t in enumerate(times)]


def test_rushes_go_on_over_many_weeks_and_sales_are_read_once(spark):
    start, day = datetime(2024, 1, 1, 12), timedelta(days=1)
    long = [start + 4 * day * i for i in range(12)]
    apart = [long[-1] + 20 * day, long[-1] + 20 * day + timedelta(minutes=1)]
    rows = _rows([*long, *apart])
    read = spark.sparkContext.accumulator(0)

    def told(row):
        read.add(1)
        return row

    sales = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(told), SALES_SCHEMA)
    found = {tuple(r) for r in sales_rushes(sales, 5 * 24 * 3600, 2).collect()}
    assert found == {("a", long[0], long[-1], 12, 24), ("a", *apart, 2, 4)}
    assert read.value == len(rows)


def test_short_rushes_around_the_turn_of_a_week(spark):
    turn, minute = datetime(2024, 1, 4), timedelta(minutes=1)
    runs = [[turn + m * minute for m in ms] for ms in ((-90, -89), (-60, -59, -58), (-2, 0, 3), (40, 41), (90,))]
    found = sales_rushes(spark.createDataFrame(_rows(sum(runs, [])), SALES_SCHEMA), 300, 2).collect()
    assert {(r.started_at, r.ended_at, r.orders) for r in found} == {(r[0], r[-1], len(r)) for r in runs[:4]}
