"""Corrections and silent pizzas from a stream equal SQL over all rows, however rows arrive."""

import os
import tempfile
from datetime import datetime, timedelta

import duckdb
import pytest

from crustline.functions.sql_fragments import fill
from crustline.streaming import jobs, watch
from crustline.tables import SALES_SCHEMA

START = datetime(2024, 1, 30)


def row(order, pizza, day, quantity, price=5.0, file="f"):
    return (order, "2024-01-01", "12:00:00", pizza, quantity, price, file, START + timedelta(days=day))


# Made-up deliveries: corrections within and beyond the wait, two rows of one
# instant in different files, repeated rows and rows that arrive late.
WAVES = [
    [row(1, "a", 0, 1), row(1, "a", 0, 1), row(2, "b", 1, 1, None), row(3, None, 1, 1), row(9, "c", 0, 3)],
    [row(1, "a", 2, 0), row(2, "b", 3, 1, 4.0), row(1, "a", 2, 2, file="g"), row(4, "a", 9, 1)],
    [row(9, "c", 20, 1), row(1, "a", 1, 7), row(4, "a", 9, 1), row(2, "b", 30, 5), row(None, "a", 12, 1)],
    [row(4, "a", 40, 0)],
]


def land(spark, folder, wave):
    spark.createDataFrame(WAVES[wave], SALES_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/wave={wave}")
    for name in os.listdir(f"{folder}/landing/wave={wave}"):
        os.utime(f"{folder}/landing/wave={wave}/{name}", (1_600_000_000 + wave, 1_600_000_000 + wave))


def by_sql(spark, sql):
    con = duckdb.connect()
    con.register("pizza_sales", spark.createDataFrame(sum(WAVES, []), SALES_SCHEMA).toArrow())
    return sorted(con.execute(sql).fetchall(), key=repr)


@pytest.mark.parametrize("files_at_once", [1, 4])
def test_results_do_not_depend_on_batches_or_restarts(spark, files_at_once):
    folder = tempfile.mkdtemp(prefix="watch-")
    for waves in ((0, 1), (2, 3)):  # the streams stop between the two and start again
        for wave in waves:
            land(spark, folder, wave)
        stream = jobs.sales_stream(spark, f"{folder}/landing/wave=*", files_at_once)
        jobs.run_available(watch.watch_corrections(stream, f"{folder}/versions", f"{folder}/ckpt-1", 5))
        jobs.run_available(watch.watch_silence(stream, f"{folder}/sold", f"{folder}/ckpt-2", 7 * 86400))
    found = sorted(map(tuple, watch.read_corrections(spark, f"{folder}/versions").collect()), key=repr)
    assert found == by_sql(spark, fill(watch.CORRECTIONS_SQL, days=5)) and len(found) > 2
    found = sorted(map(tuple, watch.read_silences(spark, f"{folder}/sold", 7 * 86400).collect()), key=repr)
    assert found == by_sql(spark, fill(watch.SILENCES_SQL, seconds=7 * 86400)) and len(found) > 2


def test_a_silence_is_reported_before_the_next_sale(spark):
    folder = tempfile.mkdtemp(prefix="watch-")
    land(spark, folder, 0)
    land(spark, folder, 1)
    jobs.run_available(watch.watch_silence(jobs.sales_stream(spark, f"{folder}/landing/wave=*"), f"{folder}/sold", f"{folder}/ckpt", 7 * 86400))
    assert [r.pizza_name for r in watch.read_silences(spark, f"{folder}/sold", 7 * 86400).collect()] == ["c"]
