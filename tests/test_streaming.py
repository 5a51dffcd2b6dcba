"""Streaming jobs: results after a stop and a restart equal one uninterrupted run."""

import datetime
import tempfile

from pyspark.sql import functions as F

from crustline.operators.quality import quarantine_bad_sales
from crustline.streaming import jobs as st
from crustline.tables import SALES_SCHEMA
from tests import fixtures as fx


def _file(spark, folder, rows, name):
    spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _rows(file_no, base):
    t = datetime.datetime(2020, 3, 5, file_no, 0, 0)
    return [(r[0], r[1], r[2], r[3], r[4], r[5], f"f{file_no}.csv", t) for r in base]


def _stamp(folder, wave_no):
    """Give a wave's files a modification time after every earlier wave's."""
    import os

    for name in os.listdir(folder):
        stamp = 1_600_000_000 + 10 * wave_no
        os.utime(os.path.join(folder, name), (stamp, stamp))


def _landing(spark, waves):
    root = tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate(waves):
        _file(spark, f"{root}/landing", rows, f"wave={i:02d}")
        _stamp(f"{root}/landing/wave={i:02d}", i)
    return root


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_ingest_restart_keeps_every_row_once(spark):
    first, second = _rows(1, fx.SALES_ROWS), _rows(2, fx.SALES_ROWS[:3])
    root = _landing(spark, [first])
    glob = f"{root}/landing/wave=*"
    st.run_available(st.ingest_sales(st.sales_stream(spark, glob, 1), f"{root}/staged", f"{root}/ckpt"))
    st.run_available(st.ingest_sales(st.sales_stream(spark, glob, 1), f"{root}/staged", f"{root}/ckpt"))
    _file(spark, f"{root}/landing", second, "wave=01")
    _stamp(f"{root}/landing/wave=01", 1)
    st.run_available(st.ingest_sales(st.sales_stream(spark, glob, 1), f"{root}/staged", f"{root}/ckpt"))
    assert _same(spark.read.parquet(f"{root}/staged"), spark.createDataFrame(first + second, SALES_SCHEMA))


def test_dedupe_drops_copies_arriving_later(spark):
    rows = _rows(1, fx.SALES_ROWS[:4])
    root = _landing(spark, [rows + rows[:1], rows[:2]])
    st.run_available(st.dedupe_sales(st.sales_stream(spark, f"{root}/landing/wave=*", 1), f"{root}/out", f"{root}/ckpt"))
    out = st.read_deduped(spark, f"{root}/out")
    assert _same(out, spark.createDataFrame(rows, SALES_SCHEMA))


def test_running_aggregates_survive_a_restart(spark):
    root = _landing(spark, [_rows(1, fx.SALES_ROWS)])
    glob = f"{root}/landing/wave=*"
    cats = fx.categories(spark)
    st.run_available(st.revenue_by_category(st.sales_stream(spark, glob, 1), cats, f"{root}/t", f"{root}/ckpt"))
    _file(spark, f"{root}/landing", _rows(2, fx.SALES_ROWS), "wave=01")
    _stamp(f"{root}/landing/wave=01", 1)
    st.run_available(st.revenue_by_category(st.sales_stream(spark, glob, 1), cats, f"{root}/t", f"{root}/ckpt"))
    got = {r["category"]: (r["lines"], r["revenue"]) for r in st.read_published(spark, f"{root}/t", None).collect()}
    assert got == {"x": (4, 100.0), "y": (4, 27.0), "w": (2, None), None: (4, 18.5)}


def test_quarantine_sinks_together_equal_the_batch_labels(spark):
    rows = _rows(1, fx.SALES_ROWS)
    root = _landing(spark, [rows])
    clean_q, bad_q = st.quarantine_sales(st.sales_stream(spark, f"{root}/landing/wave=*"), f"{root}/c", f"{root}/q", f"{root}/ckpt")
    st.run_available(clean_q)
    st.run_available(bad_q)
    both = spark.read.parquet(f"{root}/c").withColumn("reason", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(f"{root}/q")
    )
    assert _same(both, quarantine_bad_sales(spark.createDataFrame(rows, SALES_SCHEMA)))


def test_counts_after_a_stop_mid_stream_equal_one_clean_run(spark):
    import time

    waves = [_rows(i, fx.SALES_ROWS) for i in range(1, 5)]
    root = _landing(spark, waves)
    glob = f"{root}/landing/wave=*"
    running = st.daily_pizza_counts(
        st.sales_stream(spark, glob, 1), f"{root}/t", f"{root}/ckpt", trigger={"processingTime": "1 second"}
    )
    deadline = time.time() + 120
    while (running.lastProgress is None or running.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    running.stop()
    st.run_available(st.daily_pizza_counts(st.sales_stream(spark, glob, 1), f"{root}/t", f"{root}/ckpt"))
    got = st.read_published(spark, f"{root}/t", None)
    rows = [r for w in waves for r in w]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    expected = (
        df.where(F.col("pizza_name").isNotNull())
        .groupBy(F.to_date("order_date").alias("sale_date"), "pizza_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    assert _same(got, expected)


def test_hourly_revenue_discards_lines_behind_the_watermark(spark):
    t = datetime.datetime(2020, 3, 10, 1, 0, 0)
    first = [
        (1, "2020-03-01", "10:15:00", "a", 1, 5.0, "f1.csv", t),
        (2, "2020-03-06", "12:00:00", "a", 1, 7.0, "f1.csv", t),
    ]
    on_time = [(4, "2020-03-06", "13:00:00", "a", 1, 9.0, "f2.csv", t + datetime.timedelta(days=1))]
    # Ordered on 2020-03-01 11:30 and delivered two batches after the watermark reached 2020-03-04 12:00.
    late = [(3, "2020-03-01", "11:30:00", "a", 2, 5.0, "f3.csv", t + datetime.timedelta(days=2))]
    root = _landing(spark, [first, on_time, late])
    query = st.hourly_revenue(st.sales_stream(spark, f"{root}/landing/wave=*", 1), f"{root}/h", f"{root}/ckpt", delay="2 days")
    st.run_available(query)
    rows = [(r["hour_start"], r["lines"], r["revenue"]) for r in spark.read.parquet(f"{root}/h").collect()]
    assert rows == [(datetime.datetime(2020, 3, 1, 10, 0), 1, 5.0)]
