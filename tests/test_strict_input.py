"""Odd values, copies and layouts that must not change or stop a report."""

import datetime
import os
import random
import tempfile

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from crustline.operators import calendar, orders, quality, sketches
from crustline.operators.components import connected_components
from crustline.streaming import jobs as st
from crustline.tables import SALES_SCHEMA
from tests import fixtures as fx
from tests.test_streaming import _file, _landing, _rows, _same, _stamp


def test_time_with_a_line_break_is_bad_and_stops_no_report(spark):
    row = (1, "2020-03-01", "12:00:00\n", "a", 1, 1.0, "f1.csv", fx.RECEIVED)
    sales = fx.sales(spark, [row, *fx.SALES_ROWS])
    bad = quality.quarantine_bad_sales(sales).where("reason = 'bad_time'").collect()
    assert [r.order_time for r in bad] == ["12:00:00\n"]
    assert calendar.first_and_last_sale_per_pizza(sales).count() > 0
    assert calendar.delivery_delay_by_file(sales).count() == 1


def test_sample_does_not_depend_on_the_layout(spark):
    sales = fx.sales(spark, fx.SALES_ROWS * 40)
    samples = [
        sorted(map(str, sketches.stratified_sample_by_category(sales.repartition(n), fx.categories(spark), 0.4).collect()))
        for n in (1, 3, 7)
    ]
    assert samples[0] == samples[1] == samples[2]
    assert len(set(samples[0])) < len(samples[0]) < 40 * 7


def test_rules_need_enough_orders(spark):
    basket = [(1, "2020-03-01", "12:00:00", p, 1, 1.0, "f1.csv", fx.RECEIVED) for p in ("a", "b")]
    assert orders.association_rules(fx.sales(spark, basket), min_orders=20).count() == 0


def test_frequent_sets_are_mined_once_from_baskets_of_several_pizzas(spark, monkeypatch):
    fit, mined = FPGrowth.fit, []
    monkeypatch.setattr(FPGrowth, "fit", lambda self, rows: mined.append(rows.count()) or fit(self, rows))
    lines = [(i, "2020-03-01", "12:00:00", p, 1, 1.0, "f1.csv", fx.RECEIVED) for i in range(8) for p in ("a", "b", None)[: 1 + i % 2]]
    lines.append((9, "2020-03-01", "12:00:00", None, 1, 1.0, "f1.csv", fx.RECEIVED))
    rules = orders.association_rules(fx.sales(spark, lines), min_orders=4, min_confidence=0.1).collect()
    assert {(*r.antecedent, r.consequent, r.orders, r.confidence, r.lift) for r in rules} == {
        ("a", "b", 4, 0.5, 0.5 / (4 / 9)), ("b", "a", 4, 1.0, 1 / (8 / 9)),
    }
    assert mined == [4]


def test_repeat_orders_cross_period_borders(spark):
    first = datetime.datetime(2020, 3, 1)
    days = [0, 0, 6, 13, 20.5, 40]
    rows = []
    for i, day in enumerate(days):
        at = first + datetime.timedelta(days=day)
        rows.append((i, f"{at:%Y-%m-%d}", f"{at:%H:%M:%S}", "a", 1, 1.0, "f1.csv", fx.RECEIVED))
    found = orders.repeat_order_pairs(fx.sales(spark, rows + rows[:2])).collect()
    assert [(r.pizza_name, r.orders, r.pairs, r.share) for r in found] == [("a", 6, 3, 0.5)]


def test_quotes_wrap_a_field_only_at_its_edges(spark):
    # Made-up file lines: an inch mark inside a name, a wrapped comma, an unwrapped one.
    texts = ['1,2020-03-01,12:00:00,5" deep,1,2.5', '1,2020-03-01,12:00:00,"a, b",1,2.5', "1,2020-03-01,12:00:00,a, b,1,2.5", '1,2020-03-01,12:00:00,"",1,2.5', ",,,,,"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts, 2)], "file_name string, line_no int, line string")
    assert {r.line_no: r.problem for r in quality.csv_parse_errors(lines).collect()} == {4: "field_count", 6: "bad_order_id"}


def test_components_of_a_long_chain(spark):
    names = [f"n{i:03d}" for i in range(300)]
    order = random.Random(5).sample(names, 300)
    chain = [*zip(order, order[1:]), ("x", "y"), ("y", "x"), ("x", "x")]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert roots == {n: "n000" for n in names} | {"x": "x", "y": "x"}


def test_late_new_rows_survive_stream_deduplication(spark):
    new, old = _rows(9, fx.SALES_ROWS[:3]), [(*fx.SALES_ROWS[4][:7], datetime.datetime(2018, 1, 1))]
    root = _landing(spark, [new, new[:1] + old, old])
    _stamp(f"{root}/landing/wave=00", -100_000_000)  # years older than the other files
    query = st.dedupe_sales(st.sales_stream(spark, f"{root}/landing/wave=*", 1), f"{root}/out", f"{root}/ckpt")
    st.run_available(query)
    assert _same(st.read_deduped(spark, f"{root}/out"), spark.createDataFrame(new + old, SALES_SCHEMA))


def test_new_checkpoint_on_an_existing_target_loses_no_batch(spark):
    root = _landing(spark, [_rows(1, fx.SALES_ROWS[:3])])
    for name, rows in (("a", None), ("b", _rows(2, fx.SALES_ROWS[4:]))):
        if rows:
            _file(spark, f"{root}/landing", rows, "wave=01")
            _stamp(f"{root}/landing/wave=01", 1)
        stream = st.sales_stream(spark, f"{root}/landing/wave=*")
        st.run_available(st.latest_lines_upsert(stream, f"{root}/t", f"{root}/upsert-{name}"))
        st.run_available(st.daily_pizza_counts(stream, f"{root}/c", f"{root}/counts-{name}"))
    assert st.read_upserted(spark, f"{root}/t").count() == 3 + 5
    assert st.read_published(spark, f"{root}/c", None).agg(F.sum("lines")).first()[0] == 3 + 5
