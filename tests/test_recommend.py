"""Recommendations on planted habits, and stored quantile summaries against exact ranks."""

import os
import random

import duckdb

from crustline.operators import recommend, sketches
from crustline.plans import catalog
from crustline.tables import SALES, read_table
from tests import fixtures as fx


def orders(baskets, date):
    return [(i, date, "12:00:00", p, 1, 5.0, "f", fx.RECEIVED) for i, basket in baskets for p in basket]


def test_pizzas_that_go_together_are_suggested(spark):
    rng = random.Random(1)
    liked = [f"p{i:02d}" for i in range(30)]
    habits = [{"x", "y"} if i % 100 == 0 else {"s", "t", liked[0]} if i % 20 == 1 else {"s"} if i % 40 == 2 else set() for i in range(1000)]
    earlier = [(i, {*rng.sample(liked, rng.randint(1, 3)), *habits[i]}) for i in range(1000)]
    # Numbers choose what is hidden: the name at position 1 + number modulo size.
    later = [(2003, ["p05", "x", "y"]), (2005, ["s", "t"]), (2004, ["alone"]), (-1, ["s", "t", "u"])]
    sales = fx.sales(spark, orders(earlier, "2024-01-01") + orders(later, "2024-02-01") + orders([(2007, ["a", "b"])], "not a date"))
    found = {}
    for r in recommend.basket_recommendations(sales, "2024-01-15").orderBy("order_id", "position").collect():
        found.setdefault(r.order_id, []).append(r.pizza_name)
    assert set(found) == {2003, 2005, -1}
    assert all(len(set(names)) == len(names) == 10 for names in found.values())
    assert found[2003][0] == "y"  # hidden; never sold apart from x
    assert "t" in found[2005][:2]  # hidden; often sold with s, as is p00
    assert not {"s", "t"} & set(found[-1])  # u is hidden, these show


def test_equal_baskets_are_worked_out_once_from_the_best_pairs(spark, monkeypatch):
    names = [f"p{i:02d}" for i in range(40)]
    earlier = [(i, names) for i in range(10)]
    later = [(1000 + 3 * i, ["p00", "p01", "p02"]) for i in range(50)]
    stored, rows = recommend.stored, {}

    def counted(df, label):
        df = stored(df, label)
        rows[label] = df.count()
        return df

    monkeypatch.setattr(recommend, "stored", counted)
    sales = fx.sales(spark, orders(earlier, "2024-01-01") + orders(later, "2024-02-01"))
    found = recommend.basket_recommendations(sales, "2024-01-15").collect()
    assert len(found) == 500 and len({r.order_id for r in found}) == 50
    assert rows["distinct-baskets"] == 1
    assert rows["pizza-pairs"] == 40 * 12  # ten for each pizza, and as many as a basket shows


def test_no_earlier_orders(spark):
    sales = fx.sales(spark, orders([(1, ["a", "b"])], "2024-02-01"))
    assert recommend.basket_recommendations(sales, "2024-01-15").count() == 0


def test_quantiles_of_periods_come_within_their_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sales = read_table(spark, folder, SALES)
    daily = sketches.daily_order_values(sales).checkpoint()
    periods = [*catalog.VALUE_PERIODS, ("2024-05-01", "2024-05-01"), ("1999-01-01", "1999-01-02"), ("2024-01-02", "2024-01-01")]
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE o AS SELECT * FROM (
        SELECT order_id, sum(quantity * price) AS value, min(CASE WHEN regexp_full_match(order_date, '\\d{{4}}-\\d\\d-\\d\\d')
               THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) AS day
        FROM '{folder}/{SALES}.parquet' WHERE quantity > 0 AND order_id IS NOT NULL GROUP BY 1) WHERE value IS NOT NULL AND day IS NOT NULL""")
    found = sketches.order_value_quantiles_by_period(daily, periods).collect()
    assert len(found) == 3 * len(periods)
    for r in found:
        n, below, upto = con.execute(
            "SELECT count(*), count(*) FILTER (value < $v - 1e-9), count(*) FILTER (value <= $v + 1e-9) FROM o WHERE day BETWEEN $a AND $b",
            {"v": r.value, "a": r.start_date, "b": r.end_date},
        ).fetchone()
        assert r.orders == n and (r.value is None) == (n == 0)
        if n:
            assert below < upto and below + 1 - 0.01 * n - 1 <= r["quantile"] * n <= upto + 0.01 * n + 1
