"""Reports without exact SQL, checked against brute-force computations and their stated error bounds."""

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest

from crustline.functions.sql_fragments import fill
from crustline.operators import ingredients as ing_ops
from crustline.operators import orders, sketches
from crustline.tables import CATEGORIES, INGREDIENTS, SALES, read_table
from tests.compare import assert_matches_sql, duck


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _baskets(folder):
    rows = duck(folder).execute(
        "SELECT order_id, list_sort(list_distinct(list(pizza_name) FILTER (WHERE pizza_name IS NOT NULL))) "
        "FROM pizza_sales WHERE quantity > 0 AND order_id IS NOT NULL GROUP BY order_id"
    ).fetchall()
    return [tuple(items or []) for _, items in rows]


def _support(baskets, m):
    counts = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for subset in itertools.combinations(b, size):
                counts[subset] += 1
    return {s: n for s, n in counts.items() if n >= m}


def test_frequent_sets_equal_enumeration(spark, folder):
    m = 3
    expected = _support(_baskets(folder), m)
    got = {tuple(r["items"]): r["orders"] for r in orders.frequent_pizza_sets(read_table(spark, folder, SALES), m).collect()}
    assert got == expected
    for items, n in got.items():
        for sub in itertools.combinations(items, len(items) - 1):
            if sub:
                assert got[sub] >= n


def test_association_rules_equal_enumeration(spark, folder):
    m, c = 2, 0.05
    baskets = _baskets(folder)
    sup = _support(baskets, m)
    total = len(baskets)
    expected = {}
    for items, n in sup.items():
        if len(items) < 2:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            conf = n / sup[x]
            if conf >= c:
                expected[(x, y)] = (n, conf, conf / (sup[(y,)] / total))
    got = orders.association_rules(read_table(spark, folder, SALES), m, c).collect()
    assert len(got) == len(expected)
    for r in got:
        n, conf, lift = expected[(tuple(r["antecedent"]), r["consequent"])]
        assert r["orders"] == n
        assert math.isclose(r["confidence"], conf, rel_tol=1e-9)
        assert math.isclose(r["lift"], lift, rel_tol=1e-9)


def test_pairs_with_one_order_equal_sql(spark, folder):
    assert_matches_sql(
        orders.pizza_pair_cooccurrence(read_table(spark, folder, SALES), 1),
        folder,
        fill(orders.PIZZA_PAIR_COOCCURRENCE_SQL, min_orders=1),
    )


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_prefix_filtered_similarity_finds_every_pair(spark, folder, threshold):
    assert_matches_sql(
        ing_ops.pizza_ingredient_similarity(read_table(spark, folder, INGREDIENTS), threshold),
        folder,
        fill(ing_ops.PIZZA_INGREDIENT_SIMILARITY_SQL, threshold=threshold),
    )


def test_similar_groups_are_connected_components(spark, folder):
    threshold = 0.4
    pairs = duck(folder).execute(fill(ing_ops.PIZZA_INGREDIENT_SIMILARITY_SQL, threshold=threshold)).fetchall()
    groups = {r["pizza_name"]: (r["group_id"], r["group_size"]) for r in
              ing_ops.similar_pizza_groups(read_table(spark, folder, INGREDIENTS), threshold).collect()}
    parent = {n: n for n in groups}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, *_ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in groups:
        members[find(n)].append(n)
    for root, names in members.items():
        for n in names:
            assert groups[n] == (min(names), len(names))


def test_approx_distinct_orders_within_bound(spark, folder):
    exact = dict(duck(folder).execute(
        "SELECT CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) d, count(DISTINCT order_id) FROM pizza_sales "
        "WHERE quantity > 0 AND order_id IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r[0]: r[1] for r in sketches.approx_distinct_orders_by_day(read_table(spark, folder, SALES)).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_are_order_values_of_the_right_rank(spark, folder):
    values = sorted(v for (v,) in duck(folder).execute(
        "SELECT sum(quantity * price) FROM pizza_sales WHERE quantity > 0 AND order_id IS NOT NULL "
        "GROUP BY order_id HAVING sum(quantity * price) IS NOT NULL"
    ).fetchall())
    n = len(values)
    for r in sketches.approx_order_value_quantiles(read_table(spark, folder, SALES)).collect():
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r["value"], rel_tol=1e-9)]
        assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_pizzas_within_bound(spark, folder):
    k = 5
    counts = dict(duck(folder).execute(
        "SELECT pizza_name, count(*) FROM pizza_sales WHERE quantity > 0 AND pizza_name IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in sketches.approx_top_pizzas(read_table(spark, folder, SALES), k).collect()}
    assert len(got) == min(k, len(counts))
    kth = sorted(counts.values(), reverse=True)[k - 1]
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.005 * total
        assert counts[name] >= kth - 0.01 * total
    for name, n in counts.items():
        if n > kth + 0.01 * total:
            assert name in got


def test_stratified_sample_fraction_per_category(spark, folder):
    f = 0.3
    sales, cats = read_table(spark, folder, SALES), read_table(spark, folder, CATEGORIES)
    sample = sketches.stratified_sample_by_category(sales, cats, f, seed=3)
    again = sketches.stratified_sample_by_category(sales, cats, f, seed=3)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    joined = dict(duck(folder).execute(
        "SELECT c.category, count(*) FROM pizza_sales s LEFT JOIN pizza_categories c ON s.pizza_name = c.pizza_name "
        "WHERE s.quantity > 0 GROUP BY 1"
    ).fetchall())
    kept = Counter(r["category"] for r in sample.collect())
    for cat, n in joined.items():
        assert abs(kept.get(cat, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
