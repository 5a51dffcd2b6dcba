"""Misspelt names against a plain edit distance, and the days on which levels change."""

import random
from functools import cache
from itertools import combinations

import numpy as np

from crustline.operators import levels, matching
from tests import fixtures as fx


def edits(a: str, b: str) -> int:
    @cache
    def of(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        return min(of(i - 1, j) + 1, of(i, j - 1) + 1, of(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return of(len(a), len(b))


def test_names_match_the_nearest_menu_item(spark):
    rng = random.Random(3)
    menu = ["x", "ab", "é", "margherita", "margarita", "𝒳𝒴_pizza", *("".join(rng.choices("abc", k=rng.randint(2, 9))) for _ in range(60))]
    names = []
    for _ in range(150):
        name = list(rng.choice(menu))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randint(0, 1)] = rng.choices("abcé", k=rng.randint(0, 1))
        names.append("".join(name))
    rows = [(i, "2024-01-01", "12:00:00", n, 0, 1.0, "f", fx.RECEIVED) for i, n in enumerate([*names, " Margherit ", "MARGHERIT", None, "  "])]
    categories = fx.categories(spark, [(m, "x") for m in menu[::2]] + [(" ", "x")])
    ingredients = fx.ingredients(spark, [(m, []) for m in menu[1::2]] + [(None, [])])
    for distance in (0, 1, 3):
        result = matching.unknown_name_matches(fx.sales(spark, rows), categories, ingredients, distance).collect()
        found = {r.unknown_name: (r.lines, r.menu_name, r.distance) for r in result}
        assert set(found) == {n for n in [*names, "margherit"] if n} - set(menu)
        assert found["margherit"][0] == 2 + names.count("margherit")
        for name, (_, item, apart) in found.items():
            best = min((edits(name, m), m.encode(), m) for m in menu)
            assert (apart, item) == ((best[0], best[2]) if best[0] <= distance else (None, None))


def cost(values, cuts, penalty):
    stretches = np.split(values, cuts)
    return sum(((s - s.mean()) ** 2).sum() for s in stretches) + penalty * values.var() * len(stretches)


def test_the_split_is_the_cheapest():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(20, 13)) + np.repeat(rng.normal(size=(20, 1)) * 4, 13, axis=1) * (np.arange(13) > 6)
    for shortest, penalty in ((1, 0.5), (3, 1.0), (3, 0.1), (7, 0.1)):
        for row, found in zip(values, levels.best_stretches(values, shortest, penalty)):
            splits = [c for k in range(13 // shortest) for c in combinations(range(1, 13), k) if min(np.diff([0, *c, 13])) >= shortest]
            assert min(np.diff([*found, 13])) >= min(shortest, 13)
            assert cost(row, found[1:], penalty) <= min(cost(row, c, penalty) for c in splits) * (1 + 1e-9)


def test_levels_of_a_pizza(spark):
    rows = [(i, f"2024-01-{i:02d}", "12:00:00", "a", 1, 10.0 if i <= 10 else 15.0, "f", fx.RECEIVED) for i in range(1, 21)]
    rows += [(99, "2024-01-05", "12:00:00", "b", 1, None, "f", fx.RECEIVED), (98, "2024-02-05", "12:00:00", "c", 1, 5.0, "f", fx.RECEIVED)]
    # An unlikely price does not count.
    rows += [(97, "2024-01-03", "12:00:00", "a", 1, 900.0, "f", fx.RECEIVED)]
    found = levels.revenue_change_points(fx.sales(spark, rows), "2024-01-01", "2024-01-20", 4, 2.0)
    assert sorted((r.pizza_name, str(r.start_date), str(r.end_date), r.mean_revenue) for r in found.collect()) == [
        ("a", "2024-01-01", "2024-01-10", 10.0), ("a", "2024-01-11", "2024-01-20", 15.0), ("b", "2024-01-01", "2024-01-20", 0.0)
    ]
