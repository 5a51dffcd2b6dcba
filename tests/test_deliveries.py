"""Screened deliveries, closed months that stay as they are, and refreshes stopped midway."""

import os
import statistics
import tempfile
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from crustline.operators.quality import quarantine_bad_sales
from crustline.plans import closing, deliveries, store
from crustline.tables import CATEGORIES, SALES, read_table
from tests import fixtures as fx


def test_screening_equals_a_plain_one(spark, data_dir):
    sales = read_table(spark, os.path.join(data_dir, "odd"), SALES)
    rows = defaultdict(list)
    for r in quarantine_bad_sales(sales).collect():
        rows[r.source_file].append((r.received_at, r.reason is not None))
    order = sorted(rows, key=lambda f: (min(rows[f])[0], f))
    for compared in (3, 4):
        root = tempfile.mkdtemp(prefix="screen-")
        found = {r.source_file: r for r in deliveries.screen_deliveries(sales, root, compared, 1.5, 0.2).collect()}
        assert list(found) and set(found) == set(order)
        for i, file in enumerate(order):
            usual = statistics.median(len(rows[f]) for f in order[i - compared : i]) if i >= compared else None
            share = sum(bad for _, bad in rows[file]) / len(rows[file])
            held = share > 0.2 or (usual is not None and not usual / 1.5 <= len(rows[file]) <= usual * 1.5)
            assert found[file][1:3] == (len(rows[file]), usual) and abs(found[file].bad_share - share) < 1e-9
            assert found[file].status == ("held" if held else "accepted")
        counts = {name: store.read_current(spark, f"{root}/{name}_sales").count() for name in ("accepted", "held")}
        assert counts["held"] == sum(r.rows for r in found.values() if r.status == "held") > 0
        assert sum(counts.values()) == sales.count()


def line(order, date, quantity, received, price=10.0):
    return (order, date, "12:00:00", "a", quantity, price, "f", datetime.fromisoformat(received))


def test_closed_months_keep_their_entries(spark):
    rows = [
        line(1, "2024-01-05", 1, "2024-01-06"),
        line(2, "2024-01-05", 1, "2024-02-11"),  # the instant of January's close still counts
        line(1, "2024-01-05", 3, "2024-02-12"),  # corrected after January's close
        line(3, "2024-01-31", 1, "2024-02-11 00:00:01"),
        line(3, "2024-02-01", 1, "2024-04-01"),  # moved to another month
    ]
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/entries"
    closing.close_months(fx.sales(spark, rows[:2]), ledger, 10, "2024-01")
    first = [("2024-01", "2024-01", 2, 20.0)]
    assert [tuple(r) for r in closing.read_ledger(spark, ledger).collect()] == first
    # A row that turns up later, with an early receipt, changes no closed month.
    rows.append(line(4, "2024-01-01", 7, "2024-01-02"))
    for _ in range(2):
        closing.close_months(fx.sales(spark, rows), ledger, 10, "2024-04")
    assert sorted(map(tuple, closing.read_ledger(spark, ledger).collect())) == first + [
        ("2024-02", "2024-01", 2, 30.0), ("2024-03", "2024-01", 1, -10.0), ("2024-03", "2024-02", 1, 10.0)
    ]
