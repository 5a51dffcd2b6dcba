"""Days on which a pizza's daily revenue moved to a new level.

The period is cut into the stretches with the smallest total of squared
differences from their means and a penalty for every stretch.  The best cut of
the first days is found from the best cuts of fewer days.  A series has one
number per day, so a task holds a few calendars at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.functions.dates import sale_date
from crustline.functions.sales import line_revenue, sales_lines
from crustline.operators.prices import without_price_outliers


SERIES = 256  # split at a time


def best_stretches(values: np.ndarray, shortest: int, penalty: float) -> list[list[int]]:
    """For every row of ``values``, the first days of the stretches of its cheapest split, beginning with 0.

    A stretch costs its squared differences from its mean, and ``penalty``
    times the variance of the whole row.
    """
    rows, n = values.shape
    centred = values - values.mean(axis=1, keepdims=True)
    fixed = penalty * (centred * centred).mean(axis=1)
    if n < 2 * shortest:
        return [[0]] * rows
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred * centred))
    cost, begins = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), int)
    cost[:, 0] = 0
    for end in range(shortest, n + 1):
        starts = slice(0, end - shortest + 1)
        total = cost[:, starts] + squares[:, end, None] - squares[:, starts]
        total -= (sums[:, end, None] - sums[:, starts]) ** 2 / (end - np.arange(end - shortest + 1))
        begins[:, end] = total.argmin(axis=1)
        cost[:, end] = total.min(axis=1) + fixed
    out = []
    for row in range(rows):
        cuts, end = [], n
        while end and fixed[row]:
            end = int(begins[row, end])
            cuts.append(end)
        out.append(cuts[::-1] or [0])
    return out


def revenue_change_points(sales: DataFrame, start: str, end: str, shortest: int, penalty: float) -> DataFrame:
    """Per pizza sold between two days, both included, the stretches of steady daily revenue.

    Days without sales count 0, and lines with an unlikely price do not count.
    """
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = (last - first).days + 1
    lines = sales_lines(without_price_outliers(sales)).where("pizza_name IS NOT NULL")
    day = F.datediff(sale_date("order_date"), F.lit(first)).alias("day")
    daily = lines.groupBy("pizza_name", day).agg(F.sum(F.coalesce(line_revenue(), F.lit(0.0))).alias("revenue"))
    series = daily.where(F.col("day").between(0, days - 1)).groupBy("pizza_name").agg(F.collect_list(F.struct("day", "revenue")).alias("days"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SERIES):
                part, out = batch.slice(at, SERIES), []
                values = np.zeros((len(part), days))
                for row, known in enumerate(part.column("days").to_pylist()):
                    values[row, [d["day"] for d in known]] = [d["revenue"] for d in known]
                for name, own, cuts in zip(part.column("pizza_name").to_pylist(), values, best_stretches(values, shortest, penalty)):
                    for a, b in zip(cuts, [*cuts[1:], days]):
                        out.append((name, first + timedelta(a), first + timedelta(b - 1), float(own[a:b].mean())))
                types = (pa.string(), pa.date32(), pa.date32(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["pizza_name", "start_date", "end_date", "mean_revenue"])

    # The rows are few and small but take long, so they are dealt to all cores.
    spread = series.repartition(sales.sparkSession.sparkContext.defaultParallelism, "pizza_name")
    return spread.mapInArrow(split, "pizza_name string, start_date date, end_date date, mean_revenue double")
