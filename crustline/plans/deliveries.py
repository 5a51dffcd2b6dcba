"""Screening of deliveries before they enter the batch.

A file that is far smaller, larger or dirtier than usual is held back whole,
so that a person can look at it, and all other files go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.operators.quality import quarantine_bad_sales
from crustline.plans import store


def screened(sales: DataFrame, compared: int, factor: float, most_bad: float) -> DataFrame:
    """One row per delivered file with its ``status``, ``accepted`` or ``held``.

    The usual number of rows is the median of the ``compared`` files before it,
    by first receipt; the first files have none.  Later files never matter.
    """
    per_file = quarantine_bad_sales(sales).groupBy("source_file").agg(
        F.min("received_at").alias("first"), F.count(F.lit(1)).alias("rows"), F.avg(F.col("reason").isNotNull().cast("int")).alias("bad_share")
    )
    # One row per file; each looks at a fixed number of others.
    before = Window.orderBy("first", "source_file").rowsBetween(-compared, -1)
    sizes = F.array_sort(F.collect_list("rows").over(before))
    middle = (F.get(sizes, F.lit((compared - 1) // 2)) + F.get(sizes, F.lit(compared // 2))) / 2
    found = per_file.withColumn("usual_rows", F.when(F.size(sizes) == compared, middle))
    unusual = (F.col("rows") < F.col("usual_rows") / factor) | (F.col("rows") > F.col("usual_rows") * factor)
    held = (F.col("bad_share") > most_bad) | F.coalesce(unusual, F.lit(False))
    return found.select("source_file", "rows", "usual_rows", "bad_share", F.when(held, "held").otherwise("accepted").alias("status"))


def screen_deliveries(sales: DataFrame, root: str, compared: int, factor: float, most_bad: float) -> DataFrame:
    """Screen all files, publish ``accepted_sales`` and ``held_sales`` under ``root`` and return the report."""
    report = store.publish_and_read(screened(sales, compared, factor, most_bad), f"{root}/screened_files")
    held = report.where("status = 'held'").select(F.col("source_file").alias("held_file"))
    same = F.col("source_file").eqNullSafe(F.col("held_file"))
    store.publish(sales.join(held, same, "left_anti"), f"{root}/accepted_sales")
    store.publish(sales.join(held, same, "left_semi"), f"{root}/held_sales")
    return report
