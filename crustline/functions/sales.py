"""Sales lines and their revenue.

A sales line is a delivered row with a quantity above 0 (zero, negative and
NULL quantities are refunds, cancellations or junk).  Its revenue is quantity
times price as delivered; a NULL price gives NULL revenue, which sums ignore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_revenue() -> Column:
    return F.col("quantity") * F.col("price")


def sales_lines(sales: DataFrame) -> DataFrame:
    """Rows with quantity above 0, repeated rows kept.

    The predicate compares the bare column with a literal, so it reaches the
    Parquet scan as a pushed filter.
    """
    return sales.where(F.col("quantity") > 0)
