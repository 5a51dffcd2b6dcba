"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from crustline.functions.dates import (
    day_of_week,
    order_instant,
    sale_date,
    valid_date_text,
    valid_time_text,
)
from crustline.functions.sales import line_revenue, sales_lines

__all__ = [
    "day_of_week",
    "line_revenue",
    "order_instant",
    "sale_date",
    "sales_lines",
    "valid_date_text",
    "valid_time_text",
]
