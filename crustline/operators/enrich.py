"""Sales enrichment: category, ingredients, line revenue and weekday.

Both dimensions are joined with plain left equi-joins on the exact
``pizza_name``.  The dimensions are menu-sized; Spark broadcasts them when
their estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
adaptive execution turns a sort-merge join into a broadcast join at run time
when the measured side is small, so the fact table is never shuffled for a
small menu and still joins correctly when a menu grows past the threshold.

Dimension keys are not unique in the source system: an item listed twice
multiplies its sales rows.  That fan-out is kept on purpose, as the reports
built on top must equal plain join semantics; ``duplicate_category_mappings``
reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import day_of_week
from crustline.functions.sales import line_revenue, sales_lines


def with_categories(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join rows to every category row with an exactly equal pizza_name."""
    return rows.join(categories.select("pizza_name", "category"), "pizza_name", "left")


def with_ingredients(rows: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Left join rows to every ingredients row with an exactly equal pizza_name."""
    return rows.join(ingredients.select("pizza_name", "ingredients"), "pizza_name", "left")


def enrich_sales(
    sales: DataFrame,
    categories: DataFrame,
    ingredients: DataFrame,
    repartition: int | None = None,
    price_basis: str = "unit",
) -> DataFrame:
    """Positive-quantity sales lines with category, ingredients, total_price and day_of_week.

    ``repartition`` optionally spreads the lines round-robin before the joins
    (off by default: it costs a full shuffle and caps parallelism).
    ``price_basis`` says what ``price`` holds: ``"unit"`` (total_price is
    quantity times price, the standard) or ``"line"`` (price already is the
    line total and is taken as it is).
    """
    if price_basis not in ("unit", "line"):
        raise ValueError("price_basis must be 'unit' or 'line'")
    lines = sales_lines(sales)
    if repartition:
        lines = lines.repartition(repartition)
    joined = with_ingredients(with_categories(lines, categories), ingredients)
    # The join key first, then the sales columns as delivered (staged CSV copies
    # have six, the delivery table also source_file and received_at).
    sales_columns = [c for c in sales.columns if c not in ("pizza_name", "category", "ingredients")]
    return joined.select(
        "pizza_name",
        *sales_columns,
        "category",
        "ingredients",
        (line_revenue() if price_basis == "unit" else F.col("price")).alias("total_price"),
        day_of_week("order_date").alias("day_of_week"),
    )


def categorised_lines(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Positive-quantity lines joined to their categories (fan-out kept), with revenue."""
    return with_categories(sales_lines(sales), categories).withColumn("revenue", line_revenue())


# Checking SQL (DuckDB) over the input tables: the enriched lines.
ENRICH_SALES_SQL = f"""
SELECT s.pizza_name, s.order_id, s.order_date, s.order_time, s.quantity, s.price,
       s.source_file, s.received_at, c.category, i.ingredients,
       s.quantity * s.price AS total_price,
       {sqlf.day_of_week('s.order_date')} AS day_of_week
FROM pizza_sales s
LEFT JOIN pizza_categories c ON s.pizza_name = c.pizza_name
LEFT JOIN pizza_ingredients i ON s.pizza_name = i.pizza_name
WHERE s.quantity > 0
"""
