"""Names and schemas of the input tables, and a reader for a folder holding them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES = "pizza_sales"
HISTORY = "sales_history"
INGREDIENTS = "pizza_ingredients"
CATEGORIES = "pizza_categories"
CSV_LINES = "sales_csv_lines"

INPUT_TABLES = (SALES, HISTORY, INGREDIENTS, CATEGORIES, CSV_LINES)

# Columns of a delivered sales line, in the order of a well-formed CSV header.
SALES_CSV_COLUMNS = ("order_id", "order_date", "order_time", "pizza_name", "quantity", "price")

SALES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("pizza_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

SALES_SCHEMA = T.StructType(
    SALES_CSV_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    SALES_CSV_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())]
)

INGREDIENTS_SCHEMA = T.StructType(
    [T.StructField("pizza_name", T.StringType()), T.StructField("ingredients", T.ArrayType(T.StringType()))]
)

CATEGORIES_SCHEMA = T.StructType(
    [T.StructField("pizza_name", T.StringType()), T.StructField("category", T.StringType())]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    SALES: SALES_SCHEMA,
    HISTORY: HISTORY_SCHEMA,
    INGREDIENTS: INGREDIENTS_SCHEMA,
    CATEGORIES: CATEGORIES_SCHEMA,
    CSV_LINES: CSV_LINES_SCHEMA,
}

SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
