"""Validation, profiling and inspection of the inputs.

Checks never drop or clean rows: they label them (a quarantine reason, a
header problem, a parse problem) so that accepted and rejected rows together
are always the whole input.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import sale_date, valid_time_text
from crustline.functions.text import normal_form
from crustline.tables import INPUT_TABLES, SALES_COLUMNS, SALES_CSV_COLUMNS, SCHEMAS


# Reasons of the quarantine, in the order in which they are tested.
QUARANTINE_REASONS = ("missing_order_id", "bad_date", "bad_time", "missing_pizza", "bad_quantity", "bad_price")


def _blank(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\s", "") == ""


def quarantine_reason() -> Column:
    """The first failing check of a sales row, NULL when it passes all of them."""
    return (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(sale_date("order_date").isNull(), "bad_date")
        .when(~valid_time_text("order_time"), "bad_time")
        .when(F.col("pizza_name").isNull() | _blank(F.col("pizza_name")), "missing_pizza")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("price").isNull() | (F.col("price") < 0), "bad_price")
    )


def quarantine_bad_sales(sales: DataFrame) -> DataFrame:
    """Every row with its quarantine reason (NULL for accepted rows)."""
    return sales.select(*SALES_COLUMNS, quarantine_reason().alias("reason"))


def split_accepted(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (without the reason) and quarantined rows (with it)."""
    accepted = labelled.where(F.col("reason").isNull()).drop("reason")
    quarantined = labelled.where(F.col("reason").isNotNull())
    return accepted, quarantined


def null_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and blank texts of every column of every named table.

    Each table is scanned once: all its counts are one aggregation whose
    single row is then turned into one row per column.
    """
    parts = []
    for table, df in named.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        cols = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count(F.when(_blank(c), 1)).alias(f"b{i}"))
                blanks = F.col(f"b{i}")
            else:
                blanks = F.lit(None).cast("bigint")
            cols.append(
                F.struct(
                    F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), blanks.alias("blanks")
                )
            )
        row = df.agg(*aggs)
        parts.append(
            row.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"), F.explode(F.array(*cols)).alias("c"))
            .select("table_name", "c.column_name", "rows", "c.nulls", "c.blanks")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_metrics(named: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named dataset, as one plan (one scan per dataset)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SAMPLE_ORDER = ("received_at", "order_id", "pizza_name", "order_date", "order_time", "quantity", "price", "source_file")


def sample_sales(sales: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed total order, whatever the file layout."""
    order = [F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]
    top = sales.orderBy(*order).limit(n)
    # The window sorts the ``n`` kept rows only.
    return top.select(*SALES_COLUMNS, F.row_number().over(Window.orderBy(*order)).alias("position"))


def normalize_pizza_names(sales: DataFrame, categories: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each distinct raw name, its normal form, its number of rows and whether it is on the menu."""
    raw = sales.where(F.col("pizza_name").isNotNull()).groupBy(F.col("pizza_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    menu = (
        categories.select("pizza_name")
        .unionByName(ingredients.select("pizza_name"))
        .select(normal_form("pizza_name").alias("normal_name"))
        .where(F.col("normal_name").isNotNull())
        .distinct()
        .withColumn("on_menu", F.lit(True))
    )
    named = raw.withColumn("normal_name", normal_form("raw_name"))
    return named.join(menu, "normal_name", "left").select(
        "raw_name", "normal_name", "lines", F.coalesce("on_menu", F.lit(False)).alias("on_menu")
    )


def duplicate_category_mappings(categories: DataFrame) -> DataFrame:
    per = categories.groupBy("pizza_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("category")).alias("categories")
    )
    return per.where(F.col("rows") >= 2).select(
        "pizza_name", "rows", "categories", (F.size("categories") >= 2).alias("conflicting")
    )


# --- delivered CSV text ---------------------------------------------------

_BOM = "\ufeff"
# One field with the comma before it: wrapped in double quotes, or anything without a comma.
_FIELD = r'(?s),("[^"]*"(?=,|\z)|[^,]*)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def header_names(line: Column) -> Column:
    """Trimmed, lower-cased names of a header line, byte-order mark removed."""
    text = F.regexp_replace(line, "^" + _BOM, "")
    return F.transform(F.split(text, ","), lambda x: F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", "")))


def check_columns(csv_lines: DataFrame) -> DataFrame:
    """Missing, unexpected and reordered header columns of every delivered file."""
    expected = F.array(*[F.lit(c) for c in SALES_CSV_COLUMNS])
    headers = csv_lines.where(F.col("line_no") == 1).select(
        "file_name", F.array_distinct(header_names(F.col("line"))).alias("names")
    )
    missing = headers.select(
        "file_name", F.lit("missing").alias("problem"), F.explode(F.array_except(expected, "names")).alias("column")
    )
    unexpected = headers.select(
        "file_name", F.lit("unexpected").alias("problem"), F.explode(F.array_except("names", expected)).alias("column")
    )
    same_set = (F.size(F.array_except(expected, "names")) == 0) & (F.size(F.array_except("names", expected)) == 0)
    reordered = headers.where(same_set & (F.col("names") != expected)).select(
        "file_name", F.lit("order").alias("problem"), F.lit(None).cast("string").alias("column")
    )
    return missing.unionByName(unexpected).unionByName(reordered)


def split_csv_fields(line: Column) -> Column:
    """Fields of a CSV line; a field wrapped in double quotes may hold commas and loses its quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))


def data_lines(csv_lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, trailing carriage return removed, with their fields."""
    text = F.regexp_replace("line", "\r$", "")
    return (
        csv_lines.where(F.col("line_no") > 1)
        .withColumn("text", text)
        .where(F.col("text") != "")
        .withColumn("fields", split_csv_fields(F.col("text")))
    )


def csv_parse_problem() -> Column:
    f = F.col("fields")
    return (
        F.when(F.size(f) != 6, "field_count")
        .when(~f[0].rlike(INTEGER_PATTERN), "bad_order_id")
        .when(sale_date(f[1]).isNull(), "bad_date")
        .when(~valid_time_text(f[2]), "bad_time")
        .when(~f[4].rlike(INTEGER_PATTERN), "bad_quantity")
        .when(~f[5].rlike(DECIMAL_PATTERN), "bad_price")
    )


def csv_parse_errors(csv_lines: DataFrame) -> DataFrame:
    """Data lines that do not parse cleanly, each with the first problem found."""
    return (
        data_lines(csv_lines)
        .select("file_name", "line_no", csv_parse_problem().alias("problem"))
        .where(F.col("problem").isNotNull())
    )


# Checking SQL (DuckDB) for the quality reports.
_WS_ONLY = r"regexp_full_match({c}, '[\t\n\x0B\f\r \x{{85}}\pZ]*')"

QUARANTINE_BAD_SALES_SQL = f"""
SELECT *, CASE
  WHEN order_id IS NULL THEN 'missing_order_id'
  WHEN {sqlf.sale_date('order_date')} IS NULL THEN 'bad_date'
  WHEN NOT {sqlf.valid_time('order_time')} THEN 'bad_time'
  WHEN pizza_name IS NULL OR {_WS_ONLY.format(c='pizza_name')} THEN 'missing_pizza'
  WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
  WHEN price IS NULL OR price < 0 THEN 'bad_price' END AS reason
FROM pizza_sales
"""

SAMPLE_SALES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, order_id NULLS FIRST, pizza_name NULLS FIRST,
  order_date NULLS FIRST, order_time NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST, source_file NULLS FIRST) AS INTEGER) AS position
FROM pizza_sales ORDER BY position LIMIT 5
"""

NORMALIZE_PIZZA_NAMES_SQL = f"""
WITH menu AS (SELECT DISTINCT {sqlf.normal_form('pizza_name')} AS n FROM
  (SELECT pizza_name FROM pizza_categories UNION ALL SELECT pizza_name FROM pizza_ingredients) WHERE pizza_name IS NOT NULL)
SELECT pizza_name AS raw_name, {sqlf.normal_form('pizza_name')} AS normal_name, count(*) AS lines,
       {sqlf.normal_form('pizza_name')} IN (SELECT n FROM menu) AS on_menu
FROM pizza_sales WHERE pizza_name IS NOT NULL GROUP BY pizza_name
"""

DUPLICATE_CATEGORY_MAPPINGS_SQL = """
SELECT pizza_name, count(*) AS rows, list_sort(list_distinct(list(category))) AS categories,
       count(DISTINCT category) >= 2 AS conflicting
FROM pizza_categories GROUP BY pizza_name HAVING count(*) >= 2
"""

CHECK_COLUMNS_SQL = r"""
WITH h AS (
  SELECT file_name, list_distinct(list_transform(string_split(regexp_replace(line, '^\x{FEFF}', ''), ','),
         lambda x: lower(regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g')))) AS raw_names,
         string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS parts
  FROM sales_csv_lines WHERE line_no = 1),
n AS (SELECT file_name, list_transform(parts, lambda x: lower(regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g'))) AS names FROM h),
e AS (SELECT ['order_id', 'order_date', 'order_time', 'pizza_name', 'quantity', 'price'] AS exp),
d AS (SELECT file_name, names,
        list_filter(names, lambda x, i: list_position(names, x) = i) AS uniq FROM n)
SELECT file_name, 'missing' AS problem, unnest(list_filter(exp, lambda x: NOT list_contains(uniq, x))) AS "column" FROM d, e
UNION ALL
SELECT file_name, 'unexpected', unnest(list_filter(uniq, lambda x: NOT list_contains(exp, x))) FROM d, e
UNION ALL
SELECT file_name, 'order', NULL FROM d, e
WHERE len(list_filter(exp, lambda x: NOT list_contains(uniq, x))) = 0
  AND len(list_filter(uniq, lambda x: NOT list_contains(exp, x))) = 0 AND uniq <> exp
"""


def _profile_sql() -> str:
    parts = []
    for table in INPUT_TABLES:
        for field in SCHEMAS[table].fields:
            c = f'"{field.name}"'
            blanks = (
                f"count(*) FILTER (WHERE {_WS_ONLY.format(c=c)})"
                if isinstance(field.dataType, T.StringType)
                else "CAST(NULL AS BIGINT)"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {blanks} AS blanks FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _profile_sql()

DATASET_METRICS_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS dataset, count(*) AS rows FROM {t}" for t in INPUT_TABLES)

# Data lines of the delivered CSV text with their fields split at commas
# outside double quotes (a leading comma makes every field "comma + field").
CSV_FIELDS_SQL = r"""
SELECT file_name, line_no,
       list_transform(regexp_extract_all(',' || text, ',("[^"]*"|[^,]*)', 1),
                      lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM sales_csv_lines WHERE line_no > 1)
WHERE text <> ''
"""

CSV_PARSE_ERRORS_SQL = f"""
SELECT * FROM (SELECT file_name, line_no, CASE
  WHEN len(f) <> 6 THEN 'field_count'
  WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') THEN 'bad_order_id'
  WHEN {sqlf.sale_date('f[2]')} IS NULL THEN 'bad_date'
  WHEN NOT {sqlf.valid_time('f[3]')} THEN 'bad_time'
  WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+') THEN 'bad_quantity'
  WHEN NOT regexp_full_match(f[6], '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'bad_price' END AS problem
FROM ({CSV_FIELDS_SQL})) WHERE problem IS NOT NULL
"""
