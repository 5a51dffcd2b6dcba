"""Orders and baskets: order summaries, basket sizes and pizzas bought together.

An order's lines are grouped by ``order_id``.  One order may be very large
(a catering order or a key reused by a faulty till), so nothing here gathers
an order's raw lines in one place: counts and sums use partial aggregation,
and baskets are built from the distinct (order, pizza) pairs, whose size per
order is bounded by the menu.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import local_seconds, order_instant
from crustline.functions.sales import line_revenue, sales_lines
from crustline.operators.calendar import dated_lines
from crustline.session import stored


def order_summary(sales: DataFrame) -> DataFrame:
    return (
        sales_lines(sales)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("pizza_name").alias("pizzas"),
            F.sum(line_revenue()).alias("order_value"),
        )
    )


def average_order_value_by_day(sales: DataFrame) -> DataFrame:
    per = (
        dated_lines(sales)
        .where(F.col("order_id").isNotNull())
        .groupBy("sale_date")
        .agg(F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )
    return per.select("sale_date", "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("avg_order_value"))


def order_pizzas(sales: DataFrame) -> DataFrame:
    """Distinct (order_id, pizza_name) pairs of sales lines, both non-NULL."""
    return (
        sales_lines(sales)
        .where(F.col("order_id").isNotNull() & F.col("pizza_name").isNotNull())
        .select("order_id", "pizza_name")
        .distinct()
    )


def repeat_order_pairs(sales: DataFrame, days: int = 7) -> DataFrame:
    """Per pizza: its orders, those followed by another order of it within ``days``, and their share.

    An order's instant is its earliest line with a strict date and time; orders
    at the same instant do not follow each other.  Orders are counted per
    pizza and second first, and each second looks for the next one in its own
    period or the one after, so a pizza that holds much of the table is spread
    over as many groups as it has periods.
    """
    width = days * 24 * 3600
    at = local_seconds(order_instant("order_date", "order_time")).alias("at")
    lines = sales_lines(sales).where(F.col("order_id").isNotNull() & F.col("pizza_name").isNotNull())
    orders = lines.select("order_id", "pizza_name", at).where(F.col("at").isNotNull())
    orders = orders.groupBy("order_id", "pizza_name").agg(F.min("at").alias("at"))
    seconds = orders.groupBy("pizza_name", "at").agg(F.count(F.lit(1)).alias("orders"))
    seconds = seconds.withColumn("period", F.floor(F.col("at") / width))
    # The first order of the next period is all that a period needs to know of it.
    first = seconds.groupBy("pizza_name", (F.col("period") - 1).alias("period")).agg(F.min("at").alias("first_after"))
    later = F.lead("at").over(Window.partitionBy("pizza_name", "period").orderBy("at"))
    counted = seconds.withColumn("later", later).join(first, ["pizza_name", "period"], "left")
    followed = F.coalesce("later", "first_after") - F.col("at") <= width
    per = counted.groupBy("pizza_name").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum(F.when(followed, F.col("orders"))), F.lit(0)).alias("pairs")
    )
    return per.where("pairs > 0").withColumn("share", F.col("pairs") / F.col("orders"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    sizes = order_pizzas(sales).groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("basket_size"))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def baskets(sales: DataFrame) -> DataFrame:
    """One row per non-NULL order_id with a sales line: its sorted distinct pizza names.

    An order whose lines all lack a name has an empty basket; it still counts
    as a basket when support fractions and lift are computed.
    """
    lines = sales_lines(sales).where(F.col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_set("pizza_name")).alias("items"))


def pizza_pair_cooccurrence(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different pizzas ordered together in at least ``min_orders`` baskets.

    A pair can only reach ``min_orders`` if both its pizzas do, so baskets are
    first cut down to pizzas with enough orders (the a-priori rule).  Equal
    baskets are then counted once with a weight, so pairs are formed per
    distinct basket, not per order.  A basket first gives a row per pizza and
    then that row its pairs, so no value ever holds all pairs of a basket.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    pairs = order_pizzas(sales)
    frequent = pairs.groupBy("pizza_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    kept = pairs.join(stored(frequent.select("pizza_name"), "frequent-pizzas"), "pizza_name", "left_semi")
    patterns = (
        kept.groupBy("order_id")
        .agg(F.sort_array(F.collect_list("pizza_name")).alias("items"))
        .where(F.size("items") >= 2)
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    firsts = patterns.select("items", "weight", F.posexplode("items").alias("place", "pizza_a"))
    after = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        firsts.select("pizza_a", F.explode(after).alias("pizza_b"), "weight")
        .groupBy("pizza_a", "pizza_b")
        .agg(F.sum("weight").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def _frequent_sets(sales: DataFrame, min_orders: int) -> tuple[DataFrame, int]:
    """``items`` and ``orders`` of every set of pizzas in at least ``min_orders`` baskets, and the number of baskets.

    Single pizzas are counted directly, so parallel FP-growth reads only
    baskets of two or more.  The sets are stored, as each use of them would
    find them anew.
    """
    from pyspark import StorageLevel
    from pyspark.ml.fpm import FPGrowth

    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    # Baskets come out of a shuffle and are read several times; they spill to disk when large.
    found = baskets(sales).select("items").persist(StorageLevel.MEMORY_AND_DISK)
    several = found.where(F.size("items") > 1)
    total, mixed = found.count(), several.count()
    single = found.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    sets = single.select(F.array("item").alias("items"), "orders")
    if mixed >= min_orders:
        # FP-growth keeps sets seen in at least ceil(minSupport * mixed) baskets;
        # half an order below m makes that exactly m despite rounding.
        model = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / mixed).fit(several)
        larger = model.freqItemsets.where(F.size("items") > 1)
        sets = sets.unionByName(larger.select(F.sort_array("items").alias("items"), F.col("freq").alias("orders")))
    sets = stored(sets.where(F.col("orders") >= min_orders), "frequent-sets")
    found.unpersist()
    return sets, total


def frequent_pizza_sets(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Every set of pizzas contained in at least ``min_orders`` baskets."""
    sets, _ = _frequent_sets(sales, min_orders)
    return sets.select("items", F.size("items").cast("int").alias("size"), "orders")


def association_rules(sales: DataFrame, min_orders: int = 20, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y from frequent sets, with confidence sup(X+y)/sup(X) and lift."""
    sets, total = _frequent_sets(sales, min_orders)
    rules = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    given = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("alone"))
    confidence = F.col("orders") / F.col("given")
    rules = rules.join(given, "antecedent").join(single, "consequent").withColumn("confidence", confidence)
    lift = F.col("confidence") / (F.col("alone") / F.lit(total))
    return rules.where(F.col("confidence") >= min_confidence).select(
        "antecedent", "consequent", "orders", "confidence", lift.alias("lift")
    )


# Checking SQL (DuckDB) for the order reports.
ORDER_SUMMARY_SQL = f"""
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT pizza_name) AS pizzas, sum(revenue) AS order_value
FROM {sqlf.LINES} WHERE order_id IS NOT NULL GROUP BY order_id
"""

AVERAGE_ORDER_VALUE_BY_DAY_SQL = f"""
SELECT sale_date, count(DISTINCT order_id) AS orders, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(revenue), 0) / count(DISTINCT order_id) AS avg_order_value
FROM (SELECT *, {sqlf.sale_date('order_date')} AS sale_date FROM {sqlf.LINES})
WHERE sale_date IS NOT NULL AND order_id IS NOT NULL GROUP BY sale_date
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT CAST(n AS INTEGER) AS basket_size, count(*) AS orders FROM (
  SELECT order_id, count(DISTINCT pizza_name) AS n FROM {sqlf.LINES}
  WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL GROUP BY order_id)
GROUP BY n
"""

_ORDER_PIZZAS = f"(SELECT DISTINCT order_id, pizza_name FROM {sqlf.LINES} WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL)"

PIZZA_PAIR_COOCCURRENCE_SQL = f"""
SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS orders
FROM {_ORDER_PIZZAS} a JOIN {_ORDER_PIZZAS} b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name
GROUP BY 1, 2 HAVING count(*) >= $min_orders
"""

# Checking SQL: orders followed by another order of the same pizza within seven days.
REPEAT_ORDER_PAIRS_SQL = f"""
WITH o AS (SELECT order_id, pizza_name, min({sqlf.order_instant('order_date', 'order_time')}) AS placed FROM pizza_sales
           WHERE quantity > 0 AND order_id IS NOT NULL AND pizza_name IS NOT NULL GROUP BY 1, 2 HAVING placed IS NOT NULL),
s AS (SELECT pizza_name, placed, count(*) AS n FROM o GROUP BY 1, 2),
f AS (SELECT *, lead(placed) OVER (PARTITION BY pizza_name ORDER BY placed) AS later FROM s)
SELECT pizza_name, CAST(sum(n) AS BIGINT) AS orders, CAST(sum(n) FILTER (WHERE later <= placed + INTERVAL 7 DAY) AS BIGINT) AS pairs,
       sum(n) FILTER (WHERE later <= placed + INTERVAL 7 DAY) / sum(n) AS share
FROM f GROUP BY pizza_name HAVING pairs > 0
"""
