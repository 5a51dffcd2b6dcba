"""Further pizzas that fit an order, learned from earlier orders.

A pizza is scored by the share of earlier orders that hold it.  Where it was
often ordered together with a pizza of the order, it is scored by its share
among the orders with that pizza instead, taken at the low end of what their
number makes certain.  So rare coincidences do not displace well-liked pizzas.
Pizzas that are hardly ever sold apart from one in the order come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.functions.dates import sale_date
from crustline.functions.sales import sales_lines
from crustline.operators.orders import order_pizzas, pizza_pair_cooccurrence
from crustline.session import stored

PAIR_ORDERS = 5
INSEPARABLE_SHARE = 0.01
CERTAINTY = 2.0  # standard deviations


def _orders_split(sales: DataFrame, first_day: str) -> tuple[DataFrame, DataFrame]:
    """The dated sales lines of orders before ``first_day``, and those of all others, one for each order and pizza."""
    lines = sales_lines(sales).withColumn("day", sale_date("order_date")).where("day IS NOT NULL AND order_id IS NOT NULL")
    pizzas = lines.groupBy("order_id", "pizza_name").agg(F.min("day").alias("day"), F.max("quantity").alias("quantity"))
    new = F.min("day").over(Window.partitionBy("order_id")) >= F.lit(first_day).cast("date")
    # What follows reads the orders several times.
    dated = stored(pizzas.select("order_id", "pizza_name", "quantity", new.alias("new")), "dated-orders")
    return dated.where("NOT new"), dated.where("new")


def hidden_pizzas(baskets: DataFrame) -> DataFrame:
    """One pizza of every order with two or more, chosen by the order's number: ``order_id``, ``pizza_name``.

    ``baskets`` has one row per order and pizza.  What is hidden can test
    recommendations made from the rest.
    """
    by_order = Window.partitionBy("order_id")
    placed = baskets.withColumn("place", F.row_number().over(by_order.orderBy("pizza_name"))).withColumn("n", F.count(F.lit(1)).over(by_order))
    return placed.where((F.col("n") >= 2) & (F.col("place") == F.pmod("order_id", "n") + 1)).select("order_id", "pizza_name")


def _scored_pairs(earlier: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """``shown``, ``pizza_name`` and its score in orders with ``shown``."""
    least = max(1, min(PAIR_ORDERS, int(total * INSEPARABLE_SHARE)))
    pairs = pizza_pair_cooccurrence(earlier, least)
    both = pairs.select(F.col("pizza_a").alias("shown"), F.col("pizza_b").alias("pizza_name"), "orders").unionByName(
        pairs.select(F.col("pizza_b").alias("shown"), F.col("pizza_a").alias("pizza_name"), "orders")
    )
    both = both.join(counts.select(F.col("pizza_name").alias("shown"), F.col("n").alias("n_shown")), "shown").join(counts, "pizza_name")
    share, n = F.col("orders") / F.col("n_shown"), F.col("n_shown")
    # The lower end of Wilson's interval for the share.
    z = CERTAINTY**2
    certain = (share + z / (2 * n) - CERTAINTY * F.sqrt(share * (1 - share) / n + z / (4 * n * n))) / (1 + z / n)
    inseparable = (F.col("orders") == n) & (F.col("orders") == F.col("n")) & (F.col("orders") >= total * INSEPARABLE_SHARE)
    return both.select("shown", "pizza_name", F.when(inseparable, 1 + share).otherwise(certain).alias("score"))


def recommend(earlier: DataFrame, baskets: DataFrame, most: int = 10) -> DataFrame:
    """``order_id``, ``position`` from 1 and ``pizza_name``: up to ``most`` pizzas that fit each basket.

    ``earlier`` are sales lines to learn from; ``baskets`` has one row per order
    and pizza.  No pizza of the basket is suggested.  Equal scores go to the
    first name.
    """
    learned = order_pizzas(earlier)
    total = learned.select("order_id").distinct().count()
    counts = stored(learned.groupBy("pizza_name").agg(F.count(F.lit(1)).alias("n")), "pizza-orders")
    orders = stored(baskets.groupBy("order_id").agg(F.sort_array(F.collect_set("pizza_name")).alias("shown")), "baskets")
    # Equal baskets get the same suggestions, so each is worked out once.
    alike = stored(orders.groupBy("shown").agg(F.min("order_id").alias("basket"), F.size("shown").alias("size")), "distinct-baskets")
    # A basket needs as many of the best as it may already hold, and ``most`` more.
    needed = most + (alike.agg(F.max("size")).first()[0] or 0)
    liked = counts.orderBy(F.desc("n"), "pizza_name").limit(needed)
    liked = liked.select("pizza_name", (F.col("n") / max(1, total)).alias("score"), F.row_number().over(Window.orderBy(F.desc("n"), "pizza_name")).alias("place"))
    best = F.row_number().over(Window.partitionBy("shown").orderBy(F.desc("score"), "pizza_name"))
    pairs = _scored_pairs(earlier, counts, total).withColumn("place", best).where(F.col("place") <= needed)
    pairs = stored(pairs.withColumnRenamed("shown", "beside"), "pizza-pairs")
    popular = alike.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("size") + most))).join(liked, "place")
    fitting = alike.withColumn("beside", F.explode("shown")).join(pairs, "beside").where(F.col("place") <= F.col("size") + most)
    options = [o.where(~F.array_contains("shown", F.col("pizza_name"))).select("basket", "pizza_name", "score") for o in (popular, fitting)]
    scored = options[0].unionByName(options[1]).repartition("basket").groupBy("basket", "pizza_name").agg(F.max("score").alias("score"))
    position = F.row_number().over(Window.partitionBy("basket").orderBy(F.desc("score"), "pizza_name"))
    chosen = scored.withColumn("position", position).where(F.col("position") <= most)
    suggested = chosen.groupBy("basket").agg(F.collect_list(F.struct("position", "pizza_name")).alias("suggested"))
    return orders.join(alike.join(suggested, "basket").select("shown", "suggested"), "shown").select("order_id", F.inline("suggested"))


def basket_recommendations(sales: DataFrame, first_day: str) -> DataFrame:
    """Suggestions for the orders from ``first_day`` on, learned from all earlier ones.

    One pizza of each order is hidden first, so the result also shows how
    often the suggestions hold what was really ordered.
    """
    earlier, later = _orders_split(sales, first_day)
    baskets = stored(order_pizzas(later), "new-orders")
    hidden = hidden_pizzas(baskets)
    shown = baskets.join(hidden.withColumnRenamed("pizza_name", "hidden"), "order_id").where("pizza_name != hidden")
    return recommend(earlier, shown.select("order_id", "pizza_name"))
