"""Approximate answers in bounded memory, and repeatable sampling.

* distinct orders per day with a HyperLogLog sketch per day (Apache
  DataSketches ``hll_sketch_agg``), a few kilobytes per day whatever the
  volume; the sketches merge, so daily sketches can also be kept and rolled up;
* quantiles of order value with ``percentile_approx`` (mergeable quantile
  summaries, rank error 1/accuracy);
* the most sold pizzas with the frequent-items sketch behind ``approx_top_k``;
* a per-category Bernoulli sample that is repeatable for a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.functions.dates import sale_date
from crustline.functions.sales import line_revenue, sales_lines
from crustline.operators.calendar import dated_lines
from crustline.operators.enrich import with_categories


COPY_RANGE = 4096


def approx_distinct_orders_by_day(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL order_id per sale_date (relative error about 1/sqrt(2^k))."""
    per = (
        dated_lines(sales)
        .where(F.col("order_id").isNotNull())
        .groupBy("sale_date")
        .agg(F.hll_sketch_agg("order_id", lg_config_k).alias("sketch"))
    )
    return per.select("sale_date", F.hll_sketch_estimate("sketch").alias("approx_orders"))


def order_values(sales: DataFrame) -> DataFrame:
    """Per non-NULL order_id, the sum of its lines' non-NULL revenue (orders without any left out)."""
    return (
        sales_lines(sales)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(line_revenue()).alias("value"))
        .where(F.col("value").isNotNull())
    )


def approx_order_value_quantiles(
    sales: DataFrame, levels: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of order value; each is an actual order value."""
    q = order_values(sales).agg(F.percentile_approx("value", list(levels), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("quantile"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value")
    )


def daily_order_values(sales: DataFrame, k: int = 1000) -> DataFrame:
    """Per order date the number of orders and a KLL sketch of their values, a few kilobytes a day.

    An order's date is its earliest strict one.  Sketches of any days can be
    merged without loss; with ``k`` = 1000 the rank of a quantile is off by about
    a third of a percent of the orders.
    """
    dates = sales_lines(sales).groupBy("order_id").agg(F.min(sale_date("order_date")).alias("sale_date")).where("sale_date IS NOT NULL")
    dated = order_values(sales).join(dates, "order_id")
    return dated.groupBy("sale_date").agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double("value", k).alias("sketch"))


def order_value_quantiles_by_period(daily: DataFrame, periods: list[tuple[str, str]], levels: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of order value in each period, both days included, from ``daily_order_values`` alone.

    Periods may overlap.  One without orders has NULL values.
    """
    wanted = daily.sparkSession.createDataFrame([*dict.fromkeys(periods)], "start_date string, end_date string")
    wanted = wanted.select(*[F.col(c).cast("date").alias(c) for c in wanted.columns])
    days = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    wanted = wanted.select("*", F.explode_outer(days).alias("sale_date"))
    merged = wanted.join(daily, "sale_date", "left").groupBy("start_date", "end_date")
    merged = merged.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.kll_merge_agg_double("sketch").alias("sketch"))
    values = [F.when(F.col("orders") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for q in levels]
    rows = F.inline(F.array(*[F.struct(F.lit(q).alias("quantile"), "orders", v.alias("value")) for q, v in zip(levels, values)]))
    return merged.select("start_date", "end_date", rows)


def approx_top_pizzas(sales: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent exact names among sales lines, with estimated line counts."""
    named = sales_lines(sales).where(F.col("pizza_name").isNotNull())
    top = named.agg(F.expr(f"approx_top_k(pizza_name, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("pizza_name"), F.col("t.count").cast("bigint").alias("est_lines")
    )


def stratified_sample_by_category(sales: DataFrame, categories: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Keep each joined (line, category) row independently with probability ``fraction``.

    A row's draw is a hash of its values, its copy number and the seed, so the
    same rows come back however the input is stored or split.  Equal rows are
    counted first and each copy draws for itself, which also keeps a row with
    very many copies from reaching one task whole.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be in [0, 1]")
    columns = ["order_id", "pizza_name", "order_date", "quantity", "price", "category"]
    counted = with_categories(sales_lines(sales), categories).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Copies are numbered range by range, so that no value grows with their number.
    ranges = F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / COPY_RANGE))
    joined = counted.withColumn("_range", F.explode(ranges)).withColumn("_range", F.col("_range") * COPY_RANGE)
    numbers = F.sequence(F.col("_range") + 1, F.least(F.col("_range") + COPY_RANGE, "_copies"))
    joined = joined.withColumn("_copy", F.explode(numbers.cast("array<int>")))
    # A hash skips NULLs; the mask of NULLs keeps (NULL, x) and (x, NULL) apart.
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    bits = F.xxhash64(F.lit(seed), "_copy", nulls, *columns)
    uniform = F.pmod(bits, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return joined.where(uniform < F.lit(fraction)).select(*columns)
