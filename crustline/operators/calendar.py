"""Sales over the calendar: daily, weekly, monthly, by weekday and by hour.

Every grouping key here (date, month, weekday, hour) is bounded by the
calendar, not by the data volume, so after the map-side partial aggregation
the shuffles carry at most a few thousand rows whatever the input size.
Windows run only over these small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.dates import order_hour, order_instant, sale_date
from crustline.functions.sales import line_revenue, sales_lines
from crustline.operators.enrich import categorised_lines


def dated_lines(sales: DataFrame) -> DataFrame:
    """Sales lines with revenue and a strict sale_date; lines without one are dropped."""
    return (
        sales_lines(sales)
        .withColumn("sale_date", sale_date("order_date"))
        .where(F.col("sale_date").isNotNull())
        .withColumn("revenue", line_revenue())
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per sale_date: lines, units, distinct orders and revenue (NULL when no line has one)."""
    return dated_lines(sales).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    return (
        dated_lines(sales)
        .groupBy(F.dayofweek("sale_date").alias("day_of_week"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def revenue_by_hour(sales: DataFrame) -> DataFrame:
    """Per hour of a strict order time (the date does not matter)."""
    lines = sales_lines(sales).withColumn("hour", order_hour("order_time")).where(F.col("hour").isNotNull())
    return lines.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )


HOURS = list(range(24))


def weekday_hour_heatmap(sales: DataFrame) -> DataFrame:
    """Lines per weekday (rows) and hour of day (columns h00..h23)."""
    lines = (
        dated_lines(sales)
        .withColumn("hour", order_hour("order_time"))
        .where(F.col("hour").isNotNull())
        .withColumn("day_of_week", F.dayofweek("sale_date"))
    )
    # Listing the pivot values saves the extra job that would discover them.
    grid = lines.groupBy("day_of_week").pivot("hour", HOURS).count()
    return grid.select(
        "day_of_week", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in HOURS]
    )


def monthly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue and its change from the previous calendar month."""
    per = (
        dated_lines(sales)
        .groupBy(F.trunc("sale_date", "month").alias("month_start"))
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )
    prev = per.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("prev_revenue")
    )
    joined = per.join(prev, "month_start", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "revenue", "prev_revenue", growth.alias("growth")
    )


def moving_avg_daily_revenue_7d(sales: DataFrame) -> DataFrame:
    """Every calendar date between the first and last sale, with a 7-day trailing mean."""
    per = dated_lines(sales).groupBy("sale_date").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    span = per.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_date"))
    days = calendar.join(per, "sale_date", "left").select(
        "sale_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    # One row per calendar day: a single ordered window over at most a few thousand rows.
    trailing = Window.orderBy("sale_date").rowsBetween(-6, 0)
    return days.select("sale_date", "revenue", F.avg("revenue").over(trailing).alias("avg_7d"))


def cumulative_revenue_by_category(sales: DataFrame, categories: DataFrame) -> DataFrame:
    rows = categorised_lines(sales, categories).withColumn("sale_date", sale_date("order_date"))
    per = (
        rows.where(F.col("sale_date").isNotNull())
        .groupBy("category", "sale_date")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("day_revenue"))
    )
    running = Window.partitionBy("category").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("category", "sale_date", "day_revenue", F.sum("day_revenue").over(running).alias("cumulative_revenue"))


def busiest_day_per_category(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """The date with the most joined lines per category, the earliest on ties."""
    rows = categorised_lines(sales, categories).withColumn("sale_date", sale_date("order_date"))
    per = rows.where(F.col("sale_date").isNotNull()).groupBy("category", "sale_date").agg(F.count(F.lit(1)).alias("lines"))
    best = Window.partitionBy("category").orderBy(F.col("lines").desc(), F.col("sale_date").asc())
    return per.withColumn("rn", F.row_number().over(best)).where("rn = 1").select("category", "sale_date", "lines")


def first_and_last_sale_per_pizza(sales: DataFrame) -> DataFrame:
    lines = (
        sales_lines(sales)
        .where(F.col("pizza_name").isNotNull())
        .withColumn("instant", order_instant("order_date", "order_time"))
        .where(F.col("instant").isNotNull())
    )
    return lines.groupBy("pizza_name").agg(
        F.min("instant").alias("first_sale"), F.max("instant").alias("last_sale"), F.count(F.lit(1)).alias("lines")
    )


def longest_sales_gap_per_pizza(sales: DataFrame) -> DataFrame:
    """Longest run of days without a sale between a pizza's first and last sale day."""
    days = dated_lines(sales).where(F.col("pizza_name").isNotNull()).select("pizza_name", "sale_date").distinct()
    # At most one row per pizza and calendar day, so each window partition is calendar-bounded.
    order = Window.partitionBy("pizza_name").orderBy("sale_date")
    prev = F.lag("sale_date").over(order)
    gaps = days.select(
        "pizza_name",
        (F.datediff("sale_date", prev) - 1).alias("gap"),
        F.date_add(prev, 1).alias("start"),
    )
    best = Window.partitionBy("pizza_name").orderBy(F.col("gap").desc_nulls_last(), F.col("start").asc())
    top = gaps.withColumn("rn", F.row_number().over(best)).where("rn = 1")
    gap = F.coalesce(F.col("gap"), F.lit(0))
    return top.select(
        "pizza_name",
        gap.cast("int").alias("gap_days"),
        F.when(gap > 0, F.col("start")).alias("gap_start"),
    )


def weekly_pizza_trend(sales: DataFrame) -> DataFrame:
    """Least-squares slope of weekly units per pizza, weeks without sales counting as zero.

    Weeks run from the week of the earliest sale (over all pizzas) to the
    latest week.  With every week w = 0..W present, the mean week is W/2 and
    the sum of squares is n(n^2-1)/12 (n = W+1), so the slope needs only the
    weeks a pizza actually sold in: slope = (sum w*u - W/2 * sum u) / Sxx.
    No dense pizza-by-week grid is built.
    """
    lines = dated_lines(sales).withColumn("week_start", F.date_trunc("week", "sale_date").cast("date"))
    span = lines.agg(F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")).first()
    if span is None or span["first_week"] is None:
        return lines.sparkSession.createDataFrame([], "pizza_name string, weeks int, slope double")
    first_week = span["first_week"]
    last_w = (span["last_week"] - first_week).days // 7
    per = (
        lines.where(F.col("pizza_name").isNotNull())
        .groupBy("pizza_name", "week_start")
        .agg(F.sum("quantity").cast("double").alias("units"))
    )
    w = (F.datediff("week_start", F.lit(first_week)) / 7).cast("double")
    sums = per.groupBy("pizza_name").agg(F.sum(w * F.col("units")).alias("swu"), F.sum("units").alias("su"))
    n = float(last_w + 1)
    sxx = n * (n * n - 1) / 12.0
    slope = (F.col("swu") - F.lit(last_w / 2.0) * F.col("su")) / F.lit(sxx) if n > 1 else F.lit(None).cast("double")
    return sums.select("pizza_name", F.lit(int(n)).alias("weeks"), slope.alias("slope"))


def late_sales_report(sales: DataFrame, allowed_delay_seconds: int) -> DataFrame:
    """Rows received more than the allowed delay after their order instant."""
    rows = sales.withColumn("instant", order_instant("order_date", "order_time")).where(F.col("instant").isNotNull())
    delay = F.expr("timestampdiff(SECOND, instant, received_at)")
    late = F.col("received_at") > F.col("instant") + F.expr(f"make_dt_interval(0, 0, 0, {int(allowed_delay_seconds)})")
    return rows.where(late).withColumn("delay_seconds", delay).select(
        "order_id", "pizza_name", "order_date", "order_time", "source_file", "received_at", F.col("delay_seconds").cast("bigint")
    )


# Checking SQL (DuckDB) for the calendar reports.
_DATED = f"(SELECT *, {sqlf.sale_date('order_date')} AS sale_date FROM {sqlf.LINES})"
_DATED_ONLY = f"(SELECT * FROM {_DATED} WHERE sale_date IS NOT NULL)"

DAILY_REVENUE_SQL = f"""
SELECT sale_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
FROM {_DATED_ONLY} GROUP BY sale_date
"""

REVENUE_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
FROM {_DATED_ONLY} GROUP BY 1
"""

REVENUE_BY_HOUR_SQL = f"""
SELECT CAST(substr(order_time, 1, 2) AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
FROM {sqlf.LINES} WHERE {sqlf.valid_time('order_time')} GROUP BY 1
"""

WEEKDAY_HOUR_HEATMAP_SQL = (
    "SELECT CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week, "
    + ", ".join(f"count(*) FILTER (WHERE substr(order_time, 1, 2) = '{h:02d}') AS h{h:02d}" for h in HOURS)
    + f" FROM {_DATED_ONLY} WHERE {sqlf.valid_time('order_time')} GROUP BY 1"
)

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH per AS (SELECT date_trunc('month', sale_date) AS m, coalesce(sum(revenue), 0) AS revenue
             FROM {_DATED_ONLY} GROUP BY 1)
SELECT strftime(a.m, '%Y-%m') AS month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM per a LEFT JOIN per b ON b.m = a.m - INTERVAL 1 MONTH
"""

MOVING_AVG_DAILY_REVENUE_7D_SQL = f"""
WITH per AS (SELECT sale_date, coalesce(sum(revenue), 0) AS revenue FROM {_DATED_ONLY} GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM per),
days AS (SELECT c.sale_date, coalesce(p.revenue, 0) AS revenue FROM cal c LEFT JOIN per p USING (sale_date))
SELECT sale_date, revenue,
       avg(revenue) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM days
"""

_CAT_DATED = f"""(SELECT l.*, c.category FROM {_DATED_ONLY} l
  LEFT JOIN pizza_categories c ON l.pizza_name = c.pizza_name)"""

CUMULATIVE_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, sale_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY category ORDER BY sale_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (SELECT category, sale_date, coalesce(sum(revenue), 0) AS day_revenue FROM {_CAT_DATED} GROUP BY 1, 2)
"""

BUSIEST_DAY_PER_CATEGORY_SQL = f"""
SELECT category, sale_date, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY lines DESC, sale_date) AS rn
  FROM (SELECT category, sale_date, count(*) AS lines FROM {_CAT_DATED} GROUP BY 1, 2))
WHERE rn = 1
"""

FIRST_AND_LAST_SALE_PER_PIZZA_SQL = f"""
SELECT pizza_name, min(t) AS first_sale, max(t) AS last_sale, count(*) AS lines FROM (
  SELECT pizza_name, {sqlf.order_instant('order_date', 'order_time')} AS t FROM {sqlf.LINES}
  WHERE pizza_name IS NOT NULL) WHERE t IS NOT NULL GROUP BY pizza_name
"""

LONGEST_SALES_GAP_PER_PIZZA_SQL = f"""
WITH d AS (SELECT DISTINCT pizza_name, sale_date FROM {_DATED_ONLY} WHERE pizza_name IS NOT NULL),
g AS (SELECT pizza_name, sale_date - lag(sale_date) OVER (PARTITION BY pizza_name ORDER BY sale_date) - 1 AS gap,
             lag(sale_date) OVER (PARTITION BY pizza_name ORDER BY sale_date) + 1 AS start FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY pizza_name ORDER BY gap DESC NULLS LAST, start) AS rn FROM g)
SELECT pizza_name, CAST(coalesce(gap, 0) AS INTEGER) AS gap_days,
       CASE WHEN coalesce(gap, 0) > 0 THEN CAST(start AS DATE) END AS gap_start
FROM r WHERE rn = 1
"""

WEEKLY_PIZZA_TREND_SQL = f"""
WITH l AS (SELECT pizza_name, quantity, CAST(date_trunc('week', sale_date) AS DATE) AS wk FROM {_DATED_ONLY}),
span AS (SELECT min(wk) AS w0, max(wk) AS w1 FROM l),
weeks AS (SELECT CAST(unnest(generate_series(0, CAST((w1 - w0) / 7 AS BIGINT))) AS BIGINT) AS w FROM span),
names AS (SELECT DISTINCT pizza_name FROM l WHERE pizza_name IS NOT NULL),
per AS (SELECT pizza_name, CAST((wk - (SELECT w0 FROM span)) / 7 AS BIGINT) AS w, sum(quantity) AS u
        FROM l WHERE pizza_name IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT n.pizza_name, w.w, coalesce(p.u, 0) AS u FROM names n CROSS JOIN weeks w
         LEFT JOIN per p ON p.pizza_name = n.pizza_name AND p.w = w.w)
SELECT pizza_name, CAST(count(*) AS INTEGER) AS weeks,
       CASE WHEN count(*) > 1 THEN regr_slope(u, w) END AS slope
FROM grid GROUP BY pizza_name
"""

LATE_SALES_REPORT_SQL = f"""
SELECT order_id, pizza_name, order_date, order_time, source_file, received_at,
       CAST(floor(epoch_us(received_at - t) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT *, {sqlf.order_instant('order_date', 'order_time')} AS t FROM pizza_sales)
WHERE t IS NOT NULL AND received_at > t + to_seconds($delay)
"""


def delivery_delay_by_file(sales: DataFrame) -> DataFrame:
    """Per delivered file, the delays from order instant to receipt: median, 95th percentile and maximum.

    Exact percentiles: ``percentile`` keeps one count per distinct delay, and
    delays are whole seconds within a few weeks, so a file's buffer stays small.
    """
    rows = sales.withColumn("instant", order_instant("order_date", "order_time")).where(F.col("instant").isNotNull())
    delay = F.expr("timestampdiff(SECOND, instant, received_at)")
    return rows.withColumn("delay", delay).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("delay", 0.5).alias("median_delay_seconds"),
        F.percentile("delay", 0.95).alias("p95_delay_seconds"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    )


# Checking SQL: delivery delays per file.
DELIVERY_DELAY_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS rows, quantile_cont(delay, 0.5) AS median_delay_seconds,
       quantile_cont(delay, 0.95) AS p95_delay_seconds, CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM (SELECT source_file, date_diff('second', t, received_at) AS delay FROM (
  SELECT *, {sqlf.order_instant('order_date', 'order_time')} AS t FROM pizza_sales) WHERE t IS NOT NULL)
GROUP BY source_file
"""
