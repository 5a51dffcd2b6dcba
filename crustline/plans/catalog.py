"""Ready-to-run reports over a folder of input tables.

Each function takes a session and a folder holding the input tables (one
Parquet dataset per table, see ``crustline.tables``), applies an operator with
the chain's standard parameters and returns the result as a DataFrame.
Reports that the jobs persist are published as a new version of their
dataset under the session's output root and read back, so the returned rows
are exactly the committed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crustline import tables as tb
from crustline.functions import sql_fragments as sqlf
from crustline.operators import calendar, curate, demand, enrich, levels, matching, orders, prices, quality, questions, recommend, revenue
from crustline.operators import sketches, timeline, versions
from crustline.operators import ingredients as ingredient_ops
from crustline.operators import models
from crustline.plans import backfill, closing, corrected, deliveries, incremental, jobs, store
from crustline.session import new_run_dir, output_root
from crustline.sources.parquet import read_sales_history
from crustline.sources.result import SourceResult, counted

# Standard parameters of the questions.
QUESTION_PIZZA = "marble_vale"
QUESTION_DATE = "2024-03-09"
RANKING_START = "2024-03-01"
RANKING_END = "2024-03-08"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tb.read_table(spark, folder, name)


def _dataset(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_sales(_t(spark, folder, tb.SALES), _t(spark, folder, tb.CATEGORIES), _t(spark, folder, tb.INGREDIENTS))


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales lines, published as the ``enriched_sales`` dataset."""
    return store.publish_and_read(enriched(spark, folder), _dataset(spark, "enriched_sales"))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category, published as ``category_revenue``."""
    return store.publish_and_read(revenue.revenue_by_category(enriched(spark, folder)), _dataset(spark, "category_revenue"))


def revenue_by_pizza(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per pizza, published as ``pizza_revenue``."""
    return store.publish_and_read(revenue.revenue_by_pizza(enriched(spark, folder)), _dataset(spark, "pizza_revenue"))


def pizzas_ordered_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return questions.pizzas_ordered_on_date(_t(spark, folder, tb.SALES), QUESTION_PIZZA, QUESTION_DATE)


def question_instant(sales: DataFrame, date: str = QUESTION_DATE) -> tuple[str, str]:
    """The first strict order time delivered for ``date``: a second at which something was ordered."""
    from crustline.functions.dates import valid_time_text

    row = sales.where((F.col("order_date") == date) & valid_time_text("order_time")).agg(F.min("order_time")).first()
    return date, (row[0] if row and row[0] else "12:00:00")


def ingredients_at_instant(spark: SparkSession, folder: str) -> DataFrame:
    sales = _t(spark, folder, tb.SALES)
    date, time = question_instant(sales)
    return questions.ingredients_at_instant(sales, _t(spark, folder, tb.INGREDIENTS), date, time)


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The category ranking for the standard period, published as ``category_ranking``."""
    ranking = questions.category_ranking(
        _t(spark, folder, tb.SALES), _t(spark, folder, tb.CATEGORIES), RANKING_START, RANKING_END
    )
    return store.publish_and_read(ranking, _dataset(spark, "category_ranking"))


def category_ranking_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return questions.category_ranking_by_units(
        _t(spark, folder, tb.SALES), _t(spark, folder, tb.CATEGORIES), RANKING_START, RANKING_END
    )


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_category(_t(spark, folder, tb.SALES), _t(spark, folder, tb.CATEGORIES), RANKING_START, RANKING_END)



# Standard parameters of the other reports.
LATE_DELAY_SECONDS = 3 * 24 * 3600
TOP_K = 3
MIN_PAIR_ORDERS = 5
MIN_SET_ORDERS = 20
MIN_CONFIDENCE = 0.05
SIMILARITY_THRESHOLD = 0.5
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7
AS_OF_INSTANT = "2024-06-30 23:59:59"
RESTATED_INSTANT = "2024-09-30 23:59:59"
DRIFT_PERIODS = (("2023-01-01", "2023-06-30"), ("2024-01-01", "2024-06-30"))
TOP_PIZZAS_K = 10


def _sales(spark, folder):
    return _t(spark, folder, tb.SALES)


def _cats(spark, folder):
    return _t(spark, folder, tb.CATEGORIES)


def _ings(spark, folder):
    return _t(spark, folder, tb.INGREDIENTS)


def category_share_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue shares of the first half of 2024 against the same months of 2023."""
    return revenue.category_share_drift(_sales(spark, folder), _cats(spark, folder), *DRIFT_PERIODS)


def repeat_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return orders.repeat_order_pairs(_sales(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """What arrived and changed since the mid-year report of 2024, as known three months later."""
    return versions.revenue_restatement(_sales(spark, folder), AS_OF_INSTANT, RESTATED_INSTANT)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.daily_revenue(_sales(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.revenue_by_weekday(_sales(spark, folder))


def revenue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.revenue_by_hour(_sales(spark, folder))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.weekday_hour_heatmap(_sales(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.monthly_revenue_growth(_sales(spark, folder))


def moving_avg_daily_revenue_7d(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.moving_avg_daily_revenue_7d(_sales(spark, folder))


def cumulative_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.cumulative_revenue_by_category(_sales(spark, folder), _cats(spark, folder))


def busiest_day_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.busiest_day_per_category(_sales(spark, folder), _cats(spark, folder))


def first_and_last_sale_per_pizza(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.first_and_last_sale_per_pizza(_sales(spark, folder))


def longest_sales_gap_per_pizza(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.longest_sales_gap_per_pizza(_sales(spark, folder))


def weekly_pizza_trend(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.weekly_pizza_trend(_sales(spark, folder))


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.late_sales_report(_sales(spark, folder), LATE_DELAY_SECONDS)


def revenue_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_share_by_category(_sales(spark, folder), _cats(spark, folder))


def revenue_cube_category_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_cube_category_weekday(_sales(spark, folder), _cats(spark, folder))


def top_pizzas_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_pizzas_per_category(_sales(spark, folder), _cats(spark, folder), TOP_K)


def revenue_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_source_file(_sales(spark, folder))


def unknown_pizza_sales(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.unknown_pizza_sales(_sales(spark, folder), _cats(spark, folder))


def unsold_pizzas(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.unsold_pizzas(_sales(spark, folder), _cats(spark, folder))


def compare_with_history(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.compare_with_history(_sales(spark, folder), _t(spark, folder, tb.HISTORY))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_summary(_sales(spark, folder))


def average_order_value_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return orders.average_order_value_by_day(_sales(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return orders.basket_size_distribution(_sales(spark, folder))


def pizza_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pizza_pair_cooccurrence(_sales(spark, folder), MIN_PAIR_ORDERS)


def frequent_pizza_sets(spark: SparkSession, folder: str) -> DataFrame:
    return orders.frequent_pizza_sets(_sales(spark, folder), MIN_SET_ORDERS)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return orders.association_rules(_sales(spark, folder), MIN_SET_ORDERS, MIN_CONFIDENCE)


def median_unit_price_by_pizza(spark: SparkSession, folder: str) -> DataFrame:
    return prices.median_unit_price_by_pizza(_sales(spark, folder))


def price_change_months(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_change_months(_sales(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_outliers(_sales(spark, folder))


def dedupe_sales(spark: SparkSession, folder: str) -> DataFrame:
    return versions.dedupe_sales(_sales(spark, folder))


def latest_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_sales_lines(_sales(spark, folder))


def sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return versions.sales_as_of(_sales(spark, folder), AS_OF_INSTANT)


def history_changes(spark: SparkSession, folder: str) -> DataFrame:
    return versions.history_changes(_sales(spark, folder), _t(spark, folder, tb.HISTORY))


def upsert_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batch into the history and publish the result as a new version of ``sales_history``."""
    merged = versions.merge_into_history(
        tb.read_table(spark, folder, tb.HISTORY), tb.read_table(spark, folder, tb.SALES)
    )
    return store.publish_and_read(merged, _dataset(spark, "sales_history"))


def quarantine_bad_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Label every row; accepted rows go to ``clean_sales``, the rest to ``quarantined_sales``."""
    labelled = store.publish_and_read(
        quality.quarantine_bad_sales(tb.read_table(spark, folder, tb.SALES)), _dataset(spark, "labelled_sales")
    )
    accepted, quarantined = quality.split_accepted(labelled)
    store.publish(accepted, _dataset(spark, "clean_sales"))
    store.publish(quarantined, _dataset(spark, "quarantined_sales"))
    return labelled


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile({name: _t(spark, folder, name) for name in tb.INPUT_TABLES})


def dataset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dataset_metrics({name: _t(spark, folder, name) for name in tb.INPUT_TABLES})


def sample_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sample_sales(_sales(spark, folder))


def normalize_pizza_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_pizza_names(_sales(spark, folder), _cats(spark, folder), _ings(spark, folder))


def duplicate_category_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_category_mappings(_cats(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_columns(_t(spark, folder, tb.CSV_LINES))


def csv_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the CSV lines that do not parse, published as ``csv_quarantine``."""
    errors = quality.csv_parse_errors(_t(spark, folder, tb.CSV_LINES))
    return store.publish_and_read(errors, _dataset(spark, "csv_quarantine"))


def ingredient_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_ops.ingredient_popularity(_sales(spark, folder), _ings(spark, folder))


def ingredient_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_ops.ingredient_revenue(_sales(spark, folder), _ings(spark, folder))


def pizza_ingredient_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_ops.pizza_ingredient_similarity(_ings(spark, folder), SIMILARITY_THRESHOLD)


def similar_pizza_groups(spark: SparkSession, folder: str) -> DataFrame:
    return ingredient_ops.similar_pizza_groups(_ings(spark, folder), SIMILARITY_THRESHOLD)


def approx_distinct_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_orders_by_day(_sales(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(_sales(spark, folder))


def approx_top_pizzas(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_pizzas(_sales(spark, folder), TOP_PIZZAS_K)


def stratified_sample_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.stratified_sample_by_category(_sales(spark, folder), _cats(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED)


def curated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table, published as ``curated_sales``."""
    curated = curate.curated_sales(tb.read_table(spark, folder, tb.SALES), _cats(spark, folder), _ings(spark, folder))
    return store.publish_and_read(curated, _dataset(spark, "curated_sales"))


# --- jobs over the table folder ----------------------------------------------


INCREMENTAL_CUTOFF = "2024-01-01 00:00:00"
REFRESH_BATCH_FILES = 100


def _loaded(spark: SparkSession, folder: str, name: str) -> SourceResult:
    try:
        df = tb.read_table(spark, folder, name)
        return counted(name, df, count=False)
    except Exception as exc:
        return SourceResult.failed(name, str(exc).splitlines()[0])


def question_params(sales: DataFrame) -> jobs.QuestionParams:
    date, time = question_instant(sales)
    return jobs.QuestionParams(QUESTION_PIZZA, QUESTION_DATE, date, time, RANKING_START, RANKING_END)


def transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """The transform job over staged sales, categories and ingredients; returns the dataset counts."""
    sources = [_loaded(spark, folder, n) for n in (tb.SALES, tb.CATEGORIES, tb.INGREDIENTS)]
    return jobs.transform_job(spark, *sources, output_root(spark))


def analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics job; returns the saved category ranking."""
    sales, cats, ings = (_loaded(spark, folder, n) for n in (tb.SALES, tb.CATEGORIES, tb.INGREDIENTS))
    params = question_params(sales.df) if sales.loaded else None
    return jobs.analytics_job(spark, sales, cats, ings, output_root(spark), params)


def load_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    result = read_sales_history(spark, tb.table_path(folder, tb.HISTORY))
    if not result.loaded:
        return spark.createDataFrame([], tb.HISTORY_SCHEMA)
    return result.df


def write_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.write_partitioned_by_date(_sales(spark, folder), _dataset(spark, "sales_by_date"))


def incremental_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 stages files that started arriving before the cutoff, run 2 all the others."""
    sales = _sales(spark, folder)
    root = new_run_dir(spark, "staged_files")
    first = sales.groupBy("source_file").agg(F.min("received_at").alias("first_received"))
    early = first.where(F.col("first_received") < F.lit(INCREMENTAL_CUTOFF).cast("timestamp_ntz")).select("source_file")
    incremental.ingest_new_files(spark, sales.join(early, "source_file", "left_semi"), root, run=1)
    incremental.ingest_new_files(spark, sales, root, run=2)
    schema = T.StructType(tb.SALES_SCHEMA.fields + [T.StructField("run", T.IntegerType())])
    return incremental.read_staged(spark, root, schema).select(*tb.SALES_COLUMNS, "run")


def incremental_daily_revenue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily summary file batch by file batch until current; returns the summary."""
    root = new_run_dir(spark, "daily_revenue_state")
    return incremental.refresh_until_current(spark, _sales(spark, folder), root, REFRESH_BATCH_FILES)


BACKFILL_START, BACKFILL_END = "2023-12-01", "2024-01-31"


def backfill_enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the sales history, then rebuild the backfill period from the delivered sales; returns the whole dataset."""
    dataset, dimensions = new_run_dir(spark, "enriched_by_date"), (_cats(spark, folder), _ings(spark, folder))
    backfill.build(backfill.dated_enriched_sales(_t(spark, folder, tb.HISTORY), *dimensions), dataset)
    backfill.backfill(_sales(spark, folder), *dimensions, dataset, BACKFILL_START, BACKFILL_END)
    return backfill.read(spark, dataset)


# Checking SQL (DuckDB) for the jobs over the table folder.
TRANSFORM_JOB_SQL = f"""
SELECT 'enriched_sales' AS dataset, count(*) AS rows FROM ({enrich.ENRICH_SALES_SQL})
UNION ALL SELECT 'category_revenue', count(*) FROM ({revenue.REVENUE_BY_CATEGORY_SQL})
UNION ALL SELECT 'pizza_revenue', count(*) FROM ({revenue.REVENUE_BY_PIZZA_SQL})
"""

LOAD_SALES_HISTORY_SQL = "SELECT * FROM sales_history"

WRITE_SALES_PARTITIONED_SQL = f"SELECT *, {sqlf.sale_date('order_date')} AS sale_date FROM pizza_sales"

INCREMENTAL_INGEST_NEW_FILES_SQL = """
SELECT s.*, CAST(CASE WHEN f.first_received < TIMESTAMP '$cutoff' THEN 1 ELSE 2 END AS INTEGER) AS run
FROM pizza_sales s JOIN (SELECT source_file, min(received_at) AS first_received FROM pizza_sales GROUP BY 1) f
USING (source_file)
"""


# --- learned reports ---------------------------------------------------------


CLUSTERS = 6
FORECAST_DAYS = 28
DEMAND_FIRST_DAY = "2024-11-01"
ANOMALY_THRESHOLD = 6.0


def category_from_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return models.category_from_ingredients(_ings(spark, folder), _cats(spark, folder))


def pizza_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.pizza_clusters(_sales(spark, folder), _ings(spark, folder), CLUSTERS)


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.daily_revenue_forecast(_sales(spark, folder), FORECAST_DAYS)


def ingredient_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.ingredient_demand_forecast(_sales(spark, folder), _ings(spark, folder), DEMAND_FIRST_DAY)


def quantity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return models.quantity_anomalies(_sales(spark, folder), ANOMALY_THRESHOLD)


# Checking SQL: the ingredients question at the first strict order time of the question date.
INGREDIENTS_AT_INSTANT_SQL = questions.INGREDIENTS_AT_INSTANT_SQL.replace(
    "$time",
    f"coalesce((SELECT min(order_time) FROM pizza_sales WHERE order_date = '$date' "
    f"AND {sqlf.valid_time('order_time')}), '12:00:00')",
)


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_month_revenue(_sales(spark, folder), _cats(spark, folder))


def delivery_delay_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.delivery_delay_by_file(_sales(spark, folder))


def correction_rate_by_pizza(spark: SparkSession, folder: str) -> DataFrame:
    return versions.correction_rate_by_pizza(_sales(spark, folder))


# --- building blocks of the jobs, as reports of their own ---------------------

def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows with a positive quantity (repeated rows kept)."""
    from crustline.functions.sales import sales_lines

    return sales_lines(_sales(spark, folder))


def sales_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows whose strict order date lies in the standard period."""
    return questions.sales_in_period(_sales(spark, folder), RANKING_START, RANKING_END)


def join_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with each category row of its exact name (NULL without one)."""
    return enrich.with_categories(_sales(spark, folder), _cats(spark, folder))


def join_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with each ingredients row of its exact name (NULL without one)."""
    return enrich.with_ingredients(_sales(spark, folder), _ings(spark, folder))


def repartition_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched lines computed after a round-robin spread over all cores of the cluster."""
    cores = spark.sparkContext.defaultParallelism
    return enrich.enrich_sales(_sales(spark, folder), _cats(spark, folder), _ings(spark, folder), repartition=cores)


_SALES_COLS = "s.order_id, s.order_date, s.order_time, s.quantity, s.price, s.source_file, s.received_at"

VALID_SALES_SQL = "SELECT * FROM pizza_sales WHERE quantity > 0"
SALES_IN_PERIOD_SQL = f"SELECT * FROM pizza_sales WHERE {sqlf.sale_date('order_date')} BETWEEN DATE '$start' AND DATE '$end'"
JOIN_CATEGORIES_SQL = f"""SELECT s.pizza_name, {_SALES_COLS}, c.category
FROM pizza_sales s LEFT JOIN pizza_categories c ON s.pizza_name = c.pizza_name"""
JOIN_INGREDIENTS_SQL = f"""SELECT s.pizza_name, {_SALES_COLS}, i.ingredients
FROM pizza_sales s LEFT JOIN pizza_ingredients i ON s.pizza_name = i.pizza_name"""


# --- sales over time -----------------------------------------------------------

RUSH_GAP_SECONDS = 30 * 60
RUSH_ORDERS = 3


def line_version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return versions.line_version_intervals(_sales(spark, folder))


def history_price_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    return prices.history_price_at_sale(_sales(spark, folder), _t(spark, folder, tb.HISTORY))


def price_index_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_index_by_month(_sales(spark, folder))


def sales_rushes(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.sales_rushes(_sales(spark, folder), RUSH_GAP_SECONDS, RUSH_ORDERS)


NAME_EDITS = 3
RECOMMENDED_FROM = "2024-07-01"
LEVEL_PERIOD = ("2023-01-01", "2024-12-31")
LEVEL_DAYS = 14
LEVEL_PENALTY = 15.0
VALUE_PERIODS = [("2023-01-01", "2023-12-31"), ("2024-01-01", "2024-12-31"), ("2024-03-01", "2024-03-31"), ("2023-12-24", "2024-01-06")]


def unknown_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return matching.unknown_name_matches(_sales(spark, folder), _cats(spark, folder), _ings(spark, folder), NAME_EDITS)


def basket_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.basket_recommendations(_sales(spark, folder), RECOMMENDED_FROM)


def revenue_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return levels.revenue_change_points(_sales(spark, folder), *LEVEL_PERIOD, LEVEL_DAYS, LEVEL_PENALTY)


def order_value_quantiles_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles for some periods from the daily summaries, published as ``daily_order_values``."""
    daily = store.publish_and_read(sketches.daily_order_values(_sales(spark, folder)), _dataset(spark, "daily_order_values"))
    return sketches.order_value_quantiles_by_period(daily, VALUE_PERIODS)


CLOSE_DAYS = 10
CLOSED_MONTHS = ("2024-06", "2024-12")
SCREENED_AGAINST, SCREEN_FACTOR, MOST_BAD = 14, 5.0, 0.25


def monthly_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close the months up to mid-year, then those up to the end of the year; returns the ledger."""
    ledger = new_run_dir(spark, "ledger")
    for month in CLOSED_MONTHS:
        closing.close_months(_sales(spark, folder), ledger, CLOSE_DAYS, month)
    return closing.read_ledger(spark, ledger)


def screen_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.screen_deliveries(_sales(spark, folder), output_root(spark), SCREENED_AGAINST, SCREEN_FACTOR, MOST_BAD)


def corrected_revenue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the deliveries batch by batch; returns the corrected report."""
    return corrected.refresh_until_current(_sales(spark, folder), _cats(spark, folder), new_run_dir(spark, "corrected_revenue"), REFRESH_BATCH_FILES)
