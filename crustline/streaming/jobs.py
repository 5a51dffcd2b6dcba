"""Streaming versions of the batch jobs.

Delivered sales files land in a folder; a file stream source picks them up
in arrival order, ``max_files_per_trigger`` at a time.  Every job keeps its
progress (and its state, for aggregations) in a
checkpoint folder, so it can be stopped at any point and started again with
the same final result:

* appends (ingest, quarantine) use Spark's file sink, which
  commits each micro-batch exactly once through its metadata log;
* running aggregates keep their groups in the state store and publish the
  complete result of each micro-batch as a version named by query and batch, so
  a replayed batch finds its version already committed and writes nothing;
* the latest-line table rewrites only the order_id ranges a micro-batch
  touches and commits a manifest of the current ranges.

``run_available`` processes everything available and returns; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crustline.functions.dates import order_instant, sale_date
from crustline.functions.sales import line_revenue
from crustline.operators.enrich import with_categories
from crustline.operators.quality import quarantine_bad_sales
from crustline.operators.versions import latest_sales_lines, tasks_for
from crustline.plans import store
from crustline.sources import files
from crustline.tables import SALES_COLUMNS, SALES_SCHEMA

RECEIPT_DATE = "receipt_date"
# Rows that a task compares in memory, about 1 kB each.
ROWS_PER_TASK = 200_000


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 50) -> DataFrame:
    """Sales rows from Parquet files landing under ``landing`` (a folder or glob)."""
    return (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # Spark's default forgets files a week older than the newest; deliveries may come later.
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _each_batch(df: DataFrame, step, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(step)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _commit_mark(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch by the query's own id, which a new checkpoint renews, and its number."""
    query_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"-{query_id}-{batch_id}-"


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def ingest_sales(stream: DataFrame, staged: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving row, unchanged, to the staged table exactly once."""
    return _file_sink(stream.select(*SALES_COLUMNS), staged, checkpoint, trigger)


def unknown_rows(rows: DataFrame, known: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The distinct sales rows that are not among ``known``, with their receipt date.

    Rows are dealt to tasks by receipt date, so that few tasks write each date,
    and a date with many rows to several.  More rows take more tasks.
    """
    both = rows.select(*SALES_COLUMNS, F.lit(False).alias("stored")).unionByName(known.select(*SALES_COLUMNS, F.lit(True).alias("stored")))
    dated = both.withColumn(RECEIPT_DATE, F.to_date("received_at"))
    # At most one count per calendar day.
    counts = [r["count"] for r in dated.groupBy(RECEIPT_DATE).count().collect()]
    tasks = tasks_for(rows.sparkSession, sum(counts), rows_per_task)
    parts = 1 + 4 * max(counts, default=0) // rows_per_task
    dealt = dated.withColumn("part", F.pmod(F.hash("order_id", "pizza_name"), F.lit(parts))).repartition(tasks, RECEIPT_DATE, "part")
    distinct = dealt.groupBy(RECEIPT_DATE, "part", *SALES_COLUMNS).agg(F.bool_or("stored").alias("stored"))
    return distinct.where(~F.col("stored")).select(*SALES_COLUMNS, RECEIPT_DATE)


def dedupe_sales(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each distinct row once; copies are dropped whenever they arrive.

    Equal rows have equal receipt times, so a micro-batch is compared with the
    stored rows of its own receipt dates only, which are partitions of the
    target.  No state is kept and no row is ever too late.  A batch that runs
    again after a stop finds what it stored before and adds what is missing.
    """

    def store_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*SALES_COLUMNS)
        days = [r[0] for r in rows.select(F.to_date("received_at")).distinct().collect()]
        unknown_rows(rows, read_deduped(spark, target, days)).write.mode("append").partitionBy(RECEIPT_DATE).parquet(target)

    return _each_batch(stream, store_new, checkpoint, trigger)


def read_deduped(spark: SparkSession, target: str, days: list | None = None) -> DataFrame:
    """The rows stored by ``dedupe_sales``, of the given receipt dates or all."""
    if not files.exists(spark, target):
        return spark.createDataFrame([], SALES_SCHEMA)
    rows = spark.read.schema(T.StructType([*SALES_SCHEMA.fields, T.StructField(RECEIPT_DATE, T.DateType())])).parquet(target)
    if days is not None:
        rows = rows.where(F.col(RECEIPT_DATE).isin(days) | F.col(RECEIPT_DATE).isNull())
    return rows.select(*SALES_COLUMNS)


def quarantine_sales(
    stream: DataFrame, clean: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Route every row to the clean sink or, with its reason, to the quarantine sink.

    Two queries over the same source, each with its own checkpoint and
    exactly-once file sink.
    """
    labelled = quarantine_bad_sales(stream)
    accepted = labelled.where(F.col("reason").isNull()).drop("reason")
    rejected = labelled.where(F.col("reason").isNotNull())
    return (
        _file_sink(accepted, clean, f"{checkpoint}/clean", trigger),
        _file_sink(rejected, quarantine, f"{checkpoint}/quarantine", trigger),
    )


def _complete(df: DataFrame, target: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        mark = _commit_mark(batch.sparkSession, checkpoint, batch_id)
        if not any(mark in v for v in store.committed_versions(batch.sparkSession, target)):
            store.publish(batch, target, mark=mark)

    return _each_batch(df, publish, checkpoint, trigger, "complete")


def daily_pizza_counts(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Lines and units per (sale_date, pizza_name); late rows still count.

    No watermark: the groups are bounded by calendar days times menu items,
    and a line delivered weeks late must still update its day.
    """
    rows = stream.withColumn("sale_date", sale_date("order_date")).where(
        F.col("sale_date").isNotNull() & F.col("pizza_name").isNotNull()
    )
    counts = rows.groupBy("sale_date", "pizza_name").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    )
    return _complete(counts, target, checkpoint, trigger)


def revenue_by_category(
    stream: DataFrame, categories: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running lines and revenue per category (stream-static join to the menu-sized categories)."""
    rows = with_categories(stream.where(F.col("quantity") > 0), categories)
    totals = rows.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("revenue"))
    return _complete(totals, target, checkpoint, trigger)


def hourly_revenue(
    stream: DataFrame, target: str, checkpoint: str, delay: str = "2 days", trigger: dict | None = None
) -> StreamingQuery:
    """Revenue per hour of order time; lines older than the watermark are discarded.

    Windows are emitted once the watermark (the latest order instant seen
    minus ``delay``) passes their end, so each hour is written once, final.
    As Spark does for every stateful operator, a line is discarded when its
    order instant is older than the watermark in force at the start of the
    previous micro-batch; lines between that and the current watermark can
    still be counted.
    """
    rows = (
        stream.where(F.col("quantity") > 0)
        .withColumn("order_instant", order_instant("order_date", "order_time").cast("timestamp"))
        .where(F.col("order_instant").isNotNull())
        .withWatermark("order_instant", delay)
    )
    hourly = rows.groupBy(F.window("order_instant", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("revenue")
    )
    out = hourly.select(
        F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
        "lines",
        "revenue",
    )
    return _file_sink(out, target, checkpoint, trigger)


UPSERT_BUCKET_WIDTH = 1 << 16

_MANIFEST_SCHEMA = "bucket long, path string"


def _manifests(target: str) -> str:
    return f"{target}/_manifest"


def merged_lines(current: DataFrame, rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The latest version of every order line in either input; more rows take more tasks."""
    both = current.select(*SALES_COLUMNS).unionByName(rows.select(*SALES_COLUMNS))
    tasks = tasks_for(rows.sparkSession, both.count(), rows_per_task)
    return latest_sales_lines(both.repartition(tasks, "order_id", "pizza_name"))


def latest_lines_upsert(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    bucket_width: int = UPSERT_BUCKET_WIDTH,
) -> StreamingQuery:
    """Keep ``target`` equal to the latest version of every order line seen so far.

    The target is split into ranges of ``order_id`` (``bucket_width`` ids
    each).  Order numbers grow with time and corrections and late lines
    concern recent orders, so a micro-batch touches only a few ranges: each
    touched range is merged with the batch (the batch rule: latest
    ``received_at``, then quantity, price, source_file) and rewritten, and all
    other ranges are kept as they are.  A manifest lists the current folder of
    every range; publishing the manifest version named by query and batch is the
    commit, so an interrupted batch leaves only unreferenced folders and a
    replayed batch finds its manifest committed and changes nothing.  The
    final table does not depend on batch boundaries.
    """
    bucket = F.floor(F.col("order_id") / F.lit(bucket_width)).cast("long")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = _commit_mark(spark, checkpoint, batch_id)
        versions = store.committed_versions(spark, _manifests(target))
        if any(mark in v for v in versions):
            return
        rows = (
            batch.select(*SALES_COLUMNS)
            .where(F.col("order_id").isNotNull() & F.col("pizza_name").isNotNull())
            .withColumn("bucket", bucket)
        )
        # The distinct ranges of one batch: a handful for recent orders.
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        manifest = (
            spark.read.parquet(store.version_path(_manifests(target), versions[-1]))
            if versions
            else spark.createDataFrame([], _MANIFEST_SCHEMA)
        )
        in_touched = F.col("bucket").isin(touched)
        paths = [r["path"] for r in manifest.where(in_touched).collect()]
        current = spark.read.parquet(*paths) if paths else spark.createDataFrame([], SALES_SCHEMA)
        merged = merged_lines(current, rows)
        data = f"{target}/_data/{uuid.uuid4().hex}"
        # Rows of one range meet in few tasks, so that each range is few files.
        merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(data)
        entries = spark.createDataFrame([(b, f"{data}/bucket={b}") for b in touched], _MANIFEST_SCHEMA)
        store.publish(manifest.where(~in_touched).unionByName(entries), _manifests(target), mark=mark)

    return _each_batch(stream, merge, checkpoint, trigger)


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current table kept by ``latest_lines_upsert`` (empty before its first batch)."""
    versions = store.committed_versions(spark, _manifests(target))
    if not versions:
        return spark.createDataFrame([], SALES_SCHEMA)
    paths = [r["path"] for r in spark.read.parquet(store.version_path(_manifests(target), versions[-1])).collect()]
    return spark.read.parquet(*paths).select(*SALES_COLUMNS) if paths else spark.createDataFrame([], SALES_SCHEMA)


def read_published(spark: SparkSession, target: str, schema) -> DataFrame:
    """The latest committed version written by an aggregate or upsert stream."""
    return store.read_current(spark, target, schema)
