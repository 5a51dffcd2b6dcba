"""Parquet datasets that are replaced as a whole.

Every publication writes a version of its own, ``<dataset>/_versions/<name>``,
and nothing is moved or changed afterwards.  Spark's committer ends it with the
marker ``_SUCCESS``.  Creating that one small file is the commit: the newest
version that has it is the dataset.  So a run stopped at any point leaves the
previous rows in place, and a DataFrame read before a replacement keeps its
files.  The folder of versions is hidden from Parquet readers, which therefore
never mix versions; ``current_version`` names the path to read.  Old versions
are kept for readers and for going back, until a lifecycle rule of the storage
removes them.

Streams put the micro-batch that made a version into its name.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
_VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def new_version_name() -> str:
    # Millisecond clock first, so names sort in publication order.
    return f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def version_path(dataset: str, name: str) -> str:
    return f"{dataset.rstrip('/')}/{_VERSIONS}/{name}"


def committed_versions(spark: SparkSession, dataset: str) -> list[str]:
    """Names of the complete versions of ``dataset``, oldest first."""
    names = sorted(n for n in list_children(spark, version_path(dataset, "")) if n.startswith(_VERSION_PREFIX))
    return [n for n in names if path_exists(spark, version_path(dataset, f"{n}/_SUCCESS"))]


def current_version(spark: SparkSession, dataset: str) -> str | None:
    """Full path of the rows that ``dataset`` holds now, or None."""
    versions = committed_versions(spark, dataset)
    return version_path(dataset, versions[-1]) if versions else None


def publish(df: DataFrame, dataset: str, partition_by: list[str] | None = None, mark: str = "-") -> str:
    """Replace the rows of ``dataset`` by ``df`` and return the path of the new version, with ``mark`` in its name."""
    # Millisecond clock first, so names sort in publication order.
    target = version_path(dataset, f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}{mark}{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(target, partitionBy=partition_by)
    return target


def read_current(spark: SparkSession, dataset: str, schema=None) -> DataFrame:
    """The newest committed version of ``dataset``; an empty frame of ``schema`` when none."""
    path = current_version(spark, dataset)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version of {dataset}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def publish_and_read(df: DataFrame, dataset: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the committed rows, read back from storage."""
    path = publish(df, dataset, partition_by)
    return df.sparkSession.read.parquet(path)
