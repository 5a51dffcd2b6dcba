"""Where jobs keep their outputs and checkpoints.

Outputs live under one shared root so that every executor, and a restarted
job, sees them.  The root is read from the session: the Spark setting
``spark.crustline.outputDir`` when given, else a ``crustline`` folder inside the
cluster's checkpoint folder (``spark.checkpoint.dir``).  Only a local session
with neither setting gets a fresh folder of its own, which is then also used
as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.crustline.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="crustline-")
    sc.setCheckpointDir(local)
    spark.conf.set(OUTPUT_DIR_CONF, local)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their datasets."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark)
    configured = _conf(spark, OUTPUT_DIR_CONF)
    return configured.rstrip("/") if configured else f"{root}/crustline"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, never used before."""
    return f"{output_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a folder of its own and read from there.

    Spark then plans joins by the real size of the rows.  For an aggregate it
    can only guess that size from its input, and would shuffle both sides of a
    join between a large table and a few statistics about it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
