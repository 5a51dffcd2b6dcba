"""Intermediate tables that live as long as one run of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crustline.session import checkpoint_dir, new_run_dir


class Scratch:
    """Stores intermediate tables in the shared folder and removes them at the end.

    A stored table is written once as Parquet, so later steps neither repeat
    the work behind it nor depend on the executors that did it.  ``result``
    makes a checkpoint, which outlives the scratch folder.  Only the folder
    that this object made itself is removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        checkpoint_dir(spark)
        self.spark = spark
        self.folder = new_run_dir(spark, label)
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def store(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        return df.checkpoint()

    def __exit__(self, *failure) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
