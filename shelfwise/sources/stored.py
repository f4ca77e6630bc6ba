"""Tables that jobs and streams keep up to date, partition by partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or an empty one before its first write."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Overwrite the partitions that ``df`` has rows for and leave the others.

    The rebalance lets adaptive execution size the writers from the data: a large
    partition is split over several tasks and small ones share a task.
    """
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def merge_into(spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table at ``path`` by ``merge(table)``; before the first merge it is empty.

    The merged table is written whole beside the old one before that is
    overwritten. If the overwrite fails half-way, the next call restores it
    first, so ``merge`` must give the same table when its rows come again.
    """
    merged = f"{path}_merged"
    if exists(spark, f"{merged}/_SUCCESS") and not exists(spark, f"{path}/_SUCCESS"):
        spark.read.schema(schema).parquet(merged).write.mode("overwrite").parquet(path)
    merge(read_stored(spark, path, schema)).write.mode("overwrite").parquet(merged)
    spark.read.schema(schema).parquet(merged).write.mode("overwrite").parquet(path)
