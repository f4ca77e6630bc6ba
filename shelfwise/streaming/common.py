"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.expr import week_start

#: Files taken into one micro-batch, so that a backlog is worked off in steps.
MAX_FILES = 1000


def read_stream(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES,
                base_path: str | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``path`` is a landing folder or a glob of files; files are picked up in
    arrival order, ``max_files`` at a time.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    """One folder per micro-batch: replaying a batch after a restart
    overwrites its own output, so every batch is written exactly once."""
    return f"{root}/batch_id={batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with output under ``root``, listed through the Hadoop file
    system of the path (works for local, HDFS or object-store paths)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def touched_weeks(batch: DataFrame, time_col: str) -> list[date]:
    """The Mondays of the weeks that a batch has rows for; a list of weeks stays short at any
    size, and as a filter it lets Spark read only those partitions."""
    return [r.week for r in batch.select(week_start(time_col).alias("week")).distinct().collect() if r.week]


def start(rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool) -> StreamingQuery:
    """Hand each micro-batch to ``write_batch``, either until all files are read or every minute."""
    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
