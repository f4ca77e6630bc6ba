"""Incremental weekly demand: merge each load batch of till lines into a
weekly table keyed by SKU and Monday week, restating only the weeks the
batch touches.

The weekly table and a ledger of applied line ids are both partitioned by
week. A batch's lines are checked against the ledger partitions of the
weeks it touches, the
new lines are aggregated and added to the touched weeks' rows, and only
those week partitions are overwritten, from a per-batch stage that makes a
retried batch apply exactly once. A line id already applied is never added
twice, so any split of the load history into batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.expr import week_start
from shelfwise.sources.stored import exists, read_stored, replace_partitions

MONEY28 = "decimal(28,2)"
WEEKLY_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()), T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(28, 2)), T.StructField("lines", T.LongType()),
    T.StructField("last_loaded", T.TimestampNTZType()), T.StructField("week_start", T.DateType())])
LEDGER_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("week_start", T.DateType())])


def merge_weekly_batch(spark: SparkSession, lines: DataFrame, table: str, ledger: str, batch_id: int) -> None:
    """Apply one batch of valid lines to the weekly table at ``table``.

    The batch's merged weeks and its new line ids are first written to a
    stage folder for the batch (complete, or absent); the ledger and the
    touched week partitions are then overwritten from the stage. Rerunning a
    batch after a failure at any point reuses a complete stage, so the batch
    is applied exactly once.
    """
    stage = f"{table}_stage/batch_id={batch_id:012d}"
    if not exists(spark, f"{stage}/ids/_SUCCESS"):
        _stage_batch(spark, lines, table, ledger, stage)
    merged = spark.read.schema(WEEKLY_SCHEMA).parquet(f"{stage}/weekly")
    new_ids = spark.read.schema(LEDGER_SCHEMA).parquet(f"{stage}/ids")
    replace_partitions(new_ids.withColumn("batch_id", F.lit(batch_id)), ledger, ["week_start", "batch_id"])
    replace_partitions(merged, table, ["week_start"])


def _stage_batch(spark: SparkSession, lines: DataFrame, table: str, ledger: str, stage: str) -> None:
    batch = (lines.select("line_id", "sku", "units", "revenue", "loaded_at",
                          week_start("sold_at").alias("week_start"))
             .distinct())
    # A list of weeks is short at any size; as a filter it limits what is read to their partitions.
    weeks = [r.week_start for r in lines.select(week_start("sold_at").alias("week_start")).distinct().collect()]
    touched = F.col("week_start").isin(weeks)
    applied = read_stored(spark, ledger, LEDGER_SCHEMA).where(touched).select("line_id", "week_start")
    new = batch.join(applied, ["week_start", "line_id"], "left_anti")
    delta = new.groupBy("sku", "week_start").agg(
        F.sum("units").alias("units"), F.sum("revenue").cast(MONEY28).alias("revenue"),
        F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("last_loaded"))
    current = read_stored(spark, table, WEEKLY_SCHEMA).where(touched)
    merged = (current.unionByName(delta.select(*[f.name for f in WEEKLY_SCHEMA.fields]))
              .groupBy("sku", "week_start")
              .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(MONEY28).alias("revenue"),
                   F.sum("lines").cast("bigint").alias("lines"), F.max("last_loaded").alias("last_loaded")))
    merged.write.mode("overwrite").parquet(f"{stage}/weekly")
    # The ids go last: their _SUCCESS marks the stage complete.
    new.select("line_id", "week_start").write.mode("overwrite").parquet(f"{stage}/ids")


def weekly_table(spark: SparkSession, table: str) -> DataFrame:
    t = read_stored(spark, table, WEEKLY_SCHEMA)
    return t.select("sku", "week_start", "units", "revenue", "lines", "last_loaded")


def replay_loads(spark: SparkSession, valid: DataFrame, table: str, ledger: str, grain: str = "quarter") -> DataFrame:
    """Apply the load history in batches of ``grain`` (by loaded_at), oldest first.

    Batch boundaries come from the data (one small aggregate); each batch
    is then an independent merge.
    """
    key = F.date_trunc(grain, "loaded_at").cast("date")
    starts = [r[0] for r in valid.select(key.alias("b")).distinct().orderBy("b").collect()]
    for i, b in enumerate(starts):
        merge_weekly_batch(spark, valid.where(key == F.lit(b)), table, ledger, i)
    return weekly_table(spark, table)

