"""Running warehouse stock per SKU and warehouse from the movement journal
read as a stream.

A count sets the level; receipts and transfers in add; dispatches and
transfers out subtract; adjustments add their signed units. The stream keeps
the journal by week and, for each SKU, warehouse and week, one row with
the week's last count and the net units after it. A batch restates only the
weeks that it has movements for, from all their movements, so the level is
exact whatever order the journal arrives in and however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.expr import std_code, week_start
from shelfwise.operators.stock_feeds import code_lookup
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.stored import read_stored, replace_partitions
from shelfwise.streaming.common import MAX_FILES, read_stream, start, touched_weeks

WEEK_KEY = ["sku", "warehouse", "week"]
MOVES_SCHEMA = ("sku string, warehouse string, movement_id bigint, kind string, units bigint, ts timestamp_ntz, "
                "week date, batch_id bigint")
WEEKS_SCHEMA = ("sku string, warehouse string, counted bigint, net bigint, last_ts timestamp_ntz, movements bigint, "
               "week date")


def prepare_movements(movements: DataFrame, code_map: DataFrame) -> DataFrame:
    """Standardised, mapped movements; those without units or time are skipped."""
    wh = code_lookup(code_map, "warehouse", "WMS").select(F.col("source_code").alias("_src"),
                                                          F.col("code").alias("warehouse"))
    m = (movements.where(F.col("units").isNotNull() & F.col("ts").isNotNull())
         .withColumn("sku", std_code("sku")).withColumn("_src", F.trim("warehouse")).drop("warehouse")
         .join(wh, "_src"))
    return m.select("sku", "warehouse", "movement_id", "kind", "units", "ts", week_start("ts").alias("week"))


def week_levels(moves: DataFrame) -> DataFrame:
    """Per SKU, warehouse and week: the units of the week's last count (null without one), the
    net units moved after it, the last movement's time and the number of movements."""
    weeks = moves.groupBy(*WEEK_KEY).agg(
        F.max(F.when(F.col("kind") == "count", F.struct("ts", "movement_id", "units"))).alias("_count"),
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("movements"))
    signed = (F.when(F.col("kind").isin("receipt", "transfer_in", "adjustment"), F.col("units"))
              .when(F.col("kind").isin("dispatch", "transfer_out"), -F.col("units")))
    after = F.col("_count").isNull() | (F.struct("ts", "movement_id") > F.struct("_count.ts", "_count.movement_id"))
    net = (moves.join(weeks.select(*WEEK_KEY, "_count"), WEEK_KEY).where(after)
           .groupBy(*WEEK_KEY).agg(F.sum(signed).alias("net")))
    return weeks.join(net, WEEK_KEY, "left").select(
        "sku", "warehouse", F.col("_count.units").alias("counted"), F.coalesce("net", F.lit(0)).alias("net"),
        "last_ts", "movements", "week")


def start_stock_level_stream(spark: SparkSession, source: str, code_map: DataFrame, sink: str,
                             checkpoint: str, max_files: int = MAX_FILES, base_path: str | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream, which keeps the tables ``sink``/moves and ``sink``/weeks."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = touched_weeks(batch, "ts")
        replace_partitions(prepare_movements(batch, code_map).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                           f"{sink}/moves", ["week", "batch_id"])
        # Repeated deliveries are exact copies, in one batch or in several.
        moves = (read_stored(spark, f"{sink}/moves", MOVES_SCHEMA).where(F.col("week").isin(weeks))
                 .drop("batch_id").distinct())
        replace_partitions(week_levels(moves), f"{sink}/weeks", ["week"])

    return start(read_stream(spark, source, SCHEMAS["stock_movements"], max_files, base_path), write_batch, checkpoint,
                 available_now)


def current_levels(spark: SparkSession, sink: str) -> DataFrame:
    """The level of each SKU and warehouse: its last count and all net units since."""
    weeks = read_stored(spark, f"{sink}/weeks", WEEKS_SCHEMA)
    key = Window.partitionBy("sku", "warehouse")  # one row per week
    weeks = weeks.withColumn("_since", F.max(F.when(F.col("counted").isNotNull(), F.col("week"))).over(key))
    counted = F.when(F.col("week") == F.col("_since"), F.col("counted"))
    net = F.when(F.col("_since").isNull() | (F.col("week") >= F.col("_since")), F.col("net"))
    return weeks.groupBy("sku", "warehouse").agg(
        (F.coalesce(F.sum(counted), F.lit(0)) + F.sum(net)).alias("level"),
        F.max("last_ts").alias("last_ts"), F.sum("movements").alias("movements"))
