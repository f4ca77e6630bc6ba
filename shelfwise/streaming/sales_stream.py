"""Till lines as a stream: validate like the batch ingest, drop lines loaded
more than a week after the sale (counting them per sale day), apply each
line_id once across batches, and append the clean lines.

A line's repeated deliveries share its sale time, so a batch is compared with
what earlier batches wrote for the same weeks. No watermark is involved:
files may arrive in any order and any number of days late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.expr import micros_between, week_start
from shelfwise.operators.sales import valid_sales
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.stored import read_stored, replace_partitions
from shelfwise.streaming.common import MAX_FILES, read_stream, start, touched_weeks

STREAM_COLUMNS = ["line_id", "store_code", "sku", "sold_at", "units", "revenue", "loaded_at"]
LINES_SCHEMA = ("line_id bigint, store_code string, sku string, sold_at timestamp_ntz, units bigint, "
                "revenue decimal(18,2), loaded_at timestamp_ntz, late boolean, sale_week date, batch_id bigint")
MAX_LATENESS_DAYS = 7


def start_sales_stream(spark: SparkSession, source: str, products: DataFrame, stores: DataFrame,
                       sink: str, checkpoint: str, max_files: int = MAX_FILES, base_path: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream, which keeps the table ``sink``/lines."""
    late = F.coalesce(micros_between("sold_at", "loaded_at") > F.lit(MAX_LATENESS_DAYS * 86_400_000_000), F.lit(False))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = touched_weeks(batch, "sold_at")
        # A batch that runs again after a failure must not meet its own lines.
        written = (read_stored(spark, f"{sink}/lines", LINES_SCHEMA)
                   .where(F.col("sale_week").isin(weeks) & (F.col("batch_id") < batch_id)).select("line_id"))
        new = valid_sales(batch, products, stores, STREAM_COLUMNS).join(written, "line_id", "left_anti")
        replace_partitions(new.select(*STREAM_COLUMNS, late.alias("late"), week_start("sold_at").alias("sale_week"),
                                      F.lit(batch_id).cast("bigint").alias("batch_id")),
                           f"{sink}/lines", ["sale_week", "batch_id"])

    return start(read_stream(spark, source, SCHEMAS["pos_lines"], max_files, base_path), write_batch, checkpoint,
                 available_now)


def stream_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The clean table written by the stream so far."""
    return read_stored(spark, f"{sink}/lines", LINES_SCHEMA).where(~F.col("late")).select(*STREAM_COLUMNS)


def stream_late_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Lines dropped as too late per sale day, what they amount to, and all lines of that day."""
    late = F.col("late")
    days = read_stored(spark, f"{sink}/lines", LINES_SCHEMA).groupBy(F.to_date("sold_at").alias("sale_day")).agg(
        F.count(F.when(late, 1)).alias("late_lines"), F.sum(F.when(late, F.col("units"))).alias("late_units"),
        F.sum(F.when(late, F.col("revenue"))).cast("decimal(28,2)").alias("late_revenue"),
        F.count(F.lit(1)).alias("lines"))
    return days.where("late_lines > 0")
