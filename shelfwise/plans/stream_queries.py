"""Named streaming queries: run each stream over a feed table until it has
consumed everything available, then return the table the stream keeps.

Sinks and checkpoints live in a fresh folder under the cluster's shared
checkpoint root, so the run survives executor loss and can be resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table
from shelfwise.streaming import sales_stream, sla_alerts, stock_levels


def _table_stream(root: str, name: str) -> tuple[str, None]:
    """A glob naming one table, so a single-file table streams like a landing
    folder (a plain file path is not accepted by the file stream source)."""
    return f"{root.rstrip('/')}/{name}.parque[t]", None


def _ingested(spark: SparkSession, root: str) -> str:
    """Run the till-line stream over everything there is; returns its output folder."""
    work = work_dir(spark, "sales_stream")
    source, base = _table_stream(root, "pos_lines")
    q = sales_stream.start_sales_stream(spark, source, read_table(spark, root, "products"),
                                        read_table(spark, root, "stores"), f"{work}/out", f"{work}/checkpoint",
                                        base_path=base)
    q.awaitTermination()
    return f"{work}/out"


def sales_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return sales_stream.stream_lines(spark, _ingested(spark, root))


def late_lines_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Till lines that came over a week after their sale, per sale day: which days are understated?"""
    return sales_stream.stream_late_counts(spark, _ingested(spark, root))


def stock_level_stream(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "stock_levels")
    source, base = _table_stream(root, "stock_movements")
    q = stock_levels.start_stock_level_stream(spark, source, read_table(spark, root, "code_map"),
                                              f"{work}/out", f"{work}/checkpoint", base_path=base)
    q.awaitTermination()
    return stock_levels.current_levels(spark, f"{work}/out")


#: The alerts are stated as of the end of the business calendar.
ALERTS_UNTIL = "2025-12-31 23:59:59.999999"


def exception_sla_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "sla_alerts")
    source, base = _table_stream(root, "exception_updates")
    q = sla_alerts.start_sla_alert_stream(spark, source, f"{work}/out", f"{work}/checkpoint", until=ALERTS_UNTIL,
                                          base_path=base)
    q.awaitTermination()
    return sla_alerts.current_alerts(spark, f"{work}/out", ALERTS_UNTIL)
