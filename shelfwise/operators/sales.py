"""Till-line validation: standardise codes, drop repeated deliveries and
split lines into the clean sales table and a quarantine with reasons.

Every demand and range job reads the clean lines produced here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import std_code, ts_ntz
from shelfwise.functions.policy import BUSINESS_END, BUSINESS_START

SALES_COLUMNS = ["line_id", "receipt_id", "store_code", "sku", "sold_at", "units", "revenue",
                 "cost", "promoted", "channel", "loaded_at"]

#: Lines that one task compares, so that its memory doesn't grow with the feed.
LINES_PER_TASK = 250_000

REJECT_REASONS = ["unknown_sku", "unknown_store", "null_units", "bad_time"]


def standardise_lines(pos_lines: DataFrame) -> DataFrame:
    """Trim and upper-case store and SKU codes."""
    return (pos_lines
            .withColumn("store_code", std_code("store_code"))
            .withColumn("sku", std_code("sku")))


def known_skus(products: DataFrame) -> DataFrame:
    return products.select(std_code("sku").alias("sku")).distinct().withColumn("_sku_ok", F.lit(True))


def tasks_for(pos_lines: DataFrame) -> int:
    """Tasks of ``LINES_PER_TASK`` lines that a feed needs; Parquet files name their row counts, so no line is read."""
    return pos_lines.count() // LINES_PER_TASK + 1


def known_stores(stores: DataFrame) -> DataFrame:
    # The store master is a fixed, small estate table: safe to broadcast.
    return F.broadcast(stores.select(std_code("store_code").alias("store_code")).distinct()
                       .withColumn("_store_ok", F.lit(True)))


def check_lines(lines: DataFrame, products: DataFrame, stores: DataFrame,
                start: str = BUSINESS_START, end: str = BUSINESS_END) -> DataFrame:
    """Attach ``reject_reason``: the first failed check in the order SKU,
    store, units, sale time; null for a valid line.

    ``lines`` must already be standardised and de-duplicated.
    """
    j = (lines
         .join(known_skus(products), "sku", "left")
         .join(known_stores(stores), "store_code", "left"))
    sold = F.col("sold_at")
    reason = (F.when(F.col("_sku_ok").isNull(), F.lit("unknown_sku"))
              .when(F.col("_store_ok").isNull(), F.lit("unknown_store"))
              .when(F.col("units").isNull(), F.lit("null_units"))
              .when(sold.isNull() | (sold < ts_ntz(start)) | (sold >= ts_ntz(end)), F.lit("bad_time")))
    return j.withColumn("reject_reason", reason).drop("_sku_ok", "_store_ok")


def checked_lines(pos_lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Standardised, de-duplicated lines, each with its reject reason (or null).

    Repeated deliveries are exact copies sharing a ``line_id``, so
    ``distinct`` over the line columns keeps one per line_id. It plans as a
    hash aggregate with map-side combining (``dropDuplicates`` on the id
    would need ``first()`` over strings and fall back to a sort-based
    aggregate of the largest table).
    """
    lines = standardise_lines(pos_lines.select(*SALES_COLUMNS).distinct())
    return check_lines(lines, products, stores)


def valid_sales(pos_lines: DataFrame, products: DataFrame, stores: DataFrame,
                columns: Sequence[str] = SALES_COLUMNS, start: str = BUSINESS_START, end: str = BUSINESS_END,
                tasks: int | None = None) -> DataFrame:
    """The clean sales table: one row per valid line_id, returns kept.

    Only ``line_id`` and the ``columns`` asked for are read (beside those that
    decide validity) and compared to remove repeated deliveries. Invalid lines
    go before that, the checks on units and sale time in the Parquet scan.

    With ``tasks``, lines are dealt out by ``line_id`` over that many tasks before
    they are compared, then by SKU over as many. Totals, windows and joins by SKU
    stay in those tasks. The lines pass the SKU set unsorted, so a best seller
    needs no more memory than other SKUs.
    """
    sold = F.col("sold_at")
    lines = (standardise_lines(pos_lines)
             .where(F.col("units").isNotNull() & (sold >= ts_ntz(start)) & (sold < ts_ntz(end)))
             .join(known_stores(stores), "store_code", "left_semi"))
    skus, wanted = known_skus(products), list(dict.fromkeys(["line_id", *columns]))
    lines = lines.select(*dict.fromkeys([*wanted, "sku"]))
    if tasks:
        lines = lines.repartition(tasks, "line_id").distinct().repartition(tasks, "sku")
        return lines.join(skus.repartition(tasks, "sku").hint("shuffle_hash"), "sku", "left_semi").select(*wanted)
    return lines.distinct().join(skus, "sku", "left_semi").select(*wanted)


def quarantined_lines(pos_lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Invalid lines, once each, with the reason they failed."""
    return (checked_lines(pos_lines, products, stores)
            .where(F.col("reject_reason").isNotNull())
            .select(*SALES_COLUMNS, "reject_reason"))
