"""Current views of the versioned master and count tables.

Each "latest version per key" is one hash aggregate taking the maximum of a
struct that leads with the version order. That is a partial (map-side)
aggregation, so a hot key never lands whole on one task, and the result does
not depend on the order or batching of the input rows: merging a new batch
into the current table is the same reduction over the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, std_code
from shelfwise.functions.policy import PRODUCT_GROUPS

PRODUCT_COLUMNS = ["sku", "product", "category", "product_group", "brand", "size_ml",
                   "variant", "unit_cost", "list_price", "lead_days", "updated_at"]


def current_products(products: DataFrame) -> DataFrame:
    """One row per standardised SKU: the version with the latest ``updated_at``."""
    rest = [c for c in PRODUCT_COLUMNS if c not in ("sku", "updated_at")]
    latest = (products
              .withColumn("sku", std_code("sku"))
              .groupBy("sku")
              .agg(F.max(F.struct("updated_at", *rest)).alias("v")))
    return latest.select("sku", *[F.col(f"v.{c}").alias(c) for c in rest],
                         F.col("v.updated_at").alias("updated_at"))


def merge_products(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming product versions into a current table.

    A version replaces the current row only when its ``updated_at`` is newer;
    applying batches in any order or split gives the same table.
    """
    return current_products(current.select(*PRODUCT_COLUMNS)
                            .unionByName(incoming.select(*PRODUCT_COLUMNS)))


def store_stock_current(store_stock: DataFrame) -> DataFrame:
    """Latest shelf count per store and SKU.

    Among counts at the same time the greatest ``on_hand`` wins, nulls last.
    ``usable`` is the count floored at zero, with null read as zero.
    """
    s = (store_stock
         .withColumn("sku", std_code("sku"))
         .withColumn("has_qty", F.col("on_hand").isNotNull()))
    latest = s.groupBy("store_code", "sku").agg(
        F.max(F.struct("counted_at", "has_qty", "on_hand")).alias("v"))
    return latest.select(
        "store_code", "sku",
        F.col("v.counted_at").alias("counted_at"),
        F.col("v.on_hand").alias("on_hand"),
        F.greatest(F.coalesce(F.col("v.on_hand"), F.lit(0)), F.lit(0)).cast("bigint").alias("usable"))


def canonical_group(c) -> F.Column:
    """Product group names matched trimmed and case-insensitively to the
    canonical spelling; unknown names give null."""
    key = F.lower(F.trim(c))
    expr = None
    for g in PRODUCT_GROUPS:
        cond = key == F.lit(g.lower())
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr


def current_shelf_space(shelf_space: DataFrame, on_date: str = "2025-12-31") -> DataFrame:
    """Planogram metres in force per store and product group on a date."""
    s = (shelf_space
         .withColumn("product_group", canonical_group(F.col("product_group")))
         .where(F.col("product_group").isNotNull() & (F.col("valid_from") <= date_lit(on_date))))
    latest = s.groupBy("store_code", "product_group").agg(
        F.max(F.struct("valid_from", F.col("shelf_metres").isNotNull().alias("has"),
                       "shelf_metres")).alias("v"))
    return latest.select("store_code", "product_group",
                         F.col("v.valid_from").alias("valid_from"),
                         F.col("v.shelf_metres").alias("shelf_metres"))
