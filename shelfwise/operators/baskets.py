"""What customers buy together, and how they react to price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import week_start


def product_affinity(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every pair of SKUs that share a basket: shared baskets, confidence both ways and lift.

    Baskets are receipts. Pairs are formed inside a receipt by an equi-join on
    it. With ``tasks``, receipts and then pairs are dealt out over that many tasks.
    Pairs pass the baskets per SKU unsorted, since a best seller is in very many pairs.
    """
    def dealt(rows: DataFrame, *by: str) -> DataFrame:
        return rows.repartition(tasks, *by) if tasks else rows

    items = dealt(valid.where(F.col("units") > 0).select("receipt_id", "sku"), "receipt_id").distinct()
    per_sku = items.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    baskets = items.select(F.count_distinct("receipt_id")).scalar()
    together = (items.withColumnRenamed("sku", "sku_a").join(items.withColumnRenamed("sku", "sku_b"), "receipt_id")
                .where(F.col("sku_a") < F.col("sku_b")).select("sku_a", "sku_b"))
    pairs = dealt(together, "sku_a", "sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets_ab"))
    a, b, ab = F.col("baskets_a"), F.col("baskets_b"), F.col("baskets_ab")
    return (pairs.join(per_sku.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")).hint("shuffle_hash"), "sku_a")
            .join(per_sku.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")).hint("shuffle_hash"), "sku_b")
            .select("sku_a", "sku_b", "baskets_a", "baskets_b", "baskets_ab", (ab / a).alias("confidence_ab"),
                    (ab / b).alias("confidence_ba"),
                    (ab.cast("double") * baskets / (a.cast("double") * b)).alias("lift")))


def price_elasticity(valid: DataFrame, products_current: DataFrame) -> DataFrame:
    """Percent change of demand for one percent of price, per category.

    Each SKU's weekly units and prices are compared with its own means, in
    logarithms, so only its price changes count and not its price level. SKUs
    with one price take no part.
    """
    weekly = (valid.where(F.col("units") > 0).groupBy("sku", week_start("sold_at").alias("week"))
              .agg(F.sum("units").alias("q"), (F.sum("revenue") * 100).cast("bigint").alias("cents")))
    # Whole cents, halves up, in integers: a decimal division would round twice.
    weekly = weekly.withColumn("price", F.expr("(2 * cents + q) div (2 * q)")).where("cents > 0 AND price > 0")
    x, y = F.ln("price"), F.ln("q")
    per_sku = (weekly.groupBy("sku").agg(
        F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"), F.count(F.lit(1)).alias("weeks"),
        F.min("price").alias("low"), F.max("price").alias("high")).where("low < high"))
    return (products_current.select("sku", "category").join(per_sku, "sku", "left").groupBy("category")
            .agg(F.count("weeks").alias("skus"), F.coalesce(F.sum("weeks"), F.lit(0)).alias("weeks"),
                 F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity")))
