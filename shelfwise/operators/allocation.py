"""Sharing a distribution centre's stock among the stores that it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, std_code, ts_ntz
from shelfwise.operators.replenishment import DEFAULT_AS_OF, WINDOW_DAYS


def store_allocation(valid: DataFrame, stores: DataFrame, store_stock: DataFrame, aligned_before: DataFrame,
                     as_of: str = DEFAULT_AS_OF, cover_days: int = 7) -> DataFrame:
    """Units for each store and SKU that needs stock for the next ``cover_days``.

    Need is the recent daily demand over those days, less what lies in the
    store. A centre that cannot meet all needs shares in proportion, and gives the
    units left by rounding to the stores with the greatest need.
    ``store_stock`` holds the latest count per store and SKU.
    """
    end = ts_ntz(as_of)
    start = end - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    serving = F.broadcast(  # the store master is a fixed, small table
        stores.where(F.col("closed_on").isNull() | (F.col("closed_on") > date_lit(as_of[:10])))
        .select(std_code("store_code").alias("store_code"), F.col("dc_code").alias("dc")))
    sold = (valid.where((F.col("sold_at") >= start) & (F.col("sold_at") < end))
            .groupBy("store_code", "sku").agg(F.sum("units").alias("sold")).where("sold > 0"))
    demand = F.expr(f"(sold * {cover_days} + {WINDOW_DAYS - 1}) div {WINDOW_DAYS}")
    needs = (sold.join(serving, "store_code").join(store_stock.select("store_code", "sku", "usable"),
                                                   ["store_code", "sku"], "left")
             .withColumn("need", demand - F.coalesce("usable", F.lit(0))).where("need > 0"))
    stock = (aligned_before.where((F.col("system") == "WMS") & (F.col("status") == "Sellable"))
             .groupBy("sku", F.col("warehouse").alias("dc")).agg(F.sum("units").alias("_stock")))
    centre = Window.partitionBy("dc", "sku")  # at most one row per store
    rows = (needs.join(stock, ["dc", "sku"], "left")
            .withColumn("available", F.greatest(F.lit(0), F.coalesce("_stock", F.lit(0))))
            .withColumn("_total", F.sum("need").over(centre))
            .withColumn("_share", F.expr("CASE WHEN available >= _total THEN need ELSE need * available div _total END"))
            .withColumn("_left", F.least("available", "_total") - F.sum("_share").over(centre))
            .withColumn("_turn", F.row_number().over(centre.orderBy(F.desc("need"), "store_code"))))
    allocated = F.col("_share") + (F.col("_turn") <= F.col("_left")).cast("bigint")
    return rows.select("store_code", "sku", "dc", "need", "available", allocated.alias("allocated"),
                       (F.col("need") - allocated).alias("unmet"))


def stock_transfers(plan: DataFrame) -> DataFrame:
    """Surplus stock of distribution centres sent to those that need it, before anything is bought.

    ``plan`` is the replenishment plan per SKU and centre. A centre can spare what its
    forecast and safety stock leave. Per SKU all spare units stand in one line, the
    greatest surplus first, and all needed units in another; units at the same place meet. So
    centres are matched where their stretches of the two lines overlap. A SKU has few centres.
    """
    def line(amount, side):
        order = Window.partitionBy("sku").orderBy(F.desc("amount"), "dc")
        rows = plan.select("sku", "dc", amount.alias("amount")).where("amount > 0")
        return rows.select("sku", F.col("dc").alias(f"{side}_dc"), F.col("amount").alias(f"{side}_amount"),
                           F.sum("amount").over(order).alias(f"{side}_end"))

    spare = line(F.col("stock") - F.col("forecast") - F.col("safety"), "from")
    needs = line(F.col("order_qty"), "to")
    first = F.greatest(F.col("from_end") - F.col("from_amount"), F.col("to_end") - F.col("to_amount"))
    moved = spare.join(needs, "sku").withColumn("units", F.least("from_end", "to_end") - first).where("units > 0")
    received = F.sum("units").over(Window.partitionBy("sku", "to_dc"))
    return moved.select("sku", "from_dc", "to_dc", F.col("units").cast("bigint").alias("units"),
                        F.col("to_amount").cast("bigint").alias("need"), (F.col("to_amount") - received).cast("bigint").alias("to_buy"))


def purchases_after_transfers(plan: DataFrame, transfers: DataFrame) -> DataFrame:
    """(sku, dc, order_qty, transferred, to_buy) of every SKU and centre of the plan."""
    received = transfers.groupBy("sku", F.col("to_dc").alias("dc")).agg(F.sum("units").alias("transferred"))
    moved = F.coalesce("transferred", F.lit(0)).cast("bigint")
    return plan.join(received, ["sku", "dc"], "left").select(
        "sku", "dc", "order_qty", moved.alias("transferred"), (F.col("order_qty") - moved).alias("to_buy"))
