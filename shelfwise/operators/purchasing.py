"""Purchase orders: what is still to come, how reliably it arrives and what is left to buy.

The order log is reduced to one row per order, and receipts to one row per
reference, before the two are joined; nothing is sorted or windowed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, std_code, ts_ntz
from shelfwise.operators.stock_feeds import code_lookup

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def order_status(orders: DataFrame, movements: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each order as it stood at ``as_of``, with the units received and the day of the first receipt.

    The greatest version holds; units and due date are the latest that are
    known. Both dates are null without a receipt or a promise.
    """
    limit = ts_ntz(as_of)
    latest = orders.where(F.col("updated_at") < limit).groupBy("order_id").agg(
        F.max(F.struct("version", "ref", "sku", "warehouse", "ordered_on", "state")).alias("v"),
        F.max(F.when(F.col("units").isNotNull(), F.struct("version", "units"))).alias("u"),
        F.max(F.when(F.col("due_on").isNotNull(), F.struct("version", "due_on"))).alias("d"))
    current = latest.select("order_id", "v.ref", std_code("v.sku").alias("sku"), F.trim("v.warehouse").alias("_source"),
                            "v.ordered_on", "v.state", "u.units", "d.due_on")
    receipts = (movements.where((F.col("kind") == "receipt") & (F.col("ts") < limit) & F.col("ref").isNotNull())
                .select("movement_id", "ref", "ts", "units").distinct()
                .groupBy("ref").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("_received"),
                                    F.to_date(F.min("ts")).alias("arrived")))
    return (current.join(receipts, "ref", "left")
            .withColumn("received", F.coalesce("_received", F.lit(0))).drop("_received"))


def open_orders(status: DataFrame, code_map: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open orders with units still to be delivered, under the shared warehouse codes."""
    warehouses = code_lookup(code_map, "warehouse", "ERP").select(F.col("source_code").alias("_source"),
                                                                  F.col("code").alias("warehouse"))
    left = F.col("units") - F.col("received")
    overdue = F.when(F.col("due_on").isNotNull(), F.greatest(F.lit(0), F.datediff(date_lit(as_of[:10]), "due_on")))
    return (status.where((F.col("state") == "open") & (left > 0)).join(warehouses, "_source", "left")
            .select("order_id", "ref", "sku", "warehouse", "ordered_on", "due_on", "units", "received",
                    left.alias("open_units"), overdue.alias("overdue_days")))


def orders_without_units(status: DataFrame) -> DataFrame:
    """Open orders that never said how much was ordered: the review output."""
    return (status.where((F.col("state") == "open") & F.col("units").isNull())
            .select("order_id", "ref", "sku", "ordered_on", "due_on", "received"))


def net_purchases(plan: DataFrame, open_now: DataFrame, as_of: str = DEFAULT_AS_OF, horizon: int = 30) -> DataFrame:
    """The plan's order quantities less what is already on order and due within the horizon."""
    start = as_of[:10]
    end = (date.fromisoformat(start) + timedelta(days=horizon)).isoformat()

    def units(condition):
        return F.sum(F.when(condition, F.col("open_units")).otherwise(0))

    due = F.col("due_on")
    coming = open_now.groupBy("sku").agg(
        units(due < date_lit(end)).alias("on_order"), units(due < date_lit(start)).alias("overdue_units"),
        units(due.isNull() | (due >= date_lit(end))).alias("later_units"))
    rows = plan.join(coming, "sku", "left").fillna(0, ["on_order", "overdue_units", "later_units"])
    needed = F.col("forecast") + F.col("safety") - F.col("stock") - F.col("on_order")
    return rows.select("sku", "category", "stock", "forecast", "safety", "order_qty", "on_order", "overdue_units",
                       "later_units", F.greatest(F.lit(0), needed).cast("bigint").alias("purchase_qty"), "risk")


def delivery_performance(status: DataFrame, products_current: DataFrame) -> DataFrame:
    """Observed lead time, late and short deliveries per SKU, over all orders that have a receipt."""
    def percent(condition, known):
        return F.try_divide(F.lit(100.0) * F.count(F.when(condition, 1)), F.count(known))

    lead = F.datediff("arrived", "ordered_on")
    per_sku = status.where(F.col("arrived").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(lead).alias("mean_lead"), F.stddev_pop(lead).alias("sd_lead"),
        percent(F.col("arrived") > F.col("due_on"), "due_on").alias("late_pct"),
        percent(F.col("received") < F.col("units"), "units").alias("short_pct"))
    return per_sku.join(products_current.select("sku", "lead_days"), "sku", "left")
