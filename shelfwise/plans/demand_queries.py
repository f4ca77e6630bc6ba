"""Named demand and replenishment queries: each takes (spark, root folder of
the feeds) and returns a DataFrame plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expr import lookup
from shelfwise.functions.policy import ACTION_REASONS
from shelfwise.operators import baskets, demand, purchasing, replenishment
from shelfwise.operators.common import checkpointed
from shelfwise.operators.masters import current_products
from shelfwise.plans.context import Retail


def product_master_current(spark: SparkSession, root: str) -> DataFrame:
    return current_products(Retail(spark, root).feeds.products)


def sku_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return inventory(Retail(spark, root))


def inventory(r: Retail) -> DataFrame:
    return replenishment.sku_demand_profile(r.sales("sku", "sold_at", "units"), r.products_current, r.aligned_before())


def default_plan(r: Retail) -> DataFrame:
    return replenishment.replenishment_plan(inventory(r))


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    return default_plan(Retail(spark, root))


def replenishment_reasons(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.action_reasons(default_plan(Retail(spark, root)))


def replenishment_kpis(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.replenishment_kpis(default_plan(Retail(spark, root)))


def stock_targets(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.stock_targets(default_plan(Retail(spark, root)))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.risk_distribution(default_plan(Retail(spark, root)))


def replenishment_highlights(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.replenishment_highlights(default_plan(Retail(spark, root)))


def replenishment_worklist(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.replenishment_worklist(default_plan(Retail(spark, root)))


def worklist_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.worklist_match_counts(default_plan(Retail(spark, root)))


def order_urgency(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.order_urgency(default_plan(Retail(spark, root)))


def replenishment_scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return replenishment.scenario_grid(inventory(r), r.feeds.products.select("category"))


def demand_history(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).history


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).features.drop("category")


def driver_strength(spark: SparkSession, root: str) -> DataFrame:
    return demand.driver_strength(Retail(spark, root).features)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return demand.forecast_backtest(Retail(spark, root).history)


def sales_growth(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return demand.sales_growth(r.sales("sku", "sold_at", "revenue"), r.products_current)


def category_demand(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return demand.category_demand(r.sales("sku", "sold_at", "units"), r.products_current)


def scenario_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return demand.scenario_accuracy(Retail(spark, root).category_series)


def recent_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.recent_demand(Retail(spark, root).category_series)


def demand_outlook(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_outlook(demand.recent_demand(Retail(spark, root).category_series))


def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand.actual_vs_forecast(Retail(spark, root).category_series)


def horizon_scaled_kpis(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    # All three inputs need no more than units per SKU and day, so the till feed is read once.
    daily = checkpointed(r.sales("sku", "sold_at", "units").groupBy("sku", F.to_date("sold_at").alias("day"))
                         .agg(F.sum("units").alias("units"), F.lit(None).cast("decimal(12,2)").alias("revenue"))
                         .withColumn("sold_at", F.col("day").cast("timestamp_ntz"))).repartition(r.line_tasks, "sku")
    return replenishment.horizon_scaled_kpis(
        demand.scenario_accuracy(demand.category_series(demand.demand_history(daily), r.products_current)),
        demand.category_demand(daily, r.products_current),
        replenishment.replenishment_kpis(replenishment.replenishment_plan(
            replenishment.sku_demand_profile(daily, r.products_current, r.aligned_before()))))


def exponential_smoothing_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand.exponential_smoothing(Retail(spark, root).history)


def daily_demand_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_demand_quantiles(Retail(spark, root).sales("sku", "sold_at", "units"))


def basket_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return demand.basket_reach(Retail(spark, root).sales("receipt_id", "store_code", "sku", "sold_at"))


def top_skus_per_store(spark: SparkSession, root: str) -> DataFrame:
    return demand.top_skus_per_store(Retail(spark, root).sales("store_code", "sku", "sold_at", "units", "revenue"))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    return demand.promotion_uplift(Retail(spark, root).features)


def replenishment_by_dc(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return replenishment.plan_by_dc(r.sales("store_code", "sku", "sold_at", "units"), r.feeds.stores, r.products_current,
                                    r.aligned_before())


def replenishment_report_export(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return replenishment.report_text(default_plan(r), r.products_current)


def replenishment_plan_own_lead(spark: SparkSession, root: str) -> DataFrame:
    """The default plan with each SKU's own supplier lead time."""
    r = Retail(spark, root)
    return replenishment.plan_with_own_lead_times(inventory(r), r.products_current)


def replenishment_reason(spark: SparkSession, root: str) -> DataFrame:
    """The reason for the recommended action on every row of the plan."""
    return default_plan(Retail(spark, root)).select("sku", "risk", "action",
                                                    lookup("action", ACTION_REASONS).alias("reason"))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """How reliably ordered goods arrive, per SKU."""
    r = Retail(spark, root)
    return purchasing.delivery_performance(purchasing.order_status(r.feeds.purchase_orders, r.feeds.stock_movements),
                                           r.products_current)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought together?"""
    r = Retail(spark, root)
    return baskets.product_affinity(r.sales("receipt_id", "sku", "units"), r.line_tasks)


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly does demand react to price, per category?"""
    r = Retail(spark, root)
    return baskets.price_elasticity(r.sales("sku", "sold_at", "units", "revenue"), r.products_current)
