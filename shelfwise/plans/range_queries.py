"""Named space and range queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import assortment as a
from shelfwise.operators import store_groups
from shelfwise.operators.masters import current_shelf_space
from shelfwise.plans.context import Retail


class RangeInputs:
    """Lazy derived inputs of the range review."""

    def __init__(self, spark: SparkSession, root: str):
        self.r = Retail(spark, root)
        f = self.r.feeds
        self.sales = self.r.sales("store_code", "sku", "sold_at", "units", "revenue", "cost")
        self.facts = a.range_facts(self.sales, self.r.products_current, f.stores,
                                   current_shelf_space(f.shelf_space), f.store_stock)
        self.metrics = a.range_metrics(self.facts)
        self.actions = a.range_actions(self.metrics)

    def flags(self) -> DataFrame:
        return a.sku_review_flags(self.sales, self.r.products_current, self.r.feeds.store_stock)

    def rollup(self) -> DataFrame:
        f = self.r.feeds
        return a.cluster_rollup(self.metrics, self.flags(), self.sales, self.r.products_current,
                                f.stores, f.store_stock)


def range_metrics(spark: SparkSession, root: str) -> DataFrame:
    return RangeInputs(spark, root).metrics.select(*a.METRIC_COLUMNS)


def sku_review_flags(spark: SparkSession, root: str) -> DataFrame:
    return RangeInputs(spark, root).flags()


def cluster_rollup(spark: SparkSession, root: str) -> DataFrame:
    return RangeInputs(spark, root).rollup()


def store_mission_mix(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return a.store_mission_mix(r.sales("store_code", "sku", "sold_at", "revenue"), r.products_current, r.feeds.stores)


def range_actions(spark: SparkSession, root: str) -> DataFrame:
    return RangeInputs(spark, root).actions.select(*a.ACTION_COLUMNS)


def range_rationale(spark: SparkSession, root: str) -> DataFrame:
    return a.range_rationale(RangeInputs(spark, root).actions)


def range_worklist(spark: SparkSession, root: str) -> DataFrame:
    return a.range_worklist(RangeInputs(spark, root).actions)


def range_priorities(spark: SparkSession, root: str) -> DataFrame:
    return a.range_priorities(RangeInputs(spark, root).actions)


def range_comparison(spark: SparkSession, root: str) -> DataFrame:
    return a.range_comparison(RangeInputs(spark, root).metrics)


def space_allocation(spark: SparkSession, root: str) -> DataFrame:
    return a.space_allocation(RangeInputs(spark, root).actions).select(
        "cluster", "strategy", "product_group", "action", "proposed", "share", "gap")


def cluster_kpis(spark: SparkSession, root: str) -> DataFrame:
    return a.cluster_kpis(RangeInputs(spark, root).rollup())


def lead_recommendation(spark: SparkSession, root: str) -> DataFrame:
    return a.lead_recommendation(RangeInputs(spark, root).actions)


def baseline_impact(spark: SparkSession, root: str) -> DataFrame:
    roll = RangeInputs(spark, root).rollup()
    return a.baseline_impact(roll, a.cluster_kpis(roll))


def reallocation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return a.reallocation_outcomes(RangeInputs(spark, root).rollup())


def range_review_run(spark: SparkSession, root: str) -> DataFrame:
    alloc = a.space_allocation(RangeInputs(spark, root).actions)
    return alloc.select("cluster", "strategy", "product_group", "sales_share", "profit_share", "space_share",
                        "cover_weeks", "action", F.col("share").alias("proposed_share"))


def current_shelf_space_query(spark: SparkSession, root: str) -> DataFrame:
    return current_shelf_space(Retail(spark, root).feeds.shelf_space)


def cluster_reallocation_impact(spark: SparkSession, root: str) -> DataFrame:
    return a.cluster_reallocation_impact(RangeInputs(spark, root).rollup())


def reallocation_grid(spark: SparkSession, root: str) -> DataFrame:
    return a.reallocation_grid(RangeInputs(spark, root).rollup())


def reallocation_impact(spark: SparkSession, root: str) -> DataFrame:
    """What a space move is worth in each cluster: signed change, its size, the amount and a note."""
    impact = a.cluster_reallocation_impact(RangeInputs(spark, root).rollup())
    return impact.select("cluster", "strategy", "measure", F.col("change").alias("change_pct"),
                         F.abs("change").alias("size_pct"), F.col("difference").alias("amount"), "note")


def reallocation_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Every measure for every setting of the two levers, to find one that meets a target."""
    return a.reallocation_sweep(RangeInputs(spark, root).rollup())


def cluster_baselines_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Proposed cluster KPIs against the baselines that the business supplies."""
    inputs = RangeInputs(spark, root)
    roll = inputs.rollup()
    return a.supplied_baseline_impact(roll, a.cluster_kpis(roll), inputs.r.feeds.cluster_baselines)


def space_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """What did past changes of shelf space do to a product group's sales?"""
    r = Retail(spark, root)
    return store_groups.space_change_effect(r.sales("store_code", "sku", "sold_at", "revenue"), r.products_current,
                                            r.feeds.stores, r.feeds.shelf_space)


def store_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stores grouped by what their customers buy instead of by format."""
    r = Retail(spark, root)
    return store_groups.store_behaviour_clusters(
        store_groups.store_profiles(r.sales("store_code", "sku", "sold_at", "revenue"), r.products_current))
