"""Named queries backed by the writing jobs: each runs its job into a fresh
folder under the shared checkpoint root and returns the written table, so
the result is read back from durable files rather than recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import masters
from shelfwise.operators.assortment import METRIC_COLUMNS
from shelfwise.operators.stock_feeds import unmapped_records
from shelfwise.plans import jobs, weekly_merge
from shelfwise.plans.context import Retail
from shelfwise.plans.jobs import RUN_PLAN_COLUMNS
from shelfwise.session import work_dir


def sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_sales_ingest(spark, root, work_dir(spark, "sales_ingest"))
    return jobs.read_clean_sales(spark, paths["clean_sales"])


def replenishment_run(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_replenishment(spark, root, work_dir(spark, "replenishment_run"))
    return spark.read.parquet(paths["replenishment_plan"]).select(*RUN_PLAN_COLUMNS)


def replenishment_report_export(spark: SparkSession, root: str) -> DataFrame:
    from shelfwise.operators.replenishment import report_text

    out = work_dir(spark, "replenishment_report")
    jobs.export_replenishment_report(spark, root, out)
    plan = spark.read.parquet(f"{out}/run/replenishment_plan")
    return report_text(plan, Retail(spark, root).products_current)


def reconciliation_run(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_reconciliation(spark, root, work_dir(spark, "reconciliation_run"))
    return spark.read.parquet(paths["exceptions"])


def exception_register_upsert(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(jobs.run_exception_register(spark, root, work_dir(spark, "exception_register")))


def clearance_run(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(jobs.run_clearance(spark, root, work_dir(spark, "clearance_run"))["best_routes"])


def range_review_run(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_range_review(spark, root, work_dir(spark, "range_review_run"))
    return spark.read.parquet(paths["range_actions"]).select(
        "cluster", "strategy", "product_group", "sales_share", "profit_share", "space_share", "cover_weeks",
        "action", "proposed_share")


def store_stock_current(spark: SparkSession, root: str) -> DataFrame:
    return masters.store_stock_current(Retail(spark, root).feeds.store_stock)


def weekly_demand_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "weekly_demand")
    return weekly_merge.replay_loads(spark, Retail(spark, root).sales("sku", "sold_at", "units", "revenue", "loaded_at"), f"{out}/weekly", f"{out}/ledger")


def demand_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_demand_model(spark, root, work_dir(spark, "demand_model"))
    return spark.read.parquet(paths["predictions"]).select("sku", "week_start", F.col("prediction"))


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Till lines rejected by the ingest, once per line_id, with the first failed check."""
    return Retail(spark, root).quarantined_lines.select(
        "line_id", "store_code", "sku", "sold_at", "units", "revenue", "loaded_at", "reject_reason")


def unmapped_stock_records(spark: SparkSession, root: str) -> DataFrame:
    """Stock records whose system, warehouse or status code has no shared code: the review list."""
    return unmapped_records(Retail(spark, root).standardised_records).select(
        "record_id", "system", "sku", "warehouse_code", "status_code", "ts", "units", "received_at")


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders still to be delivered, with the units outstanding and the days overdue."""
    return spark.read.parquet(jobs.run_open_orders(spark, root, work_dir(spark, "open_orders"))["open_orders"])


def net_purchase_run(spark: SparkSession, root: str) -> DataFrame:
    """What is left to buy once stock already on order is taken off the plan."""
    return spark.read.parquet(jobs.run_net_purchases(spark, root, work_dir(spark, "net_purchases"))["purchase_plan"])


def weekly_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for the next 13 weeks by each SKU's best method."""
    return spark.read.parquet(jobs.run_weekly_forecasts(spark, root, work_dir(spark, "weekly_forecasts"))["forecasts"])


def slow_stock_clearance_run(spark: SparkSession, root: str) -> DataFrame:
    """The best exit route for all slow-moving store stock."""
    paths = jobs.run_slow_stock_clearance(spark, root, work_dir(spark, "slow_stock"))
    return spark.read.parquet(paths["best_routes"]).drop("score")


def store_allocation_run(spark: SparkSession, root: str) -> DataFrame:
    """Each distribution centre's stock shared among its stores."""
    return spark.read.parquet(jobs.run_store_allocation(spark, root, work_dir(spark, "store_allocation")))


def product_master_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(jobs.run_product_master(spark, root, work_dir(spark, "product_master")))


def sku_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(jobs.run_sku_inventory(spark, root, work_dir(spark, "sku_inventory")))


def standardise_records(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_standardisation(spark, root, work_dir(spark, "standardisation"))
    return spark.read.parquet(paths["standardised_records"])


def range_metrics(spark: SparkSession, root: str) -> DataFrame:
    groups = spark.read.parquet(jobs.run_range_groups(spark, root, work_dir(spark, "range_groups")))
    return groups.select(*METRIC_COLUMNS)


def cluster_rollup(spark: SparkSession, root: str) -> DataFrame:
    paths = jobs.run_cluster_totals(spark, root, work_dir(spark, "cluster_totals"))
    return spark.read.parquet(paths["cluster_totals"])
