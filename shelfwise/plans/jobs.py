"""Batch jobs that write the engine's tables.

Every job takes an output folder and overwrites its own tables there, so a
rerun on the same input writes the same tables. Tables partitioned by date
are rebalanced on the date before the write (see ``write_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import clearance, reconciliation, replenishment, stock_feeds
from shelfwise.operators import allocation, assortment, demand, purchasing
from shelfwise.operators.masters import current_shelf_space, merge_products, store_stock_current
from shelfwise.operators.sales import SALES_COLUMNS
from shelfwise.plans.context import Retail
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.stored import merge_into

MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df``; with ``partition_by``, one folder per value.

    Partitioned writes go through a REBALANCE on the partition columns:
    adaptive execution sizes the writer tasks from the data, splitting a
    large day across several tasks and packing small days together, so no
    task holds a whole hot day and no day is scattered into tiny files.
    """
    w = df
    if partition_by:
        w = w.hint("rebalance", *partition_by)
    writer = (w.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_sales_ingest(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Clean sales table (partitioned by sale date) and quarantine (by reason).

    Both are replaced whole, so nothing of an earlier run stays behind.
    """
    r = Retail(spark, root)
    write_table(r.sales().withColumn("sale_date", F.to_date("sold_at")), f"{out}/clean_sales", ["sale_date"])
    write_table(r.quarantined_lines, f"{out}/quarantine", ["reject_reason"])
    return {"clean_sales": f"{out}/clean_sales", "quarantine": f"{out}/quarantine"}


def read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SALES_COLUMNS)


def run_product_master(spark: SparkSession, root: str, out: str) -> str:
    """Merge the feed's product versions into the current product table, the newest winning."""
    products = Retail(spark, root).feeds.products
    merge_into(spark, f"{out}/current_products", SCHEMAS["products"], lambda current: merge_products(current, products))
    return f"{out}/current_products"


def run_sku_inventory(spark: SparkSession, root: str, out: str, clean_sales: str | None = None) -> str:
    """Mean daily demand, demand error and warehouse stock per SKU, the input of the plan."""
    r = Retail(spark, root, clean_sales)
    inv = replenishment.sku_demand_profile(r.sales("sku", "sold_at", "units"), r.products_current, r.aligned_before())
    write_table(inv, f"{out}/sku_inventory")
    return f"{out}/sku_inventory"


def run_replenishment(spark: SparkSession, root: str, out: str, clean_sales: str | None = None) -> dict[str, str]:
    """SKU inventory, plan at the default controls and KPI summary."""
    inv = spark.read.parquet(run_sku_inventory(spark, root, out, clean_sales))
    plan = replenishment.replenishment_plan(inv)
    write_table(plan, f"{out}/replenishment_plan")
    plan = spark.read.parquet(f"{out}/replenishment_plan")
    write_table(replenishment.replenishment_kpis(plan), f"{out}/replenishment_kpis")
    return {k: f"{out}/{k}" for k in ("sku_inventory", "replenishment_plan", "replenishment_kpis")}


RUN_PLAN_COLUMNS = ["sku", "category", "stock", "daily", "error", "forecast", "lead_demand", "safety",
                    "reorder_point", "order_qty", "cover_days", "risk", "action"]


def export_replenishment_report(spark: SparkSession, root: str, out: str) -> str:
    """The plan as formatted text, written as CSV files with a header."""
    r = Retail(spark, root)
    paths = run_replenishment(spark, root, f"{out}/run")
    report = replenishment.report_text(spark.read.parquet(paths["replenishment_plan"]), r.products_current)
    report.write.mode("overwrite").option("header", True).csv(f"{out}/report")
    return f"{out}/report"


def run_standardisation(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Stock records under the shared codes, and for review those without one."""
    write_table(Retail(spark, root).standardised_records, f"{out}/standardised_records")
    records = spark.read.parquet(f"{out}/standardised_records")
    write_table(stock_feeds.unmapped_records(records), f"{out}/unmapped_records")
    return {k: f"{out}/{k}" for k in ("standardised_records", "unmapped_records")}


def run_reconciliation(spark: SparkSession, root: str, out: str,
                       cutoff: str = stock_feeds.DEFAULT_CUTOFF) -> dict[str, str]:
    """Unmapped-record review, matched positions and the exception table."""
    r = Retail(spark, root)
    std = r.standardised_records
    write_table(stock_feeds.unmapped_records(std), f"{out}/unmapped_records")
    matched = stock_feeds.match_systems(stock_feeds.align_cutoff(std, cutoff), r.products_current)
    write_table(matched, f"{out}/matched_positions")
    matched = spark.read.parquet(f"{out}/matched_positions")
    write_table(reconciliation.reconciliation_exceptions(matched), f"{out}/exceptions")
    return {k: f"{out}/{k}" for k in ("unmapped_records", "matched_positions", "exceptions")}


def run_exception_register(spark: SparkSession, root: str, out: str) -> str:
    """Merge the feed's updates into the register's state, and write the register from it."""
    updates = reconciliation.register_state(Retail(spark, root).feeds.exception_updates)
    merge_into(spark, f"{out}/register_state", updates.schema,
               lambda state: reconciliation.merge_register_state(state, updates))
    write_table(reconciliation.register_view(spark.read.parquet(f"{out}/register_state")), f"{out}/exception_register")
    return f"{out}/exception_register"


def run_clearance(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    r = Retail(spark, root)
    write_table(clearance.clearance_inputs(r.feeds.clearance_requests), f"{out}/clearance_inputs")
    inputs = spark.read.parquet(f"{out}/clearance_inputs")
    write_table(clearance.best_routes(inputs), f"{out}/best_routes")
    return {"clearance_inputs": f"{out}/clearance_inputs", "best_routes": f"{out}/best_routes"}


def run_range_groups(spark: SparkSession, root: str, out: str, clean_sales: str | None = None) -> str:
    """Shares, productivity and cover per store cluster and product group."""
    r = Retail(spark, root, clean_sales)
    f = r.feeds
    facts = assortment.range_facts(r.sales("store_code", "sku", "sold_at", "units", "revenue", "cost"),
                                   r.products_current, f.stores, current_shelf_space(f.shelf_space), f.store_stock)
    write_table(assortment.range_metrics(facts), f"{out}/range_groups")
    return f"{out}/range_groups"


def run_cluster_totals(spark: SparkSession, root: str, out: str, clean_sales: str | None = None) -> dict[str, str]:
    """range_groups, and the totals of each cluster with its flagged SKUs and slow stock."""
    metrics = spark.read.parquet(run_range_groups(spark, root, out, clean_sales))
    r = Retail(spark, root, clean_sales)
    f = r.feeds
    sales = r.sales("store_code", "sku", "sold_at", "units", "revenue", "cost")
    flags = assortment.sku_review_flags(sales, r.products_current, f.store_stock)
    write_table(assortment.cluster_rollup(metrics, flags, sales, r.products_current, f.stores,
                                          f.store_stock), f"{out}/cluster_totals")
    return {k: f"{out}/{k}" for k in ("range_groups", "cluster_totals")}


def run_range_review(spark: SparkSession, root: str, out: str, clean_sales: str | None = None) -> dict[str, str]:
    """range_groups (metrics), cluster_totals and the actions with proposed shares."""
    metrics = spark.read.parquet(run_cluster_totals(spark, root, out, clean_sales)["range_groups"])
    alloc = assortment.space_allocation(assortment.range_actions(metrics))
    write_table(alloc.select("cluster", "strategy", "product_group", "sales_share", "profit_share", "space_share",
                             "cover_weeks", "action", F.col("share").alias("proposed_share"), "proposed", "gap"),
                f"{out}/range_actions")
    return {k: f"{out}/{k}" for k in ("range_groups", "cluster_totals", "range_actions")}


def run_demand_model(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Train the weekly model, write it, its holdout predictions and an error
    report against the moving-average baseline."""
    from shelfwise.operators import demand_model

    write_table(Retail(spark, root).features.select("sku", "week_start", "units", "promo_active"), f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    model = demand_model.train_demand_model(feats)
    model.write().overwrite().save(f"{out}/model")
    skus = feats.select("sku").distinct()
    pred = demand_model.holdout_predictions(model, feats, skus)
    write_table(pred, f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    ma = demand.holdout_forecasts(feats, ["sku"], methods=("moving_average",))
    write_table(demand_model.holdout_report(pred, ma), f"{out}/holdout_report")
    return {k: f"{out}/{k}" for k in ("model", "predictions", "holdout_report")}


def run_open_orders(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Purchase orders still to be delivered, and for review those that never had units."""
    f = Retail(spark, root).feeds
    status = purchasing.order_status(f.purchase_orders, f.stock_movements)
    write_table(purchasing.open_orders(status, f.code_map), f"{out}/open_orders")
    write_table(purchasing.orders_without_units(status), f"{out}/orders_without_units")
    return {k: f"{out}/{k}" for k in ("open_orders", "orders_without_units")}


def run_net_purchases(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """The replenishment plan, the orders still to come and what is left to buy."""
    paths = run_replenishment(spark, root, out) | run_open_orders(spark, root, out)
    plan, coming = (spark.read.parquet(paths[k]) for k in ("replenishment_plan", "open_orders"))
    write_table(purchasing.net_purchases(plan, coming), f"{out}/purchase_plan")
    return paths | {"purchase_plan": f"{out}/purchase_plan"}


def run_weekly_forecasts(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Each SKU's best method on the holdout, and its forecasts for the next 13 weeks."""
    r = Retail(spark, root)
    write_table(r.history, f"{out}/history")
    # As many tasks as the till lines have, so that none gets more SKUs as the feed grows.
    history = spark.read.parquet(f"{out}/history").select("sku", "week_start", "units").repartition(r.line_tasks, "sku")
    write_table(demand.best_methods(demand.forecast_backtest(history)), f"{out}/methods")
    write_table(demand.weekly_forecasts(history, spark.read.parquet(f"{out}/methods")), f"{out}/forecasts")
    return {k: f"{out}/{k}" for k in ("history", "methods", "forecasts")}


def run_slow_stock_clearance(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """All exit routes of every slow SKU, and the best one with its economics."""
    r = Retail(spark, root)
    flags = assortment.sku_review_flags(r.sales("sku", "sold_at", "units", "revenue", "cost"), r.products_current,
                                        r.feeds.store_stock)
    write_table(clearance.slow_stock_inputs(flags, r.products_current), f"{out}/inputs")
    inputs = spark.read.parquet(f"{out}/inputs")
    write_table(clearance.route_comparison(inputs).withColumnRenamed("request_id", "sku"), f"{out}/routes")
    write_table(clearance.best_routes(inputs, ["sku", F.col("stock").cast("bigint").alias("stock"), "stock_value"]),
                f"{out}/best_routes")
    return {k: f"{out}/{k}" for k in ("inputs", "routes", "best_routes")}


def run_store_allocation(spark: SparkSession, root: str, out: str) -> str:
    """How much of each distribution centre's stock every store gets for the coming week."""
    r = Retail(spark, root)
    f = r.feeds
    write_table(allocation.store_allocation(r.sales("store_code", "sku", "sold_at", "units"), f.stores,
                                            store_stock_current(f.store_stock), r.aligned_before()),
                f"{out}/store_allocation")
    return f"{out}/store_allocation"
