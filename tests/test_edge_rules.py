"""Hand-worked cases at the edges of windows, series and scopes."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shelfwise.operators import assortment, demand, replenishment

PLAN = ("category string, safety long, order_qty long, risk string, stock long, forecast long, cover_days long")


def test_even_demand_on_bucket_edges_has_no_error(spark):
    end = datetime(2026, 1, 1)
    rows = [("A", end - timedelta(days=7 * n), 5) for n in range(1, 13)]
    lines = spark.createDataFrame(rows, "sku string, sold_at timestamp_ntz, units long")
    row = replenishment.demand_window_stats(lines, ["sku"]).first()
    assert row.error == 0 and row.daily == 60 / 84


def test_sku_first_sold_in_the_last_week_is_in_the_backtest(spark):
    rows = [("new", "2025-12-29", 4), ("old", "2025-12-22", 4), ("old", "2025-12-29", 1)]
    history = spark.createDataFrame(rows, "sku string, week_start string, units long").withColumn(
        "week_start", F.col("week_start").cast("date"))
    got = {(r.sku, r.method): r.mape for r in demand.forecast_backtest(history).collect()}
    assert len(got) == 6 and got["new", "naive"] is None


def test_empty_plan_has_totals(spark):
    empty = spark.createDataFrame([], PLAN)
    total = replenishment.replenishment_kpis(empty).collect()
    assert [(r.category, r.total_order, r.skus) for r in total] == [("all", 0, 0)]
    assert {(r.category, r.skus) for r in replenishment.risk_distribution(empty).collect()} == {("all", 0)}


def test_estate_mix_covers_stores_without_a_mission(spark):
    lines = spark.createDataFrame(
        [("S1", "a", 30.0), ("S1", "b", 10.0), ("S2", "b", 60.0)], "store_code string, sku string, revenue double").select(
        "store_code", "sku", F.col("revenue").cast("decimal(18,2)").alias("revenue"), F.lit(1).cast("bigint").alias("units"),
        F.lit("2025-03-01 10:00:00").cast("timestamp_ntz").alias("sold_at"))
    products = spark.createDataFrame([("a", "Core"), ("b", "Value")], "sku string, product_group string")
    stores = spark.createDataFrame([("S1", "outlet"), ("S2", "suburban")], "store_code string, store_format string")
    got = {r.product_group: r.estate_mix for r in
           assortment.store_mission_mix(lines, products, stores, rules={"outlet": "value"}).collect()}
    assert got == {"Core": 30.0, "Value": 70.0}
