"""Replenishment rules on the six sample SKUs of the planning page, under two
control settings, plus the boundary cases the sample misses."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import replenishment as rp

SAMPLE = [("HC-1042", "home", 240, 14.0, 0.12), ("HC-2158", "home", 520, 13.0, 0.09),
          ("HC-3301", "home", 180, 8.0, 0.18), ("PC-1042", "personal", 190, 12.0, 0.14),
          ("PC-2158", "personal", 310, 10.0, 0.11), ("PC-3301", "personal", 380, 5.0, 0.22)]
SCHEMA = "sku string, category string, stock bigint, daily double, error double"

# forecast, safety, reorder point, order, cover, action
CASE_A = {"HC-1042": (420, 7, 105, 187, 17, "Hold"), "HC-2158": (390, 5, 96, 0, 40, "Hold"),
          "HC-3301": (240, 6, 62, 66, 23, "Hold"), "PC-1042": (360, 7, 91, 177, 16, "Hold"),
          "PC-2158": (300, 5, 75, 0, 31, "Hold"), "PC-3301": (150, 5, 40, 0, 76, "Reduce future purchases")}
CASE_B = {"HC-1042": (1487, 19, 366, 1266, 15, "Reorder"), "HC-2158": (1381, 13, 335, 874, 34, "Monitor"),
          "HC-3301": (850, 16, 214, 686, 19, "Reorder"), "PC-1042": (1274, 19, 316, 1103, 13, "Reorder"),
          "PC-2158": (1062, 12, 260, 764, 26, "Monitor"), "PC-3301": (531, 12, 136, 163, 64, "Review forecast")}


@pytest.fixture(scope="module")
def inventory(spark):
    return spark.createDataFrame(SAMPLE, SCHEMA)


@pytest.mark.parametrize("params,expected", [
    (dict(scenario="base", horizon=30, service=95, lead=7), CASE_A),
    (dict(scenario="promotion", horizon=90, service=98, lead=21), CASE_B)])
def test_sample_plan(inventory, params, expected):
    plan = rp.replenishment_plan(inventory, **params)
    got = {r.sku: (r.forecast, r.safety, r.reorder_point, r.order_qty, r.cover_days, r.action)
           for r in plan.collect()}
    assert got == expected


def test_sample_kpis(inventory):
    a = {r.category: r for r in rp.replenishment_kpis(rp.replenishment_plan(inventory)).collect()}["all"]
    assert (a.total_safety, a.total_order, a.excess_units, a.high_risk, a.mean_cover) == (35, 430, 230, 0, 34)
    b = {r.category: r for r in rp.replenishment_kpis(
        rp.replenishment_plan(inventory, scenario="promotion", horizon=90, service=98, lead=21)).collect()}["all"]
    # The mean cover is exactly 28.5 here: half rounds up.
    assert (b.total_safety, b.total_order, b.excess_units, b.high_risk, b.mean_cover) == (91, 4856, 0, 3, 29)


def test_boundaries(spark):
    rows = [("ZERO-STOCK", "x", 0, 0.0, 0.1), ("ZERO-DEMAND", "x", 50, 0.0, 0.1),
            ("AT-REORDER", "x", 74, 10.0, 0.1), ("ERR-20", "x", 300, 10.0, 0.2), ("ERR-21", "x", 300, 10.0, 0.21)]
    plan = {r.sku: r for r in rp.replenishment_plan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert plan["ZERO-STOCK"].cover_days is None and plan["ZERO-STOCK"].risk == "Controlled"
    assert plan["ZERO-DEMAND"].risk == "Excess" and plan["ZERO-DEMAND"].action == "Reduce future purchases"
    # stock equal to the reorder point is not below it
    assert plan["AT-REORDER"].reorder_point == 74 and plan["AT-REORDER"].risk != "High"
    assert plan["ERR-20"].action != "Review forecast" and plan["ERR-21"].action == "Review forecast"


def test_grid_matches_single_plans(spark, inventory):
    cats = inventory.select("category")
    grid = rp.scenario_grid(inventory, cats)
    assert grid.count() == 3 * 3 * 3 * 4 * 3
    row = grid.where((F.col("category") == "all") & (F.col("horizon") == 90) & (F.col("service") == 98)
                     & (F.col("lead") == 21) & (F.col("scenario") == "promotion")).collect()[0]
    assert (row.total_safety, row.total_order, row.high_risk, row.mean_cover, row.skus) == (91, 4856, 3, 29, 6)


def test_highlights_and_counts(inventory):
    plan = rp.replenishment_plan(inventory)
    h = {r.kind: r for r in rp.replenishment_highlights(plan).collect()}
    assert h["high"].sku is None and h["stable"].sku == "HC-1042" and not h["stable"].fallback
    assert h["excess"].sku == "PC-3301"
    counts = {r.action_filter: (r.shown, r.total) for r in rp.worklist_match_counts(plan).collect()}
    assert counts["all"] == (6, 6) and counts["Hold"] == (5, 6) and counts["Reorder"] == (0, 6)
    wl = rp.replenishment_worklist(plan, sort="stock", ascending=False).orderBy("pos").collect()
    assert [r.sku for r in wl][:2] == ["HC-2158", "PC-3301"] and [r.pos for r in wl] == list(range(1, 7))
