"""Laws of the purchase, allocation, forecast, clearance and what-if reports on whole tables."""

from collections import defaultdict

import numpy as np
import pytest

from shelfwise.functions.policy import MISSION_RULES
from shelfwise.plans import demand_queries as dq
from shelfwise.plans import job_queries as jq
from shelfwise.plans import range_queries as sq


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_purchases_net_stock_on_order(spark, root):
    rows = jq.net_purchase_run(spark, root).collect()
    plan = {r.sku: r for r in jq.replenishment_run(spark, root).collect()}
    coming = defaultdict(int)
    for o in jq.open_purchase_orders(spark, root).collect():
        coming[o.sku] += o.open_units
    assert {r.sku for r in rows} == set(plan) and len(rows) == len(plan)
    for r in rows:
        assert r.order_qty == plan[r.sku].order_qty
        assert r.on_order + r.later_units == coming[r.sku] and 0 <= r.overdue_units <= r.on_order
        assert r.purchase_qty == max(0, r.forecast + r.safety - r.stock - r.on_order) <= r.order_qty


def test_allocation_shares_what_there_is(spark, root):
    groups = defaultdict(list)
    for r in jq.store_allocation_run(spark, root).collect():
        groups[r.dc, r.sku].append(r)
    assert groups
    for rows in groups.values():
        need, available = sum(r.need for r in rows), rows[0].available
        left = available - sum(r.need * available // need for r in rows)
        for turn, r in enumerate(sorted(rows, key=lambda r: (-r.need, r.store_code))):
            expected = r.need if available >= need else r.need * available // need + (turn < left)
            assert (r.allocated, r.unmet) == (expected, r.need - expected)
        assert sum(r.allocated for r in rows) == min(available, need)


def test_forecasts_use_the_best_method(spark, root):
    errors = defaultdict(dict)
    for r in dq.forecast_backtest(spark, root).collect():
        errors[r.sku][r.method] = r.mape
    units = defaultdict(dict)
    for r in dq.demand_history(spark, root).collect():
        units[r.sku][r.week_start.isoformat()] = r.units
    rows = jq.weekly_forecast_run(spark, root).collect()
    assert len(rows) == 13 * len(errors) == 13 * len(units)
    for r in rows:
        known = [(round(errors[r.sku][m], 6), i, m) for i, m in enumerate(("naive", "moving_average", "linear_trend"))
                 if errors[r.sku][m] is not None]
        assert r.method == (min(known)[2] if known else "moving_average")
        past = [u for w, u in sorted(units[r.sku].items()) if w <= "2025-12-22"]
        if not past:
            assert r.forecast is None
        elif r.method == "naive":
            assert r.forecast == max(0, past[-1])
        elif r.method == "moving_average":
            assert r.forecast == pytest.approx(max(0, sum(past[-4:]) / len(past[-4:])))
        else:
            assert r.forecast >= 0


def test_all_slow_stock_gets_a_route(spark, root):
    slow = {r.sku: r.stock for r in sq.sku_review_flags(spark, root).where("slow").collect()}
    rows = jq.slow_stock_clearance_run(spark, root).collect()
    assert {r.sku: r.stock for r in rows} == slow and len(rows) == len(slow)
    assert all(r.cleared + r.written + r.residual == r.stock and r.profitable == (r.profit >= 0) for r in rows)


def test_sweep_contains_the_default_setting(spark, sf0001):
    sweep = sq.reallocation_sweep(spark, sf0001)
    at_default = {(r.cluster, r.strategy): r for r in sweep.where("space_moved = 8 AND skus_cut = 8").collect()}
    outcomes = sq.reallocation_outcomes(spark, sf0001).collect()
    assert sweep.count() == 441 * len(at_default) and len(outcomes) == 6 * len(at_default)
    for r in outcomes:
        assert at_default[r.cluster, r.strategy][r.measure] == pytest.approx(r.proposed)


def test_supplied_baselines(spark, sf0001):
    from shelfwise.operators.assortment import supplied_baseline_impact

    roll = spark.createDataFrame([("outlet", 10.0)], "cluster string, shelf_metres double")
    kpis = spark.createDataFrame([("outlet", "growth", 110.0, 30.0, 11.0, 5.0)],
                                 "cluster string, strategy string, sales double, gp double, sales_per_metre double, slow double")
    given = spark.createDataFrame(  # made up: an older amount, one to come, and one withdrawn
        [(" Outlet", "sales", 50.0, "2024-01-01"), ("outlet", "sales", 100.0, "2025-01-01"),
         ("outlet", "sales", 7.0, "2026-01-01"), ("outlet", "gp", 20.0, "2024-01-01"), ("OUTLET ", "gp", None, "2025-01-01")],
        "cluster string, measure string, baseline double, day string").selectExpr("*", "CAST(day AS date) AS valid_from")
    got = {r.measure: (r.baseline, r.change_pct) for r in supplied_baseline_impact(roll, kpis, given).collect()}
    assert got["sales"] == (100.0, pytest.approx(10.0)) and got["sales_per_metre"] == (10.0, pytest.approx(10.0))
    assert got["gp"] == (None, None) and got["slow"] == (None, None)
    assert sq.cluster_baselines_by_cluster(spark, sf0001).count() == 4 * sq.cluster_kpis(spark, sf0001).count()


def test_stores_lie_nearest_to_their_own_cluster(spark, sf001):
    from shelfwise.operators.store_groups import store_profiles
    from shelfwise.plans.context import Retail

    r = Retail(spark, sf001)
    profiles = {s.store_code: np.array(s.profile) for s in store_profiles(r.sales(), r.products_current).collect()}
    rows = sq.store_behaviour_clusters(spark, sf001).collect()
    assert sorted(s.store_code for s in rows) == sorted(profiles) and {s.cluster for s in rows} == {0, 1, 2}
    means = [np.mean([profiles[s.store_code] for s in rows if s.cluster == c], axis=0) for c in range(3)]
    for s in rows:
        distances = [np.linalg.norm(profiles[s.store_code] - m) for m in means]
        assert s.distance == pytest.approx(distances[s.cluster]) and s.distance <= min(distances) + 1e-6
    missions = {s.store_code: MISSION_RULES.get(s.store_format) for s in r.feeds.stores.collect()}
    by_mission = 0.0
    for m in set(missions.values()):
        members = np.array([p for s, p in profiles.items() if missions[s] == m])
        by_mission += ((members - members.mean(axis=0)) ** 2).sum() if len(members) else 0.0
    assert sum(s.distance ** 2 for s in rows) <= by_mission
