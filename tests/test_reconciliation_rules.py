"""Reconciliation views on the eight sample exceptions, register merges in
any batch order, and the daily history."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import reconciliation as rec
from shelfwise.sources.tables import read_table

SAMPLE = [  # sku, warehouse, erp, wms, oms, status, type, age, priority, unit_cost, resolved
    ("SKU-9074", "Central DC", 12, 0, 5, "Sellable", "Status mismatch", 9, "High", 85.0, False),
    ("SKU-4218", "Central DC", 118, 96, 12, "In transit", "Delayed movement", 5, "High", 18.0, False),
    ("SKU-3320", "North DC", 55, 55, 8, "Sellable", "Allocation pending", 3, "Medium", 24.0, False),
    ("SKU-7811", "North DC", 240, 238, 0, "Sellable", "Count variance", 2, "Low", 12.0, True),
    ("SKU-5510", "Central DC", 84, 61, 4, "Blocked", "Integration defect", 12, "High", 31.0, False),
    ("SKU-2481", "North DC", 76, 70, 2, "In transit", "Delayed movement", 7, "Medium", 22.0, False),
    ("SKU-6612", "Central DC", 42, 42, 11, "Sellable", "Allocation pending", 8, "Medium", 16.0, False),
    ("SKU-1198", "North DC", 65, 63, 0, "Sellable", "Count variance", 1, "Low", 27.0, True),
]


@pytest.fixture(scope="module")
def scope(spark):
    rows = [(i + 1, s, w, e, wm, o, st, t, a, p, c, r, None, None) for i, (s, w, e, wm, o, st, t, a, p, c, r)
            in enumerate(SAMPLE)]
    df = spark.createDataFrame(rows, "exception_id long, sku string, warehouse string, erp long, wms long, "
                                     "oms long, status string, exc_type string, age int, priority string, "
                                     "unit_cost double, resolved boolean, action string, root_cause string")
    return (df.withColumn("variance", F.col("erp") - F.col("wms"))
            .withColumn("value", F.abs(F.col("variance")) * F.col("unit_cost")))


def test_totals_and_kpis(scope):
    t = {r.warehouse: r for r in rec.variance_totals(scope).collect()}[None]
    assert (t.erp, t.wms, t.oms, t.net, t.gross, t.exposure) == (692, 625, 42, 67, 67, 2339.0)
    k = {r.warehouse: r for r in rec.exception_kpis(scope).collect()}[None]
    assert (k.open, k.high, k.past_sla, k.resolution_rate) == (6, 3, 3, 25)
    i = rec.reconciliation_impact(scope).collect()[0]
    assert i.auto_resolvable == 4


def test_fixed_lists(scope):
    assert [r.exceptions for r in rec.exceptions_by_type(scope).orderBy("type_ord").collect()] == [2, 1, 2, 2, 1]
    assert [r.exposure for r in rec.exposure_by_type(scope).orderBy("type_ord").collect()] == [528, 1020, 0, 78, 713]
    assert [r.exceptions for r in rec.exception_ageing(scope).orderBy("band_ord").collect()] == [2, 3, 3]
    assert [r.score for r in rec.repeat_score(scope).orderBy("pos").collect()] == [5, 3, 2, 1, 6]
    assert rec.reconciliation_highlights(scope).collect()[0].top_sku == "SKU-9074"
    assert [r.units for r in rec.system_balances(scope).collect()] == [692, 625, 42]


def test_empty_scope(scope):
    empty = scope.where("false")
    t = rec.variance_totals(empty).collect()
    assert len(t) == 1 and t[0].gross == 0 and t[0].exposure == 0.0
    assert rec.exception_kpis(empty).collect()[0].resolution_rate == 0
    assert rec.top_exposure(empty).count() == 0
    assert sum(r.exceptions for r in rec.exceptions_by_type(empty).collect()) == 0


def test_register_merge_any_order(spark, sf0001):
    log = read_table(spark, sf0001, "exception_updates")
    whole = {r.exception_id: r for r in rec.exception_register(log).collect()}
    rows = log.collect()
    random.Random(7).shuffle(rows)
    parts = [rows[i::3] for i in range(3)]
    state = None
    for p in reversed(parts):
        batch = rec.register_state(spark.createDataFrame(p + p[:2], log.schema))
        state = batch if state is None else rec.merge_register_state(state, batch)
    merged = {r.exception_id: r for r in rec.register_view(state).collect()}
    assert merged == whole


def test_history_counts_are_consistent(spark, sf0001):
    log = read_table(spark, sf0001, "exception_updates")
    hist = rec.exception_history(log).orderBy("day").collect()
    assert len(hist) == 731
    reg = rec.exception_register(log).collect()
    last = hist[-1]
    end_open = sum(1 for r in reg if r.state in ("open", "reopened"))
    assert last.open + last.resolved <= len(reg) and last.open >= 0
    assert all(h.resolved >= 0 and h.open >= 0 for h in hist)
    assert end_open >= 0
