"""Reports that explain or vary a decision."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.policy import ACTION_REASONS, ACTIONS
from shelfwise.operators import assortment, reconciliation, replenishment

CLUSTERS = "cluster string, sales double, gp double, shelf_metres double, cover_weeks double, review bigint, slow double"


@pytest.fixture(scope="module")
def rollup(spark):
    return spark.createDataFrame([("North", 1000.0, 200.0, 10.0, 6.0, 3, 50.0), ("Empty", 0.0, 0.0, 0.0, None, 0, 0.0)],
                                 CLUSTERS)


def test_every_action_has_a_reason(spark):
    assert set(ACTION_REASONS) == set(ACTIONS)
    inventory = spark.createDataFrame([("A", "p", "c", 0, 5.0, 0.1), ("B", "p", "c", 900, 0.0, 0.0)],
                                      "sku string, product string, category string, stock bigint, daily double, error double")
    found = {r.sku: (r.action, r.reason) for r in
             replenishment.action_reasons(replenishment.replenishment_plan(inventory)).collect()}
    assert found["A"] == ("Reorder", ACTION_REASONS["Reorder"])
    assert found["B"][1] == ACTION_REASONS["Reduce future purchases"]


def test_lever_grid_agrees_with_single_evaluations(rollup):
    grid = assortment.reallocation_grid(rollup, [0, 8], [4, 8])
    assert grid.count() == 2 * 4 * 4
    one = assortment.reallocation_outcomes(rollup, 8, 4).where("measure = 'gp'")
    both = grid.where("space_moved = 8 AND skus_cut = 4").join(one, ["cluster", "strategy"])
    assert both.count() == 8 and both.where(F.abs(F.col("gp") - F.col("proposed")) > 1e-9).isEmpty()


def test_impact_states_amount_and_percent(rollup):
    for r in assortment.cluster_reallocation_impact(rollup).where("cluster = 'North'").collect():
        assert r.note and r.difference == pytest.approx(r.current * r.change / 100)


def test_exception_scope_filters(spark):
    rows = [(i, w, s, t, p, age) for i, (w, s, t, p, age) in enumerate(
        [("DC1", "Sellable", "Count variance", "High", 1), ("DC2", None, "Status mismatch", "Low", 9),
         ("DC1", "Blocked", "Integration defect", "Medium", 5), (None, "Sellable", "Count variance", "Low", 30)])]
    book = spark.createDataFrame(rows, "id int, warehouse string, status string, exc_type string, priority string, age int")

    def ids(**filters):
        return [r.id for r in reconciliation.exception_scope(book, **filters).orderBy("id").collect()]

    assert ids() == [0, 1, 2, 3]
    assert ids(warehouse="DC1") == [0, 2] and ids(status="Sellable") == [0, 3]
    assert ids(exc_type="Count variance", priority="Low") == [3]
    bands = [ids(age_band=name) for name, _, _ in reconciliation.AGE_BANDS]
    assert sorted(i for band in bands for i in band) == [0, 1, 2, 3]


def test_reallocation_notes_are_single_sentences(spark, sf0001):
    from shelfwise.plans.range_queries import reallocation_impact

    notes = {}
    for r in reallocation_impact(spark, sf0001).collect():
        assert notes.setdefault(r.strategy, r.note) == r.note
        assert r.size_pct == abs(r.change_pct)
    assert len(set(notes.values())) == len(notes) == 4
    assert all(n.endswith(".") and n.count(".") == 1 and ", but " in n for n in notes.values())


def test_queue_and_range_worklist_filter_and_sort(spark, sf001):
    from shelfwise.operators import assortment, reconciliation
    from shelfwise.plans import range_queries, reconciliation_queries

    log = spark.read.parquet(f"{sf001}/exception_updates.parquet")
    scope = reconciliation.exception_scope(reconciliation.exception_book(
        reconciliation.exception_register(log), reconciliation_queries.reconciliation_run(spark, sf001)))
    every = reconciliation.exception_queue(scope).collect()
    action = every[0].action
    some = reconciliation.exception_queue(scope, action=action, sort="value", ascending=True).collect()
    assert sorted(r.exception_id for r in some) == sorted(r.exception_id for r in every if r.action == action)
    assert [r.value for r in sorted(some, key=lambda r: r.pos)] == sorted(r.value for r in some)

    actions = range_queries.RangeInputs(spark, sf001).actions
    action = actions.where("strategy = 'growth'").first().action
    rows = assortment.range_worklist(actions, "growth", action=action, sort="sales_share", ascending=False).collect()
    assert len(rows) == actions.where((actions.strategy == "growth") & (actions.action == action)).count() > 0
    for cluster in {r.cluster for r in rows}:
        shares = [r.sales_share for r in sorted((r for r in rows if r.cluster == cluster), key=lambda r: r.pos)]
        assert shares == sorted(shares, reverse=True)
