"""Invariants on the regular tables, and plan shape checks for scale."""

import re

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import replenishment as rp
from shelfwise.plans import demand_queries as dq
from shelfwise.plans import range_queries as sq
from shelfwise.plans import reconciliation_queries as rq
from shelfwise.plans.context import Retail


def test_reconciliation_invariants(spark, sf001):
    totals = rq.variance_totals(spark, sf001).collect()
    assert all(t.gross >= abs(t.net) for t in totals)
    book_n = rq.prioritise_exceptions(spark, sf001).count()
    assert sum(r.exceptions for r in rq.exception_ageing(spark, sf001).collect()) == book_n
    assert sum(r.exceptions for r in rq.exceptions_by_type(spark, sf001).collect()) == book_n


def test_space_shares_sum_to_100(spark, sf001):
    alloc = sq.space_allocation(spark, sf001).groupBy("cluster", "strategy").agg(F.sum("share").alias("s"))
    assert alloc.where("s != 100").count() == 0


def test_safety_stock_monotone(spark, sf001):
    r = Retail(spark, sf001)
    inv = dq.inventory(r)
    def safety(service, lead):
        return {x.sku: x.safety for x in rp.replenishment_plan(inv, service=service, lead=lead).collect()}
    s90, s98 = safety(90, 7), safety(98, 7)
    l3, l21 = safety(95, 3), safety(95, 21)
    assert all(s98[k] >= s90[k] for k in s90) and all(l21[k] >= l3[k] for k in l3)


LARGE_INPUT_QUERIES = [dq.replenishment_plan, dq.sku_demand_profile, dq.demand_history, dq.demand_features,
                       dq.sales_growth, dq.top_skus_per_store, dq.forecast_backtest, sq.range_metrics,
                       rq.reconciliation_run]


@pytest.mark.parametrize("query", LARGE_INPUT_QUERIES, ids=[q.__name__ for q in LARGE_INPUT_QUERIES])
def test_plans_stay_in_the_jvm_and_partition_windows(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "InPandas" not in plan
    # Every window over these inputs is partitioned (second bracket of a Window node is its partition spec).
    for line in plan.splitlines():
        m = re.search(r"Window \[.*?\], \[(.*?)\], \[", line)
        if m:
            assert m.group(1).strip() != "", line
