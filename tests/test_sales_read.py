"""The till feed is read once per result, and only the columns that it needs."""

import re

import pytest

from shelfwise.operators import lost_demand, sales
from shelfwise.operators.demand import forecast_backtest
from shelfwise.plans import demand_queries as dq
from shelfwise.plans import job_queries, jobs
from shelfwise.plans.context import Retail
from shelfwise.sources.tables import read_table


def _till_scans(df) -> list[tuple[set[str], str]]:
    """Columns read and filters pushed of each scan of the till feed in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "pos_lines" in line]
    return [(set(re.findall(r"(\w+):", line.split("ReadSchema: struct<")[1])), line.split("PushedFilters: ")[1])
            for line in scans]


@pytest.mark.parametrize("query, columns", [
    (dq.replenishment_plan, {"line_id", "store_code", "sku", "sold_at", "units"}),
    (dq.demand_history, {"line_id", "store_code", "sku", "sold_at", "units", "revenue"}),
    (dq.forecast_backtest, {"line_id", "store_code", "sku", "sold_at", "units", "revenue"}),
])
def test_one_pruned_scan(spark, sf0001, query, columns):
    (read, filters), = _till_scans(query(spark, sf0001))
    assert read <= columns
    assert "GreaterThanOrEqual(sold_at" in filters


def test_features_read_no_till_lines_twice(spark, sf0001):
    assert _till_scans(dq.demand_features(spark, sf0001)) == []  # the weekly table is checkpointed


def test_rerun_with_a_corrected_feed_leaves_nothing_behind(spark, sf0001, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    for table in ("products", "stores", "pos_lines"):
        read_table(spark, sf0001, table).write.parquet(f"{feed}/{table}.parquet")
    jobs.run_sales_ingest(spark, str(feed), out)
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
    Retail(spark, sf0001).sales().write.mode("overwrite").parquet(f"{feed}/pos_lines.parquet")
    jobs.run_sales_ingest(spark, str(feed), out)
    assert not list((tmp_path / "out" / "quarantine").glob("*/*.parquet"))


def test_plan_from_the_clean_table_is_the_same(spark, sf0001, tmp_path):
    clean = jobs.run_sales_ingest(spark, sf0001, str(tmp_path / "sales"))["clean_sales"]
    paths = jobs.run_replenishment(spark, sf0001, str(tmp_path / "plan"), clean)
    plan = spark.read.parquet(paths["replenishment_plan"]).select(*jobs.RUN_PLAN_COLUMNS)
    raw = job_queries.replenishment_run(spark, sf0001)
    assert plan.count() == raw.count() and plan.select("sku", "order_qty").exceptAll(raw.select("sku", "order_qty")).isEmpty()


def test_tasks_grow_with_the_feed(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    r = Retail(spark, sf0001)
    assert r.sales("sku", "units").rdd.getNumPartitions() == r.feeds.pos_lines.count() // 100 + 1


@pytest.mark.parametrize("table", ["history", "features"])
def test_weekly_tables_stay_in_the_tasks_of_the_lines(spark, sf0001, monkeypatch, table):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    r = Retail(spark, sf0001)
    assert getattr(r, table).rdd.getNumPartitions() == r.line_tasks > 20


@pytest.mark.parametrize("query, keys", [(dq.horizon_scaled_kpis, r"sku#\d+"), (dq.product_affinity, r"sku_a#\d+, sku_b#\d+")])
def test_later_steps_grow_with_the_feed(spark, sf0001, monkeypatch, query, keys):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\({keys}, {Retail(spark, sf0001).line_tasks}\), REPARTITION_BY_NUM", plan)


def test_weekly_forecasts_stay_in_the_tasks_of_the_lines(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    tasks, write = {}, jobs.write_table

    def counted(df, path):
        tasks[path.rsplit("/", 1)[1]] = df.rdd.getNumPartitions()
        write(df, path)

    monkeypatch.setattr(jobs, "write_table", counted)
    jobs.run_weekly_forecasts(spark, sf0001, str(tmp_path))
    assert tasks == dict.fromkeys(["history", "methods", "forecasts"], Retail(spark, sf0001).line_tasks)


def test_hidden_demand_keeps_its_tasks(spark, sf0001):
    r = Retail(spark, sf0001)
    hidden = lost_demand.hidden_demand(r.sales("store_code", "sku", "sold_at", "units"), r.feeds.store_stock, tasks=7)
    corrected = lost_demand.corrected_history(r.history.repartition(7, "sku"), hidden)
    assert corrected.rdd.getNumPartitions() == 7


def test_backtest_sorts_no_weeks(spark):
    series = spark.createDataFrame([("A", 5)], "sku string, units bigint").selectExpr("*", "date'2025-09-22' AS week_start")
    scores = forecast_backtest(series)
    assert "SortAggregate" not in scores._jdf.queryExecution().executedPlan().toString()
