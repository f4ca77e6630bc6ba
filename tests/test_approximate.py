"""Approximate queries against exact answers computed by SQL, within their
stated tolerances, and the demand model against its baseline."""

import math
from shelfwise.plans import demand_queries as dq
from shelfwise.plans import jobs
from tests.compare import duck

VALID = """WITH lines AS (
  SELECT DISTINCT line_id, receipt_id, upper(trim(store_code)) AS store_code, upper(trim(sku)) AS sku, sold_at, units
  FROM pos_lines
), valid AS (
  SELECT * FROM lines
  WHERE sku IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL)
    AND store_code IN (SELECT upper(trim(store_code)) FROM stores)
    AND units IS NOT NULL AND sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2026-01-01'
)"""


def test_basket_reach_within_tolerance(spark, sf001):
    _, exact = duck(sf001, VALID + """
        SELECT store_code, CAST(date_trunc('week', sold_at) AS DATE), count(DISTINCT receipt_id), count(DISTINCT sku), count(*)
        FROM valid GROUP BY 1, 2""")
    want = {(r[0], r[1]): r[2:] for r in exact}
    got = {(r.store_code, r.week_start): (r.baskets, r.skus, r.lines) for r in dq.basket_reach_approx(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (b, s, n) in got.items():
        eb, es, en = want[k]
        assert n == en
        for est, ex in ((b, eb), (s, es)):
            assert abs(est - ex) <= (round(0.05 * ex) if ex >= 100 else 5), (k, est, ex)


def test_daily_quantiles_within_rank_tolerance(spark, sf001):
    _, exact = duck(sf001, VALID + """, d AS (
          SELECT sku, CAST(sold_at AS DATE) AS day, sum(units) AS u FROM valid
          WHERE sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
        ), days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
        SELECT s.sku, list(coalesce(d.u, 0) ORDER BY coalesce(d.u, 0))
        FROM (SELECT DISTINCT sku FROM d) s CROSS JOIN days LEFT JOIN d ON d.sku = s.sku AND d.day = days.day
        GROUP BY s.sku""")
    values = {r[0]: r[1] for r in exact}
    got = {r.sku: r for r in dq.daily_demand_quantiles_approx(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for sku, r in got.items():
        v = values[sku]
        assert len(v) == 365 and math.isclose(r.mean_daily, sum(v) / 365, rel_tol=1e-9)
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.95, r.q95), (0.98, r.q98)):
            target = math.ceil(p * 365)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 4, (sku, p, q)


def test_demand_model_beats_baseline(spark, sf001, tmp_path):
    paths = jobs.run_demand_model(spark, sf001, str(tmp_path / "model"))
    report = spark.read.parquet(paths["holdout_report"]).collect()[0]
    assert report.model_wape <= report.baseline_wape
    pred = spark.read.parquet(paths["predictions"])
    assert pred.where("prediction < 0").count() == 0
    assert pred.count() == dq.forecast_backtest(spark, sf001).select("sku").distinct().count() * 13
