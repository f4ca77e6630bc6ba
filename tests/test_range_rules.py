"""Range actions and space allocation on the three sample clusters, under all
four strategies."""

import pytest

from shelfwise.operators import assortment as asr

GROUPS = ["Premium", "Core", "Value", "Family packs", "Travel sizes"]
CLUSTERS = {
    "urban": ([28, 32, 14, 16, 10], [36, 32, 10, 14, 8], [22, 32, 20, 18, 8], [5.2, 4.1, 9.5, 6.4, 13.8]),
    "family": ([18, 31, 15, 28, 8], [24, 32, 12, 25, 7], [20, 32, 17, 24, 7], [7.0, 4.2, 7.8, 4.5, 13.0]),
    "value": ([10, 30, 38, 17, 5], [18, 32, 30, 15, 5], [16, 32, 34, 14, 4], [10.5, 4.5, 3.8, 6.2, 15.0]),
}
EXPECTED = {
    ("urban", "balanced"): ("Expand 26, Retain 35, Review 18, Review 16, Review 5", 1),
    ("urban", "growth"): ("Expand 28, Retain 33, Review 18, Review 16, Review 5", 0),
    ("urban", "margin"): ("Expand 27, Retain 34, Review 18, Review 16, Review 5", 0),
    ("urban", "recovery"): ("Expand 25, Retain 36, Review 18, Review 16, Review 5", 1),
    ("family", "balanced"): ("Retain 21, Retain 33, Review 15, Expand 27, Review 4", 0),
    ("family", "growth"): ("Retain 20, Retain 33, Review 14, Expand 29, Review 4", 1),
    ("family", "margin"): ("Expand 24, Retain 31, Review 14, Expand 27, Review 4", 0),
    ("family", "recovery"): ("Retain 21, Retain 34, Review 15, Expand 26, Review 4", 0),
    ("value", "balanced"): ("Reduce 14, Retain 33, Expand 37, Retain 14, Review 2", 0),
    ("value", "growth"): ("Reduce 13, Retain 30, Expand 37, Expand 18, Review 2", 0),
    ("value", "margin"): ("Reduce 14, Retain 32, Expand 38, Retain 14, Review 2", 0),
    ("value", "recovery"): ("Review 14, Retain 33, Expand 36, Retain 15, Review 2", 0),
}


@pytest.fixture(scope="module")
def metrics(spark):
    rows = [(c, i, g, float(s[i]), float(p[i]), float(sp[i]), cv[i])
            for c, (s, p, sp, cv) in CLUSTERS.items() for i, g in enumerate(GROUPS)]
    return spark.createDataFrame(rows, "cluster string, ord int, product_group string, sales_share double, "
                                       "profit_share double, space_share double, cover_weeks double")


def test_actions_and_allocation(metrics):
    alloc = asr.space_allocation(asr.range_actions(metrics)).collect()
    got = {}
    for r in sorted(alloc, key=lambda r: r.ord):
        got.setdefault((r.cluster, r.strategy), []).append(r)
    for key, (text, gap) in EXPECTED.items():
        rows = got[key]
        assert ", ".join(f"{r.action} {r.share}" for r in rows) == text, key
        assert rows[0].gap == gap and sum(r.share for r in rows) == 100


def test_priorities_and_lead(metrics):
    actions = asr.range_actions(metrics)
    lead = {(r.cluster, r.strategy): r for r in asr.lead_recommendation(actions).collect()}
    assert lead[("urban", "balanced")].product_group == "Premium" and not lead[("urban", "balanced")].fallback
    assert lead[("family", "balanced")].product_group == "Family packs"
    top = [r.product_group for r in asr.range_priorities(actions).where(
        "cluster = 'value' AND strategy = 'balanced'").orderBy("rank").collect()]
    assert top == ["Value", "Travel sizes", "Premium", "Core"]


def test_cluster_kpis_and_response(spark):
    roll = spark.createDataFrame([("urban", 528000.0, 181000.0, 113.5, 5.0, 10, 100.0)],
                                 "cluster string, sales double, gp double, shelf_metres double, cover_weeks double, "
                                 "review bigint, slow double")
    k = {r.strategy: r for r in asr.cluster_kpis(roll).collect()}["balanced"]
    assert round(k.margin_pct, 1) == 34.3 and round(k.sales_per_metre) == 4652 and round(k.gp_per_metre) == 1595
    out = {(r.strategy, r.measure): r.change for r in asr.reallocation_outcomes(roll).collect()}
    expected = {"sales": 2.34, "gp": 2.96, "slow": -13.6, "sales_per_metre": 2.68, "gp_per_metre": 3.12,
                "cover": -0.346}
    for m, v in expected.items():
        assert round(out[("balanced", m)], 3) == v
    far = {r.measure: r.change for r in asr.reallocation_outcomes(roll, 20, 20).where("strategy = 'recovery'").collect()}
    assert far["slow"] == -32.0


def test_nested_cluster_rows(spark):
    rows = [(c, {"sales": [float(x) for x in s], "profit": [float(x) for x in p], "space": [float(x) for x in sp]},
             {"sales": [1.0] * 5, "gp": [1.0] * 5}, ["High"] * 5, cv)
            for c, (s, p, sp, cv) in CLUSTERS.items()]
    nested = spark.createDataFrame(rows, "cluster string, shares struct<sales: array<double>, profit: array<double>, "
                                         "space: array<double>>, productivity struct<sales: array<double>, "
                                         "gp: array<double>>, relevance array<string>, cover_by_group array<double>")
    flat = asr.range_rows(nested)
    assert flat.count() == 15
    value = {r.product_group: r for r in flat.where("cluster = 'value'").collect()}
    assert (value["Value"].ord, value["Value"].sales_share, value["Value"].cover_weeks) == (2, 38.0, 3.8)
    alloc = {(r.cluster, r.strategy, r.product_group): r.share
             for r in asr.space_allocation(asr.range_actions(flat)).collect()}
    assert alloc[("value", "balanced", "Value")] == 37


def test_reallocation_impact(spark):
    s = spark.createDataFrame([(n,) for n in ("balanced", "recovery")], "strategy string")
    got = {(r.strategy, r.measure): r for r in asr.reallocation_impact(s).collect()}
    assert round(got[("balanced", "sales")].change, 2) == 2.34
    assert got[("balanced", "slow")].favourable and got[("balanced", "slow")].abs_change == 13.6
    assert got[("recovery", "sales")].note.startswith("Clears most slow stock")
