"""The planning models against exhaustive search, plain versions and their laws."""

import itertools
import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import coherent_forecasts, delivery_risk, demand_breaks, exception_models, lost_demand
from shelfwise.operators import sales, shelf_optimiser, similar_products, stock_causes
from shelfwise.operators.allocation import purchases_after_transfers, stock_transfers
from shelfwise.plans.context import Retail
from shelfwise.plans.job_queries import weekly_forecast_run


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


# ---------------------------------------------------------------- lost demand

def poisson_tail(bound, mean):
    """(P(demand >= bound), expected demand at or above it), summed term by term."""
    terms = [math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1)) for k in range(int(bound), int(bound + 12 * mean + 80))]
    return sum(terms), sum(k * p for k, p in enumerate(terms, int(bound))) / sum(terms)


def test_likeliest_mean_beats_all_others():
    rng = np.random.default_rng(1)
    for _ in range(60):
        whole, shorts = rng.poisson(rng.uniform(0.2, 9), rng.integers(1, 30)), rng.poisson(4, rng.integers(0, 9)).astype(float)
        found = float(lost_demand.likeliest_means(np.array([len(whole)]), np.array([whole.sum()]), [shorts])[0])
        if whole.sum() + shorts.sum() == 0:
            assert found == 0
            continue
        score = lambda m: whole.sum() * math.log(m) - len(whole) * m + sum(math.log(poisson_tail(b, m)[0]) for b in shorts)
        assert all(score(found) >= score(found * f) for f in (0.5, 0.97, 0.9999, 1.0001, 1.03, 2))
        for bound in shorts:
            assert found + bound / lost_demand.surplus_ratio(np.array([bound]), np.array([found]))[0] == pytest.approx(
                poisson_tail(bound, found)[1])


def test_planted_stock_outs_are_recovered(spark):
    rng = np.random.default_rng(4)  # made-up sales: 60 SKUs, half of whose demand goes unserved in short weeks
    monday, lines, counts, lost = date(2025, 1, 6), [], [], 0
    for sku in range(60):
        for week in range(51):
            wanted, short = int(rng.poisson(6)), rng.random() < 0.2 and week > 0
            sold = int(rng.binomial(wanted, 0.5)) if short else wanted
            lost += wanted - sold
            day = monday + timedelta(days=7 * week)
            lines += [("ST-1", f"A-{sku}", day, sold)] if sold or week == 0 else []
            counts += [("st-1 ", f"a-{sku}", day, 0 if short else 5), ("ST-1", f"A-{sku}", day, None)]
    sales = spark.createDataFrame(lines, "store_code string, sku string, sold_at date, units long")
    stock = spark.createDataFrame(counts, "store_code string, sku string, counted_at date, on_hand long")
    found = lost_demand.hidden_demand(sales, stock).agg(F.sum("hidden")).first()[0]
    assert abs(found - lost) < 0.25 * lost


# ---------------------------------------------------------------- safety stock

def test_reorder_point_equals_exact_convolution():
    rng = np.random.default_rng(2)
    for _ in range(80):
        days, service = int(rng.integers(2, 9)), float(rng.choice([0.5, 0.9, 0.95]))
        daily = rng.integers(1, 7, rng.integers(0, days + 1))
        leads, weights = np.unique(rng.integers(0, 6, 4), return_counts=True)
        day = Counter({0: Fraction(days - len(daily), days)})
        for d in daily.tolist():
            day[d] += Fraction(1, days)
        total = Counter()
        for n, w in zip(leads.tolist(), weights.tolist(), strict=True):
            sums = Counter({0: Fraction(1)})
            for _ in range(n):
                longer = Counter()
                for (a, p), (b, q) in itertools.product(sums.items(), day.items()):
                    longer[a + b] += p * q
                sums = longer
            for s, p in sums.items():
                total[s] += p * Fraction(w, 4)
        reached, want = Fraction(0), 0
        for want in sorted(total):
            reached += total[want]
            if reached >= Fraction(service) - Fraction(1, 10**9):
                break
        assert delivery_risk.reorder_point(daily, leads, weights.astype(float), service, days) == want


# ---------------------------------------------------------------- shelf space

def test_no_other_allocation_earns_more():
    rng = np.random.default_rng(3)
    for case in range(120):
        metres, profit = rng.uniform(0.5, 40, 4), rng.uniform(0, 900, 4) * (rng.random(4) > 0.25)
        total, floor = metres.sum(), np.minimum(metres, 0.02 * metres.sum())
        found = shelf_optimiser.best_metres(metres, profit)
        allowed = lambda x: (np.abs(x.sum(-1) - total) < 1e-9 * total) & ((x >= floor - 1e-9 * total).all(-1)) & (
            np.maximum(x - metres, 0).sum(-1) <= (0.08 + 1e-9) * total)
        worth = lambda x: (profit * (np.maximum(x, 0) / metres) ** 0.2).sum(-1)
        assert allowed(found)
        for size in (1, 0.1, 0.01, 0.001):
            moves = rng.normal(size=(4000, 4)) * size * 0.08 * total
            others = found + moves - moves.mean(axis=1, keepdims=True)
            others = others[allowed(others)]
            assert (worth(others) <= worth(found) * (1 + 1e-6) + 1e-9).all(), case


# ---------------------------------------------------------------- breaks

def test_breaks_equal_exhaustive_search():
    rng = np.random.default_rng(5)
    for _ in range(150):
        units = np.concatenate([rng.integers(0, 4, rng.integers(1, 9)) + rng.choice([0, 9, 30]) for _ in range(rng.integers(1, 4))])
        n, best = len(units), None
        step = np.mean(np.diff(units) ** 2) / 2 if n > 1 else 0
        for count in range(0, n // 4):
            for inner in itertools.combinations(range(4, n - 3), count):
                starts = [0, *inner, n]
                if min(np.diff(starts)) < 4:
                    continue
                cost = sum(((units[a:b] - units[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(starts)) + 3 * step * math.log(n) * count
                if best is None or cost < best[0] * (1 - 1e-9) - 1e-12:
                    best = (cost, starts[:-1])
        assert demand_breaks.level_starts(units) == (best[1] if best else [0])


def test_series_cut_together_are_cut_as_if_alone():
    rng = np.random.default_rng(7)
    series = [rng.poisson(4, n) + np.where(np.arange(n) < n // 3, 0, 12) for n in rng.integers(1, 105, 60)]
    assert demand_breaks.level_starts_of_all(series) == [demand_breaks.level_starts(units) for units in series]


# ---------------------------------------------------------------- forecasts

def test_coherent_forecasts_are_the_nearest(spark):
    rng = np.random.default_rng(6)  # made-up bases, many of them zero
    skus = {f"s{i}": (f"c{i % 3}", float(rng.choice([0, 0, rng.uniform(0, 30)]))) for i in range(60)}
    for pull in (0.4, 1.0, 1.7):
        tops = {c: pull * sum(b for k, b in skus.values() if k == c) for c in ("c0", "c1", "c2")}
        top = sum(tops.values()) * 0.9
        week = date(2026, 1, 5)
        rows = [("sku", c, s, week, b) for s, (c, b) in skus.items()] + [("category", c, c, week, b) for c, b in tops.items()]
        df = spark.createDataFrame([*rows, ("total", None, "all", week, top)],
                                   "level string, category string, item string, week_start date, base double")
        found = {(r.level, r.item): r.forecast for r in coherent_forecasts.coherent_forecasts(df).collect()}
        sums = {c: sum(found["sku", s] for s, (k, _) in skus.items() if k == c) for c in tops}
        assert all(found["category", c] == pytest.approx(x) for c, x in sums.items())
        assert found["total", "all"] == pytest.approx(sum(sums.values()))
        for s, (c, b) in skus.items():  # the slope of the distance is zero, or positive at zero: no better values exist
            x = found["sku", s]
            slope = (x - b) / (b + 1) + (sums[c] - tops[c]) / (tops[c] + 1) + (sum(sums.values()) - top) / (top + 1)
            assert x >= 0 and (abs(slope) < 1e-9 if x > 0 else slope > -1e-9)


# ---------------------------------------------------------------- stock and exceptions

def test_explanations_equal_trying_all_sets():
    rng = np.random.default_rng(7)
    for _ in range(300):
        units = rng.integers(-6, 7, rng.integers(0, 9))
        units, target = units[units != 0], int(rng.choice([-9, -4, 1, 3, 8]))
        want = (None, 0, [])
        for size in (1, 2, 3):
            ways = [sorted(w) for w in itertools.combinations(units.tolist(), size) if sum(w) == target]
            if ways:
                want = (size, len(ways), ways[0] if len(ways) == 1 else [])
                break
        found = stock_causes.smallest_explanation(target, *np.unique(units, return_counts=True))
        assert (found[0], found[1], sorted(found[2])) == want


def test_planted_bookings_are_found(spark):
    rows = [(1, "A-1", "WH1", "2025-09-01", "count", 100), (2, "A-1", "WH1", "2025-11-01", "count", 80),
            (3, "A-1", "WH1", "2025-10-05", "dispatch", 10), (3, "A-1", "WH1", "2025-10-05", "dispatch", 10),
            (4, "a-1 ", "WH2", "2025-10-06", "dispatch", 7), (5, "A-1", "X9", "2025-10-07", "dispatch", 3),
            (6, "A-1", "WH2", "2025-12-07", "dispatch", 10)]  # made up: 10 units are missing, two bookings of 7 and 3 lie elsewhere
    moves = spark.createDataFrame([(*r, None, None) for r in rows], "movement_id long, sku string, warehouse string, day string, "
                                  "kind string, units long, ref string, note string").selectExpr("*", "CAST(day AS timestamp_ntz) AS ts").drop("day")
    codes = spark.createDataFrame([("WMS", "warehouse", "WH1", "DC-A"), ("WMS", "warehouse", "WH2", "DC-B")],
                                  "system string, field string, source_code string, code string")
    (row,) = stock_causes.unexplained_stock_causes(moves, codes).collect()
    assert tuple(row) == ("A-1", "DC-A", 10, 2, 1, [4, 5])


def updates_of(spark, rows):
    """Made-up log rows: id, type, state, days from opening to the update, day opened, cause."""
    return spark.createDataFrame(
        [(i, n, date.fromisoformat(opened) + timedelta(days=after), f"AA-{i}", "DC-A", kind, state, date.fromisoformat(opened),
          date.fromisoformat(opened) + timedelta(days=after) if state == "resolved" else None, 5.0, cause, None)
         for n, (i, kind, state, after, opened, cause) in enumerate(rows, 1)],
        "exception_id long, seq long, day date, sku string, warehouse string, exc_type string, state string, opened_on date, "
        "closed_on date, value double, root_cause string, action string").selectExpr("*", "CAST(day AS timestamp_ntz) AS updated_at").drop("day")


def test_breach_risk_follows_a_hand_worked_curve(spark):
    rows = [(1, "x", "resolved", 2, "2025-11-01", None), (2, "x", "resolved", 5, "2025-11-01", None),
            (3, "x", "resolved", 9, "2025-11-01", None), (4, "x", "open", 0, "2025-12-27", None), (5, "y", "open", 0, "2025-12-31", None),
            (6, "x", "open", 0, "2025-12-01", None), (7, "x", "open", 0, "2026-01-01", None)]
    log = updates_of(spark, rows)
    found = {r.exception_id: (r.age, r.chance) for r in exception_models.breach_risk(log.unionByName(log)).collect()}
    # On day 5, exceptions 2, 3 and 6 are still watched and one of them ends.
    assert found == {4: (5, pytest.approx(2 / 3)), 5: (1, 1.0)}


def test_causes_are_learnt_per_type(spark):
    rows = [(i, "xyz"[i % 3], "resolved", 3, "2025-05-01", "abc"[i % 3]) for i in range(90)]
    rows += [(100 + i, "xyzw"[i], "open", 0, "2025-11-01", None) for i in range(4)]
    log = updates_of(spark, rows)
    cases = exception_models.learning_cases(log)
    new = log.where("exception_id >= 100")
    found = {r.exc_type: r.suggested for r in exception_models.suggest_causes(*exception_models.train_cause_model(cases), new).collect()}
    assert found.pop("w") in "abc" and found == {"x": "a", "y": "b", "z": "c"}
    assert {r.suggested for r in exception_models.suggest_causes(None, None, new.drop("action")).collect()} == {None}


# ---------------------------------------------------------------- products, stores, centres

def test_similar_names_equal_comparing_all_pairs(spark, root):
    extra = [("ZZ-1", "  Crème  DOUCE 200 ml", "c", 5), ("ZZ-2", "crème douce 200 ml", "c", 5), ("ZZ-3", "creme douce 200 ml", "c", 5),
             ("ZZ-4", " ", "c", 5), ("ZZ-5", "", "c", 5), ("ZZ-6", "ab", "c", 5), ("ZZ-7", "AB ", "c", 5), ("ZZ-8", "ab", "d", 5)]
    products = Retail(spark, root).products_current.select("sku", "product", "category", "size_ml")
    products = products.unionByName(spark.createDataFrame(extra, "sku string, product string, category string, size_ml int"))
    pieces = {}
    for r in products.collect():
        name = " ".join(r.product.lower().split())
        pieces[r.sku] = (r.category, r.size_ml, {name[i:i + 3] for i in range(max(1, len(name) - 2))} if name else set())
    want = {}
    for a, b in itertools.combinations(sorted(pieces), 2):
        (*x, p), (*y, q) = pieces[a], pieces[b]
        if x == y and p and q and 10 * len(p & q) >= 8 * len(p | q):
            want[a, b] = len(p & q) / len(p | q)
    rows = similar_products.near_identical_products(products).collect()
    assert len(rows) == len(want) and {(r.sku_a, r.sku_b): r.similarity for r in rows} == pytest.approx(want)


def test_transfers_line_up_unit_by_unit(spark):
    rng = np.random.default_rng(8)
    plan = [(f"s{s}", f"dc{d}", int(rng.integers(0, 12)), int(rng.integers(0, 6)), int(rng.integers(0, 3))) for s in range(40) for d in range(5)]
    plan = [(s, d, stock, f, safe, max(0, f + safe - stock)) for s, d, stock, f, safe in plan]
    df = spark.createDataFrame(plan, "sku string, dc string, stock long, forecast long, safety long, order_qty long")
    want = Counter()
    for sku in {r[0] for r in plan}:
        line = lambda amount: [d for n, d in sorted((-amount(r), r[1]) for r in plan if r[0] == sku and amount(r) > 0) for _ in range(-n)]
        want.update((sku, a, b) for a, b in zip(line(lambda r: r[2] - r[3] - r[4]), line(lambda r: r[5]), strict=False))
    transfers = stock_transfers(df)
    rows = transfers.collect()
    assert {(r.sku, r.from_dc, r.to_dc): r.units for r in rows} == want
    left = {(r.sku, r.dc): r.to_buy for r in purchases_after_transfers(df, transfers).collect()}
    assert len(left) == len(plan) and all(left[r.sku, r.to_dc] == r.to_buy >= 0 for r in rows)
