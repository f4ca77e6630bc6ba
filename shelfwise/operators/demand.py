"""Demand history and the measures built on it.

The weekly SKU series is the backbone: one aggregate of the clean sales
lines keyed by (SKU, week), zero-filled from the SKU's first week with a
calendar spine. Everything else works on that weekly table, whose size is
bounded by SKUs x weeks rather than by the number of till lines, so windows
partitioned by SKU hold at most a few hundred rows even for a best seller.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, rnd, safe_div, ts_ntz, week_start
from shelfwise.functions.policy import SCENARIOS
from shelfwise.operators.common import checkpointed

HISTORY_END_WEEK = "2025-12-29"
SERIES_END_WEEK = "2025-12-22"
HOLDOUT_START = "2025-09-29"
HOLDOUT_WEEKS = 13
MONEY28 = "decimal(28,2)"


def _weeks(first: str, n: int) -> list[str]:
    d0 = date.fromisoformat(first)
    return [(d0 + timedelta(days=7 * i)).isoformat() for i in range(n)]


def weekly_line_totals(valid: DataFrame, with_feature_inputs: bool = False) -> DataFrame:
    """Per SKU and Monday week: net units, revenue and lines, and if wanted the inputs of
    price and promotion features. One hash aggregate with map-side combine."""
    aggs = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")]
    if with_feature_inputs:
        pos = F.col("units") > 0
        aggs += [F.sum(F.when(pos, F.col("revenue"))).alias("_pos_revenue"),
                 F.sum(F.when(pos, F.col("units"))).alias("_pos_units"),
                 F.count(F.when(F.col("promoted"), 1)).alias("_promo_lines"),
                 F.count(F.col("promoted")).alias("_promo_known")]
    return valid.withColumn("week_start", week_start("sold_at")).groupBy("sku", "week_start").agg(*aggs)


def demand_history(valid: DataFrame, end_week: str = HISTORY_END_WEEK,
                   with_feature_inputs: bool = False) -> DataFrame:
    """Weekly net units and revenue per SKU, zero-filled from its first week.

    Each week with sales also stands for the empty weeks up to the next one, so
    the gaps are filled in one pass over the weekly table.
    """
    end = date_lit(end_week)
    weekly = weekly_line_totals(valid, with_feature_inputs).where(F.col("week_start") <= end)
    following = F.lead("week_start").over(Window.partitionBy("sku").orderBy("week_start"))
    last = F.coalesce(F.date_sub(following, 7), end)
    filled = weekly.withColumn("_last", last).withColumn(
        "_week", F.explode(F.sequence("week_start", "_last", F.expr("INTERVAL 7 DAYS"))))

    def sold(c):
        return F.when(F.col("_week") == F.col("week_start"), F.col(c))

    out = [
        "sku", F.col("_week").alias("week_start"),
        F.coalesce(sold("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(sold("revenue"), F.lit(0).cast(MONEY28)).cast(MONEY28).alias("revenue"),
        F.coalesce(sold("lines"), F.lit(0)).cast("bigint").alias("lines"),
    ]
    if with_feature_inputs:
        out += [sold(c).alias(c) for c in ("_pos_revenue", "_pos_units", "_promo_lines", "_promo_known")]
    return filled.select(*out)


def promotion_weeks(promotions: DataFrame) -> DataFrame:
    """(SKU, week) pairs touched by a promotion, whatever its store.

    A range condition turned into an equi-join key: each promotion is
    expanded into the Monday weeks it covers (a handful per promotion), so
    the match against weekly rows is a plain join on (sku, week).
    Promotions without an end, or ending before they start, are ignored.
    """
    p = (promotions.where(F.col("ends_on").isNotNull() & (F.col("ends_on") >= F.col("starts_on")))
         .select(F.upper(F.trim("sku")).alias("sku"), "starts_on", "ends_on"))
    return (p.select("sku", F.explode(F.sequence(week_start("starts_on"), week_start("ends_on"),
                                                 F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
            .distinct().withColumn("promo_active", F.lit(True)))


def demand_features(valid: DataFrame, promotions: DataFrame, products_current: DataFrame,
                    season_start: str = "2024-01-01", season_end: str = HISTORY_END_WEEK) -> DataFrame:
    """Lagged demand, trailing mean, price, promotion and seasonal features per SKU and week."""
    hist = demand_history(valid, with_feature_inputs=True)
    w = Window.partitionBy("sku").orderBy("week_start")
    feats = (hist
             .withColumn("lag1", F.lag("units").over(w))
             .withColumn("trail4", F.avg("units").over(w.rowsBetween(-4, -1)))
             .withColumn("mean_price", safe_div(F.col("_pos_revenue").cast("double"),
                                                F.col("_pos_units").cast("double")))
             .withColumn("promoted_share", safe_div(F.col("_promo_lines").cast("double"),
                                                    F.col("_promo_known").cast("double"))))
    # Both joins are by SKU alone, as the weekly table is dealt out.
    promoted = promotion_weeks(promotions).groupBy("sku").agg(F.collect_list("week_start").alias("_promoted"))
    feats = (feats.join(promoted, "sku", "left")
             .withColumn("promo_active", F.coalesce(F.array_contains("_promoted", F.col("week_start")), F.lit(False)))
             .join(products_current.select("sku", "category"), "sku", "left")
             .select("sku", "week_start", "units", "lag1", "trail4", "mean_price", "promoted_share", "promo_active", "category"))
    feats = checkpointed(feats)  # read three times below
    n_weeks = (date.fromisoformat(season_end) - date.fromisoformat(season_start)).days // 7 + 1
    cat_week = feats.groupBy("category", "week_start").agg(F.sum("units").alias("_cat_units"))
    cat_mean = (cat_week.where((F.col("week_start") >= date_lit(season_start))
                               & (F.col("week_start") <= date_lit(season_end)))
                .groupBy("category").agg((F.sum("_cat_units") / F.lit(float(n_weeks))).alias("_cat_mean")))
    # A row per category and calendar week: small, and too few keys to deal the weekly table out by.
    feats = (feats.join(F.broadcast(cat_week), ["category", "week_start"], "left")
             .join(F.broadcast(cat_mean), "category", "left"))
    return feats.select(
        "sku", "week_start", "units", F.col("lag1").cast("bigint").alias("lag1"), "trail4",
        "mean_price", "promoted_share",
        "promo_active",
        F.when(F.col("_cat_mean") != 0, F.col("_cat_units") / F.col("_cat_mean")).alias("seasonal_index"),
        "category")


DRIVERS = [(0, "Recent demand", "lag1"), (1, "Promotion", "promoted_share"),
           (2, "Price", "mean_price"), (3, "Seasonality", "seasonal_index")]


def driver_strength(features: DataFrame) -> DataFrame:
    """100 x |population correlation| of weekly units with each of four drivers, per category."""
    long = features.select("category", F.col("units").cast("double").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("driver_ord"), F.lit(name).alias("driver"),
                 F.col(c).cast("double").alias("x")) for i, name, c in DRIVERS])))
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(ok, F.col("x")), F.when(ok, F.col("y"))
    agg = long.groupBy("category", "driver_ord", "driver").agg(
        F.count(F.when(ok, 1)).alias("n"), F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    strength = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                      F.lit(100.0) * F.abs(F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))))
    return agg.select("category", F.col("driver_ord").cast("int").alias("driver_ord"), "driver",
                      strength.alias("strength"))


def _week_no(c) -> F.Column:
    return (F.datediff(c, date_lit("2024-01-01")) / F.lit(7.0))


def holdout_forecasts(series: DataFrame, keys: list[str], holdout_start: str = HOLDOUT_START,
                      holdout_weeks: int = HOLDOUT_WEEKS, ma_weeks: int = 4, trend_weeks: int = 52,
                      methods: tuple = ("naive", "moving_average", "linear_trend")) -> DataFrame:
    """Holdout rows (keys, week_start, actual a, method, forecast f).

    ``series`` holds ``keys``, ``week_start`` and ``units``. One aggregate
    per key collects the training statistics (last value, recent mean,
    least-squares line) and the units of each holdout week, zero-filled.
    """
    hs = date_lit(holdout_start)
    train = F.col("week_start") < hs
    ma_from = date_lit((date.fromisoformat(holdout_start) - timedelta(days=7 * ma_weeks)).isoformat())
    tr_from = date_lit((date.fromisoformat(holdout_start) - timedelta(days=7 * trend_weeks)).isoformat())
    in_trend = train & (F.col("week_start") >= tr_from)
    yv = F.when(in_trend, F.col("units").cast("double"))
    xv = F.when(in_trend, _week_no(F.col("week_start")))
    weeks = _weeks(holdout_start, holdout_weeks)
    # Keys come from the whole series: one that starts after the holdout gets its rows too.
    stats = series.groupBy(*keys).agg(
        F.max_by("units", F.when(train, F.col("week_start"))).alias("_last"),
        F.avg(F.when(train & (F.col("week_start") >= ma_from), F.col("units"))).alias("_ma"),
        F.regr_slope(yv, xv).alias("_slope"), F.regr_intercept(yv, xv).alias("_icpt"),
        F.regr_count(yv, xv).alias("_n"),
        *[F.sum(F.when(F.col("week_start") == date_lit(w), F.col("units"))).alias(f"_{w}") for w in weeks])
    hold = stats.select(*keys, "_last", "_ma", "_slope", "_icpt", "_n", F.inline(F.array(*[
        F.struct(date_lit(w).alias("week_start"), F.col(f"_{w}").alias("units")) for w in weeks])))
    a = F.coalesce(F.col("units"), F.lit(0)).cast("double")
    forecasts = {
        "naive": F.col("_last").cast("double"),
        "moving_average": F.col("_ma"),
        "linear_trend": F.when(F.col("_n") >= 2, F.col("_icpt") + F.col("_slope") * _week_no(F.col("week_start"))),
    }
    return hold.select(*keys, "week_start", a.alias("a"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), forecasts[m].alias("f")) for m in methods])))


def backtest(series: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Holdout MAPE and bias per key and method (null without a forecast)."""
    long = holdout_forecasts(series, keys, **kw)
    err = F.when(F.col("f").isNotNull() & (F.col("a") != 0),
                 F.abs(F.col("f") - F.col("a")) / F.abs(F.col("a")) * 100)
    scored = long.groupBy(*keys, "method").agg(
        F.avg(err).alias("mape"),
        F.sum(F.col("f") - F.col("a")).alias("_diff"), F.sum("a").alias("_sa"),
        F.count(F.col("f")).alias("_nf"))
    bias = F.when((F.col("_nf") > 0) & (F.col("_sa") != 0), F.col("_diff") / F.col("_sa") * 100)
    mape = F.when(F.col("_nf") > 0, F.col("mape"))
    return scored.select(*keys, "method", mape.alias("mape"), bias.alias("bias"))


def forecast_backtest(history: DataFrame) -> DataFrame:
    return backtest(history, ["sku"])


FORECAST_METHODS = ("naive", "moving_average", "linear_trend")


def best_methods(scores: DataFrame, default: str = "moving_average") -> DataFrame:
    """Per SKU the method with the smallest holdout error, equal to six decimals, and that error.
    The first of ``FORECAST_METHODS`` wins ties; ``default`` stands where no method has an error."""
    order = F.array_position(F.array(*[F.lit(m) for m in FORECAST_METHODS]), F.col("method"))
    best = scores.groupBy("sku").agg(F.min(F.when(F.col("mape").isNotNull(), F.struct(
        F.round("mape", 6).alias("error"), order.alias("order"), "method", "mape"))).alias("b"))
    return best.select("sku", F.coalesce("b.method", F.lit(default)).alias("method"), F.col("b.mape").alias("mape"))


def weekly_forecasts(history: DataFrame, chosen: DataFrame, first_week: str = HISTORY_END_WEEK,
                     weeks: int = 13) -> DataFrame:
    """Forecasts by each SKU's chosen method for the weeks from ``first_week``, learnt from all weeks before it."""
    # The method joins by SKU alone, as the weekly table is dealt out, and before a SKU has a row per week ahead and method.
    best = chosen.select("sku", F.col("method").alias("_best"), "mape").hint("shuffle_hash")
    ahead = holdout_forecasts(history.join(best, "sku"), ["sku", "_best", "mape"], holdout_start=first_week,
                              holdout_weeks=weeks, methods=FORECAST_METHODS).where(F.col("method") == F.col("_best"))
    forecast = F.when(F.col("f").isNotNull(), F.greatest(F.col("f"), F.lit(0.0)))
    return ahead.select("sku", "week_start", "method", "mape", forecast.alias("forecast"))


def category_series(history: DataFrame, products_current: DataFrame) -> DataFrame:
    """Weekly units per category and for ``all``; the totals are aggregated
    from the weekly SKU table, not from the lines."""
    h = history.join(products_current.select("sku", "category"), "sku", "left")
    per_cat = h.groupBy("category", "week_start").agg(F.sum("units").alias("units"))
    both = per_cat.select(F.explode(F.array("category", F.lit("all"))).alias("category"), "week_start", "units")
    return both.groupBy("category", "week_start").agg(F.sum("units").cast("bigint").alias("units"))


def scenario_fan(df: DataFrame, horizons=(30, 60, 90), scenarios=SCENARIOS) -> DataFrame:
    """Repeat each row once per scenario and horizon (fixed policy lists)."""
    return df.select("*", F.inline(F.array(*[
        F.struct(F.lit(n).alias("scenario"), F.lit(f).alias("factor"), F.lit(e).alias("error_add"),
                 F.lit(b).alias("bias_add"), F.lit(h).alias("horizon"))
        for n, f, e, b in scenarios for h in horizons])))


def category_demand(valid: DataFrame, products_current: DataFrame, as_of: str = "2026-01-01",
                    days: int = 30) -> DataFrame:
    """Scenario demand per category and horizon from the last ``days`` days of units."""
    start = (date.fromisoformat(as_of) - timedelta(days=days)).isoformat()
    recent = valid.where((F.col("sold_at") >= ts_ntz(start)) & (F.col("sold_at") < ts_ntz(as_of)))
    cats = products_current.select("category").distinct()
    per = (recent.join(products_current.select("sku", "category"), "sku")
           .groupBy("category").agg(F.sum("units").alias("base_demand")))
    per = cats.join(per, "category", "left").select(
        "category", F.coalesce("base_demand", F.lit(0)).cast("bigint").alias("base_demand"))
    total = per.agg(F.sum("base_demand").alias("base_demand")).select(
        F.lit("all").alias("category"), F.coalesce("base_demand", F.lit(0)).cast("bigint").alias("base_demand"))
    base = per.unionByName(total)
    fanned = scenario_fan(base)
    demand = rnd(F.col("base_demand") * (F.col("horizon") / F.lit(30)) * F.col("factor"))
    return fanned.select("category", "scenario", F.col("horizon").cast("int").alias("horizon"),
                         "base_demand", demand.cast("bigint").alias("demand"))


def scenario_accuracy(cat_series: DataFrame) -> DataFrame:
    """Moving-average holdout accuracy per category, adjusted per scenario and horizon."""
    bt = backtest(cat_series, ["category"], methods=("moving_average",))
    fanned = scenario_fan(bt.select("category", "mape", "bias"))
    return fanned.select(
        "category", "scenario", F.col("horizon").cast("int").alias("horizon"), "mape", "bias",
        (F.col("mape") + F.col("error_add") * 100 + (F.col("horizon") - 30) / F.lit(75.0)).alias("scenario_mape"),
        (F.col("bias") + F.col("bias_add")).alias("scenario_bias"))


def weeks_for_horizon(h: int) -> int:
    """Weeks of history shown for a horizon in days: 4, 9 and 12 for 30, 60, 90."""
    return 12 if h / 7 > 12 else max(4, int((h / 7) + 0.5))


def recent_demand(cat_series: DataFrame, end_week: str = SERIES_END_WEEK,
                  horizons=(30, 60, 90)) -> DataFrame:
    """The last n weeks of each category series; pos 0 is the oldest kept week."""
    s = cat_series.where(F.col("week_start") <= date_lit(end_week))
    w = Window.partitionBy("category").orderBy(F.col("week_start").desc())
    ranked = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 12)
    fanned = ranked.select("*", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(weeks_for_horizon(h)).alias("n")) for h in horizons])).alias("_h"))
    kept = fanned.where(F.col("_rn") <= F.col("_h.n"))
    n_kept = F.count(F.lit(1)).over(Window.partitionBy("category", "_h.horizon"))
    return kept.select(
        "category", F.col("_h.horizon").cast("int").alias("horizon"),
        (n_kept - F.col("_rn")).cast("int").alias("pos"), "week_start", "units")


def demand_outlook(recent: DataFrame) -> DataFrame:
    """Fitted and scenario future values over the recent weeks (history rescaled)."""
    fanned = recent.select("*", F.inline(F.array(*[
        F.struct(F.lit(n).alias("scenario"), F.lit(f).alias("factor")) for n, f, _, _ in SCENARIOS])))
    v, i = F.col("units"), F.col("pos")
    fitted = F.when(i % 2 == 0, rnd(v * 0.98)).otherwise(rnd(v * 1.02))
    future = rnd(v * F.col("factor") * (F.lit(1.0) + F.lit(0.012) * i))
    return fanned.select("category", "horizon", "scenario", "pos",
                         F.concat(F.lit("W"), (i + 1).cast("string")).alias("label"),
                         v.cast("bigint").alias("actual"), fitted.cast("bigint").alias("fitted"),
                         future.cast("bigint").alias("future"))


def actual_vs_forecast(cat_series: DataFrame, first_week: str = HOLDOUT_START, weeks: int = 12,
                       horizon_weeks=((30, 4), (60, 8), (90, 12))) -> DataFrame:
    """First weeks of actual and trailing-mean forecast per category and horizon."""
    w = Window.partitionBy("category").orderBy("week_start").rowsBetween(-4, -1)
    s = cat_series.withColumn("forecast", F.avg("units").over(w))
    last = (date.fromisoformat(first_week) + timedelta(days=7 * (weeks - 1))).isoformat()
    s = s.where((F.col("week_start") >= date_lit(first_week)) & (F.col("week_start") <= date_lit(last)))
    s = s.withColumn("pos", (F.datediff("week_start", date_lit(first_week)) / 7).cast("int"))
    fanned = s.select("*", F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(n).alias("n")) for h, n in horizon_weeks])))
    return fanned.where(F.col("pos") < F.col("n")).select(
        "category", F.col("horizon").cast("int").alias("horizon"), "pos", "week_start",
        F.col("units").cast("bigint").alias("actual"), "forecast")


def sales_growth(valid: DataFrame, products_current: DataFrame, year: int = 2025) -> DataFrame:
    """Year-over-year revenue per SKU, per category and in total.

    SKU totals are aggregated first; the rollup then runs over that small
    table, so the lines are never expanded threefold.
    """
    y = F.year("sold_at")
    per_sku = (valid.groupBy("sku").agg(
        F.sum(F.when(y == year, F.col("revenue"))).alias("sales"),
        F.sum(F.when(y == year - 1, F.col("revenue"))).alias("prior_sales"))
        .join(products_current.select("sku", "category"), "sku", "left"))
    zero = F.lit(0).cast(MONEY28)
    rolled = per_sku.rollup("category", "sku").agg(
        F.sum(F.coalesce("sales", zero)).alias("sales"),
        F.sum(F.coalesce("prior_sales", zero)).alias("prior_sales"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "sku").when(F.col("_g") == 1, "category").otherwise("total")
    sales, prior = F.col("sales").cast("double"), F.col("prior_sales").cast("double")
    growth = F.when(prior != 0, (sales / prior - 1) * 100)
    return rolled.select(level.alias("level"), "category", "sku",
                         F.col("sales").cast(MONEY28).alias("sales"),
                         F.col("prior_sales").cast(MONEY28).alias("prior_sales"),
                         growth.alias("growth_pct"))


def exponential_smoothing(history: DataFrame, alpha: float = 0.3, end_week: str = SERIES_END_WEEK,
                          horizon_weeks: int = 13) -> DataFrame:
    """Final simple-exponential-smoothing level per SKU, in closed form.

    level_T = sum_t alpha (1-alpha)^(T-t) u_t, with the first week weighted
    (1-alpha)^(T-1) instead. Every series ends on the same week, so the
    exponent of a row is its distance from that week: the level is a plain
    weighted sum, one aggregate, with no ordered scan per SKU.
    """
    s = history.where(F.col("week_start") <= date_lit(end_week))
    k = (F.datediff(date_lit(end_week), F.col("week_start")) / 7).cast("double")
    beta = 1.0 - alpha
    agg = s.groupBy("sku").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum(F.lit(alpha) * F.pow(F.lit(beta), k) * F.col("units")).alias("_body"),
        F.min(F.struct("week_start", "units")).alias("_first"))
    k1 = (F.datediff(date_lit(end_week), F.col("_first.week_start")) / 7).cast("double")
    level = F.col("_body") + F.pow(F.lit(beta), k1 + 1) * F.col("_first.units")
    return agg.select("sku", F.col("weeks").cast("bigint").alias("weeks"), level.alias("level"),
                      (level * horizon_weeks).alias("forecast_13w"))


def daily_demand_quantiles(valid: DataFrame, year: int = 2025,
                           probs=(0.5, 0.9, 0.95, 0.98), accuracy: int = 10000) -> DataFrame:
    """Service-level quantiles of daily net units per SKU over a calendar year.

    Days without lines count as 0: a calendar spine per SKU is joined to the
    daily totals, and ``percentile_approx`` (a mergeable sketch with rank
    error at most n/accuracy) picks list values.
    """
    start, end = date(year, 1, 1), date(year + 1, 1, 1)
    n_days = (end - start).days
    lines = valid.where((F.col("sold_at") >= ts_ntz(start.isoformat())) & (F.col("sold_at") < ts_ntz(end.isoformat())))
    daily = lines.groupBy("sku", F.to_date("sold_at").alias("day")).agg(F.sum("units").alias("units"))
    skus = daily.select("sku").distinct()
    spine = skus.select("sku", F.explode(F.sequence(date_lit(start.isoformat()),
                                                    date_lit((end - timedelta(days=1)).isoformat()))).alias("day"))
    full = spine.join(daily, ["sku", "day"], "left").select("sku", F.coalesce("units", F.lit(0)).alias("units"))
    agg = full.groupBy("sku").agg(
        (F.sum("units") / F.lit(float(n_days))).alias("mean_daily"),
        F.percentile_approx("units", list(probs), accuracy).alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return agg.select("sku", "mean_daily", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def basket_reach(valid: DataFrame, bits: int = 14) -> DataFrame:
    """Approximate distinct baskets and SKUs per store and week.

    A sketch of 2 ** ``bits`` registers has a standard error of 0.8%, so an error of 5% is
    six of them. Each group keeps its sketch as one binary value, small while it has seen few values.
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(bits)))
    return (valid.withColumn("week_start", week_start("sold_at"))
            .groupBy("store_code", "week_start")
            .agg(distinct("receipt_id").alias("baskets"), distinct("sku").alias("skus"),
                 F.count(F.lit(1)).alias("lines")))


def top_skus_per_store(valid: DataFrame, year: int = 2025, k: int = 10) -> DataFrame:
    """The k best-selling SKUs per store by revenue in a year.

    Store x SKU totals are aggregated first, so the per-store window sees at
    most one row per SKU the store sold, however many lines a flagship has.
    """
    per = (valid.where((F.col("sold_at") >= ts_ntz(f"{year}-01-01")) & (F.col("sold_at") < ts_ntz(f"{year + 1}-01-01")))
           .groupBy("store_code", "sku")
           .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    w = Window.partitionBy("store_code").orderBy(F.col("revenue").desc(), F.col("sku").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("store_code", F.col("rank").cast("int").alias("rank"), "sku",
                    F.col("revenue").cast(MONEY28).alias("revenue"), F.col("units").cast("bigint").alias("units")))


def promotion_uplift(features: DataFrame) -> DataFrame:
    """Mean weekly units in promoted weeks against other weeks, per SKU."""
    p = F.col("promo_active")
    agg = features.groupBy("sku").agg(
        F.count(F.when(p, 1)).alias("promo_weeks"), F.count(F.when(~p, 1)).alias("other_weeks"),
        F.avg(F.when(p, F.col("units"))).alias("promo_units"),
        F.avg(F.when(~p, F.col("units"))).alias("base_units"))
    uplift = F.when((F.col("promo_weeks") > 0) & (F.col("other_weeks") > 0) & (F.col("base_units") != 0),
                    (F.col("promo_units") / F.col("base_units") - 1) * 100)
    return agg.where(F.col("promo_weeks") > 0).select(
        "sku", F.col("promo_weeks").cast("bigint").alias("promo_weeks"),
        F.col("other_weeks").cast("bigint").alias("other_weeks"), "promo_units", "base_units",
        uplift.alias("uplift_pct"))
