"""SKU inventory, replenishment plan and the views derived from it.

The plan is a pure projection over one row per SKU (no shuffle); the views
are small aggregates or windows over the plan. Scenario parameters enter
either as literals or, for the all-controls grid, as columns produced by a
fixed in-task fan-out, so one code path serves both.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import lookup, micros_between, rnd, ts_ntz
from shelfwise.operators.common import global_position, severity_label, sort_keys
from shelfwise.functions.policy import (ACTION_REASONS, ACTIONS, HORIZONS, LEAD_TIMES, LEGACY_HORIZON, RISKS,
                                        SCENARIO_ERROR_ADD, SCENARIO_FACTOR, SCENARIOS, SERVICE_Z)

DEFAULT_AS_OF = "2026-01-01 00:00:00"
WINDOW_DAYS = 84
BUCKETS = 12

PLAN_COLUMNS = ["sku", "category", "stock", "daily", "error", "error_pct", "forecast", "lead_demand",
                "safety", "reorder_point", "order_qty", "cover_days", "risk", "action"]


def _as_of_text(as_of: str) -> tuple[str, str]:
    t = datetime.fromisoformat(as_of)
    return t.isoformat(sep=" "), (t - timedelta(days=WINDOW_DAYS)).isoformat(sep=" ")


def demand_window_stats(valid: DataFrame, by: list[str], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean daily units and bucket-to-bucket demand error over the 84 days before ``as_of``.

    The window is cut into twelve 7-day buckets counted back from ``as_of``.
    All twelve bucket totals come out of one aggregate as conditional sums,
    so the error needs no second pass and no per-SKU sort.
    """
    end, start = _as_of_text(as_of)
    lines = valid.where((F.col("sold_at") >= ts_ntz(start)) & (F.col("sold_at") < ts_ntz(end)))
    bucket_us = (WINDOW_DAYS // BUCKETS) * 86400 * 1_000_000
    # A sale on a bucket's first instant belongs to it, and the window's end to none.
    b = F.floor((micros_between("sold_at", ts_ntz(end)) - 1) / F.lit(bucket_us))
    lines = lines.withColumn("_b", b)
    agg = lines.groupBy(*by).agg(
        F.sum("units").alias("_total"),
        *[F.sum(F.when(F.col("_b") == i, F.col("units"))).alias(f"_b{i}") for i in range(BUCKETS)])
    m = F.col("_total") / F.lit(float(BUCKETS))
    dev = sum((F.abs(F.coalesce(F.col(f"_b{i}"), F.lit(0)) - m) / m) for i in range(BUCKETS))
    error = F.when(m > 0, dev / F.lit(float(BUCKETS))).otherwise(F.lit(0.0))
    daily = F.greatest(F.col("_total") / F.lit(float(WINDOW_DAYS)), F.lit(0.0))
    return agg.select(*by, daily.alias("daily"), error.alias("error"))


def sku_demand_profile(valid: DataFrame, products_current: DataFrame, aligned_before: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The SKU inventory: one row per current product with daily demand, error and stock.

    ``aligned_before`` is the stock feed aligned just before ``as_of``.
    SKUs without sales get daily 0 and error 0; without stock, stock 0.
    """
    stats = demand_window_stats(valid, ["sku"], as_of)
    stock = (aligned_before.where((F.col("system") == "WMS") & (F.col("status") == "Sellable"))
             .groupBy("sku").agg(F.sum("units").alias("_stock")))
    j = (products_current.select("sku", "product", "category")
         .join(stats, "sku", "left").join(stock, "sku", "left"))
    return j.select("sku", "product", "category",
                    F.coalesce("_stock", F.lit(0)).cast("bigint").alias("stock"),
                    F.coalesce("daily", F.lit(0.0)).alias("daily"),
                    F.coalesce("error", F.lit(0.0)).alias("error"))


def _as_column(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def plan_columns(factor, error_add, horizon, z, lead) -> dict[str, Column]:
    """The replenishment rules as column expressions over stock, daily and error.

    Arguments are literals or columns. Rounding is half-up (rnd); the
    formulas keep the business order of operations.
    """
    factor, error_add, horizon, z, lead = map(_as_column, (factor, error_add, horizon, z, lead))
    stock, daily, error = F.col("stock"), F.col("daily"), F.col("error")
    adj = daily * factor
    forecast = rnd(adj * horizon)
    lead_demand = rnd(adj * lead)
    safety = rnd(adj * error * z * F.sqrt(lead.cast("double")))
    reorder = lead_demand + safety
    order = F.greatest(F.lit(0).cast("bigint"), forecast + safety - stock)
    cover = F.when(adj != 0, F.greatest(F.lit(0).cast("bigint"), rnd(stock / adj)))
    endless = (adj == 0) & (stock > 0)
    risk = (F.when(stock < reorder, F.lit("High"))
            .when(endless | (cover > F.lit(1.5) * horizon), F.lit("Excess"))
            .otherwise(F.lit("Controlled")))
    action = (F.when(risk == "High", F.lit("Reorder"))
              .when(risk == "Excess", F.lit("Reduce future purchases"))
              .when(error > 0.2, F.lit("Review forecast"))
              .when(cover < F.lit(2) * lead, F.lit("Monitor"))
              .otherwise(F.lit("Hold")))
    return {"error_pct": (error + error_add) * 100, "forecast": forecast, "lead_demand": lead_demand,
            "safety": safety, "reorder_point": reorder, "order_qty": order, "cover_days": cover,
            "risk": risk, "action": action}


def replenishment_plan(inventory: DataFrame, category: str | None = None, scenario: str = "base",
                       horizon: int = 30, service: int = 95, lead: int = 7) -> DataFrame:
    """Per-SKU forecast, safety stock, reorder point, order, cover, risk and action.

    ``category`` None keeps every SKU. A pure projection: no shuffle.
    """
    inv = inventory if category is None else inventory.where(F.col("category") == category)
    exprs = plan_columns(SCENARIO_FACTOR[scenario], SCENARIO_ERROR_ADD[scenario], horizon,
                         SERVICE_Z[service], lead)
    return inv.select("sku", "category", "stock", "daily", "error",
                      *[e.alias(n) for n, e in exprs.items()])


def kpi_aggregates() -> list[Column]:
    return [F.coalesce(F.sum("safety"), F.lit(0)).cast("bigint").alias("total_safety"),
            F.coalesce(F.sum("order_qty"), F.lit(0)).cast("bigint").alias("total_order"),
            F.coalesce(F.sum(F.when(F.col("risk") == "Excess",
                                    F.greatest(F.lit(0), F.col("stock") - F.col("forecast")))),
                       F.lit(0)).cast("bigint").alias("excess_units"),
            F.count(F.when(F.col("risk") == "High", 1)).cast("bigint").alias("high_risk"),
            rnd(F.avg("cover_days")).cast("bigint").alias("mean_cover"),
            F.count(F.lit(1)).cast("bigint").alias("skus")]


def replenishment_kpis(plan: DataFrame) -> DataFrame:
    """Totals per category and for all SKUs (category ``all``, also of an empty plan)."""
    total = plan.agg(*kpi_aggregates()).withColumn("category", F.lit("all"))
    return plan.groupBy("category").agg(*kpi_aggregates()).unionByName(total)


def stock_targets(plan: DataFrame) -> DataFrame:
    """Stock beside reorder point and stock after the order, with a short label."""
    return plan.select("sku", F.regexp_replace("sku", "^[A-Z]+-", "").alias("short_label"), "stock",
                       "reorder_point", (F.col("stock") + F.col("order_qty")).alias("target"))


def risk_distribution(plan: DataFrame) -> DataFrame:
    """SKU count per risk level per category and overall, zeros and an empty plan included."""
    per_risk = [F.count(F.when(F.col("risk") == r, 1)).alias(f"_r{i}") for i, r in enumerate(RISKS)]
    total = plan.agg(*per_risk).withColumn("category", F.lit("all"))
    counts = plan.groupBy("category").agg(*per_risk).unionByName(total)
    return counts.select("category", F.inline(F.array(*[
        F.struct(F.lit(r).alias("risk"), F.col(f"_r{i}").cast("bigint").alias("skus"))
        for i, r in enumerate(RISKS)])))


def replenishment_highlights(plan: DataFrame) -> DataFrame:
    """First High SKU, first Hold SKU (else the first SKU) and first Excess SKU.

    "First" is the smallest SKU code; each pick is a ``min`` of a struct, a
    single global aggregate with partial aggregation.
    """
    def first(cond=None):
        s = F.struct("sku", "risk", "action")
        return F.min(s if cond is None else F.when(cond, s))

    a = plan.agg(first(F.col("risk") == "High").alias("high"),
                 first(F.col("action") == "Hold").alias("hold"), first().alias("any"),
                 first(F.col("risk") == "Excess").alias("excess"))
    stable = F.coalesce(F.col("hold"), F.col("any"))
    rows = F.array(
        F.struct(F.lit("high").alias("kind"), F.col("high.sku").alias("sku"), F.col("high.risk").alias("risk"),
                 F.col("high.action").alias("action"), F.lit(False).alias("fallback")),
        F.struct(F.lit("stable").alias("kind"), stable["sku"].alias("sku"), stable["risk"].alias("risk"),
                 stable["action"].alias("action"), F.col("hold").isNull().alias("fallback")),
        F.struct(F.lit("excess").alias("kind"), F.col("excess.sku").alias("sku"),
                 F.col("excess.risk").alias("risk"), F.col("excess.action").alias("action"),
                 F.col("excess").isNull().alias("fallback")))
    return a.select(F.inline(rows))


def replenishment_worklist(plan: DataFrame, action: str | None = None, sort: str = "sku",
                           ascending: bool = True) -> DataFrame:
    """The plan as an ordered worklist; ``pos`` is the 1-based sort position."""
    p = plan if action is None else plan.where(F.col("action") == action)
    ranked = global_position(p, sort_keys(sort, ascending, ["sku"]))
    return ranked.select("pos", "sku", "category", "stock", "order_qty", "cover_days", "risk", "action",
                         severity_label("replenishment").alias("severity"))


def worklist_match_counts(plan: DataFrame) -> DataFrame:
    """Rows shown and in total for each action filter, zeros included."""
    a = plan.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count(F.when(F.col("action") == x, 1)).alias(f"_a{i}") for i, x in enumerate(ACTIONS)])
    rows = [F.struct(F.lit("all").alias("action_filter"), F.col("total").alias("shown"))]
    rows += [F.struct(F.lit(x).alias("action_filter"), F.col(f"_a{i}").alias("shown")) for i, x in enumerate(ACTIONS)]
    return a.select(F.inline(F.array(*rows)), "total").select(
        "action_filter", F.col("shown").cast("bigint").alias("shown"), F.col("total").cast("bigint").alias("total"))


def order_urgency(plan: DataFrame) -> DataFrame:
    """Legacy urgency per SKU and horizon from a scaled base forecast."""
    fanned = plan.select("sku", "forecast", "safety", "stock", F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(v[1]).alias("factor")) for h, v in LEGACY_HORIZON.items()])))
    fc = rnd(F.col("forecast") * F.col("factor"))
    units = F.greatest(F.lit(0).cast("bigint"), fc + F.col("safety") - F.col("stock"))
    urgency = F.when(units > 150, "Order now").when(units > 0, "Review").otherwise("Healthy")
    return fanned.select("sku", F.col("horizon").cast("int").alias("horizon"), fc.cast("bigint").alias("forecast"),
                         units.cast("bigint").alias("order_units"), urgency.alias("urgency"))


def scenario_grid(inventory: DataFrame, categories: DataFrame) -> DataFrame:
    """Replenishment KPIs for every combination of the planning controls.

    Each SKU row is fanned out in-task over the 108 parameter points and its
    two category keys (its own and ``all``); the KPIs are then one aggregate
    with map-side combine, keyed by the grid point (972 keys for 8
    categories). Grid points with no SKU come from a fixed grid joined on
    the left.
    """
    params = [F.struct(F.lit(h).alias("horizon"), F.lit(s).alias("service"), F.lit(z).alias("z"),
                       F.lit(lt).alias("lead"), F.lit(n).alias("scenario"), F.lit(f).alias("factor"),
                       F.lit(e).alias("error_add"))
              for h in HORIZONS for s, z in SERVICE_Z.items() for lt in LEAD_TIMES for n, f, e, _ in SCENARIOS]
    fanned = (inventory
              .select("stock", "daily", "error",
                      F.explode(F.array(F.lit("all"), F.col("category"))).alias("category"))
              .select("*", F.inline(F.array(*params))))
    exprs = plan_columns(F.col("factor"), F.col("error_add"), F.col("horizon"), F.col("z"), F.col("lead"))
    planned = fanned.select("category", "horizon", "service", "lead", "scenario", "stock",
                            *[exprs[n].alias(n) for n in ("forecast", "safety", "order_qty", "cover_days", "risk")])
    keys = ["category", "horizon", "service", "lead", "scenario"]
    kpis = planned.groupBy(*keys).agg(*kpi_aggregates())
    grid = (categories.select("category").union(categories.sparkSession.range(1).select(F.lit("all").alias("category")))
            .distinct()
            .select("category", F.inline(F.array(*[
                F.struct(F.lit(h).alias("horizon"), F.lit(s).alias("service"), F.lit(lt).alias("lead"),
                         F.lit(n).alias("scenario"))
                for h in HORIZONS for s in SERVICE_Z for lt in LEAD_TIMES for n, _, _, _ in SCENARIOS]))))
    j = grid.join(kpis, keys, "left")
    zero = F.lit(0).cast("bigint")
    return j.select("category", F.col("horizon").cast("int").alias("horizon"),
                    F.col("service").cast("int").alias("service"), F.col("lead").cast("int").alias("lead"),
                    "scenario",
                    *[F.coalesce(c, zero).alias(c) for c in ("total_safety", "total_order", "excess_units",
                                                              "high_risk")],
                    "mean_cover", F.coalesce("skus", zero).alias("skus"))


def horizon_scaled_kpis(accuracy: DataFrame, cat_demand: DataFrame, kpis: DataFrame) -> DataFrame:
    """Legacy horizon view over category MAPE, base demand, risk and order totals."""
    mape = accuracy.where((F.col("scenario") == "base") & (F.col("horizon") == 30)).select("category", "mape")
    dem = cat_demand.where((F.col("scenario") == "base") & (F.col("horizon") == 30)).select("category", "base_demand")
    k = kpis.select("category", "high_risk", "total_order")
    j = dem.join(mape, "category", "left").join(k, "category", "left")
    fanned = j.select("*", F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.lit(v[1]).alias("f"), F.lit(v[2]).alias("mape_add"),
                 F.lit(v[3]).alias("risk_mult"), F.lit(v[4]).alias("order_mult"))
        for h, v in LEGACY_HORIZON.items()])))
    return fanned.select(
        "category", F.col("horizon").cast("int").alias("horizon"),
        (F.col("mape") + F.col("mape_add")).alias("mape"),
        rnd(F.col("base_demand") * F.col("f")).cast("bigint").alias("demand"),
        rnd(F.col("high_risk") * F.col("risk_mult")).cast("bigint").alias("risk"),
        rnd(F.col("total_order") * F.col("order_mult")).cast("bigint").alias("order_units"))


def money_text(amount) -> Column:
    """Whole currency with the RM prefix and thousands separators; a negative
    amount gets U+2212 before the prefix."""
    a = F.col(amount) if isinstance(amount, str) else amount
    body = F.concat(F.lit("RM"), F.format_number(F.abs(a), 0))
    return F.when(a < 0, F.concat(F.lit("−"), body)).otherwise(body)


def report_text(plan: DataFrame, products_current: DataFrame) -> DataFrame:
    """The plan with numbers formatted as text for business users."""
    j = plan.join(products_current.select("sku", "unit_cost"), "sku", "left")
    err = F.col("error") * 100
    err_text = F.concat(F.when(err > 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.1f", err), F.lit("%"))
    exposure = rnd(F.col("stock") * F.col("unit_cost"))
    return j.select("sku", F.format_number("stock", 0).alias("stock_text"),
                    F.format_number("order_qty", 0).alias("order_text"),
                    F.concat(rnd(F.col("safety") / 1000).cast("string"), F.lit("K")).alias("safety_k"),
                    err_text.alias("error_text"), money_text(exposure).alias("exposure_text"), "risk", "action")


def plan_by_dc(valid: DataFrame, stores: DataFrame, products_current: DataFrame,
               aligned_before: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The replenishment plan per SKU and distribution centre.

    Demand comes from the lines of the stores each centre serves (the store
    master is a fixed 240-row table, broadcast); stock is the centre's own
    aligned WMS Sellable position.
    """
    dc_of = F.broadcast(stores.select(F.upper(F.trim("store_code")).alias("store_code"), F.col("dc_code").alias("dc")))
    lines = valid.join(dc_of, "store_code")
    stats = demand_window_stats(lines, ["sku", "dc"], as_of)
    stock = (aligned_before.where((F.col("system") == "WMS") & (F.col("status") == "Sellable"))
             .groupBy("sku", F.col("warehouse").alias("dc")).agg(F.sum("units").alias("_stock")))
    j = (stats.join(stock, ["sku", "dc"], "full")
         .join(products_current.select("sku"), "sku", "left_semi"))
    inv = j.select("sku", "dc", F.coalesce("_stock", F.lit(0)).cast("bigint").alias("stock"),
                   F.coalesce("daily", F.lit(0.0)).alias("daily"), F.coalesce("error", F.lit(0.0)).alias("error"),
                   F.col("daily").isNotNull().alias("_sold"))
    inv = inv.where(F.col("_sold") | (F.col("stock") > 0))
    exprs = plan_columns(1.0, 0.0, 30, SERVICE_Z[95], 7)
    return inv.select("sku", "dc", "stock", "daily", "error",
                      *[exprs[n].alias(n) for n in ("forecast", "safety", "reorder_point", "order_qty",
                                                    "cover_days", "risk", "action")])


def plan_with_own_lead_times(inventory: DataFrame, products_current: DataFrame, default_lead: int = 7,
                             scenario: str = "base", horizon: int = 30, service: int = 95) -> DataFrame:
    """The plan with each SKU's own supplier lead time (``lead_days`` of the
    current product; ``default_lead`` when unknown) instead of one lead time
    for the whole catalogue."""
    lead = F.coalesce(F.col("lead_days"), F.lit(default_lead))
    inv = inventory.join(products_current.select("sku", "lead_days"), "sku", "left").withColumn("lead", lead)
    exprs = plan_columns(SCENARIO_FACTOR[scenario], SCENARIO_ERROR_ADD[scenario], horizon, SERVICE_Z[service],
                         F.col("lead"))
    return inv.select("sku", "category", F.col("lead").cast("int").alias("lead_days"), "stock", "daily", "error",
                      *[exprs[n].alias(n) for n in ("forecast", "lead_demand", "safety", "reorder_point", "order_qty",
                                                    "cover_days", "risk", "action")])


def action_reasons(plan: DataFrame) -> DataFrame:
    """The plan's action per SKU, with the figures that led to it and the reason in words."""
    return plan.select("sku", "category", "action", "stock", "reorder_point", "cover_days", "error_pct",
                       lookup("action", ACTION_REASONS).alias("reason"))
