"""Space and range review: metrics per store cluster and product group,
SKU review flags, cluster totals, actions under four space strategies and
the resulting space proposals.

Facts (till lines, shelf counts) are aggregated to cluster x group or SKU
grain first; the store master (a fixed 240-row estate table) is broadcast to
attach each store's cluster. Strategy fan-outs are in-row ``inline`` over
fixed policy lists, and the per-cluster windows hold at most one row per
product group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, lookup, rnd, ts_ntz
from shelfwise.functions.policy import (BASELINE_DIVISORS, IMPACT_MEASURES, MISSION_RULES, PRODUCT_GROUPS,
                                        RANGE_ACTION_ORDER, RANGE_RATIONALE, REALLOCATION_BOUNDS,
                                        REALLOCATION_MEASURES, REALLOCATION_NOTES, REALLOCATION_RESPONSE,
                                        STRATEGIES)
from shelfwise.operators.common import checkpointed, global_position, severity_labels
from shelfwise.operators.masters import store_stock_current

MONEY28 = "decimal(28,2)"
STRATEGY_NAMES = [s[0] for s in STRATEGIES]


def group_ord(c: Column) -> Column:
    expr = None
    for i, g in enumerate(PRODUCT_GROUPS):
        expr = F.when(c == g, F.lit(i)) if expr is None else expr.when(c == g, F.lit(i))
    return expr


def store_clusters(stores: DataFrame) -> DataFrame:
    return F.broadcast(stores.select("store_code", F.col("store_format").alias("cluster")))


def year_lines(valid: DataFrame, year: int) -> DataFrame:
    return valid.where((F.col("sold_at") >= ts_ntz(f"{year}-01-01")) & (F.col("sold_at") < ts_ntz(f"{year + 1}-01-01")))


def _gp(c="revenue") -> Column:
    return F.when(F.col("cost").isNotNull(), F.col("revenue") - F.col("cost"))


def latest_stock(store_stock: DataFrame) -> DataFrame:
    return store_stock_current(store_stock).select("store_code", "sku", "usable")


def range_rows(clusters: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Cluster records holding parallel per-group arrays, turned into one row
    per cluster and product group.

    Expects ``cluster``, ``shares`` (struct of ``sales``, ``profit``,
    ``space`` arrays), ``productivity`` (struct of ``sales``, ``gp``
    arrays), ``relevance`` and ``cover_by_group`` arrays, aligned to the
    group list. The zip and explode run inside each row.
    """
    groups = groups or PRODUCT_GROUPS
    zipped = F.arrays_zip(F.array(*[F.lit(g) for g in groups]).alias("g"),
                          F.col("shares.sales").alias("s"), F.col("shares.profit").alias("p"),
                          F.col("shares.space").alias("sp"), F.col("productivity.sales").alias("ps"),
                          F.col("productivity.gp").alias("pg"), F.col("cover_by_group").alias("c"),
                          F.col("relevance").alias("r"))
    x = clusters.select("cluster", F.posexplode(zipped).alias("ord", "z"))
    return x.select("cluster", F.col("ord").cast("int").alias("ord"), F.col("z.g").alias("product_group"),
                    F.col("z.s").alias("sales_share"), F.col("z.p").alias("profit_share"),
                    F.col("z.sp").alias("space_share"), F.col("z.ps").alias("sales_per_metre"),
                    F.col("z.pg").alias("gp_per_metre"), F.col("z.c").alias("cover_weeks"),
                    F.col("z.r").alias("relevance"))


def range_facts(valid: DataFrame, products_current: DataFrame, stores: DataFrame, shelf_current: DataFrame,
                store_stock: DataFrame, year: int = 2025) -> DataFrame:
    """Sales, gp, units, metres and stock per cluster and product group."""
    clusters = store_clusters(stores)
    groups = products_current.select("sku", "product_group").where(F.col("product_group").isNotNull())
    lines = year_lines(valid, year).join(groups, "sku").join(clusters, "store_code")
    sales = lines.groupBy("cluster", "product_group").agg(
        F.sum("revenue").alias("sales"), F.sum(_gp()).alias("gp"), F.sum("units").alias("units"))
    space = (shelf_current.join(clusters, "store_code")
             .groupBy("cluster", "product_group")
             .agg(F.sum(F.coalesce("shelf_metres", F.lit(0.0))).alias("shelf_metres")))
    stock = (latest_stock(store_stock).join(groups, "sku").join(clusters, "store_code")
             .groupBy("cluster", "product_group").agg(F.sum("usable").alias("stock")))
    return (sales.join(space, ["cluster", "product_group"], "full")
            .join(stock, ["cluster", "product_group"], "left"))


def range_metrics(facts: DataFrame) -> DataFrame:
    """Shares within the cluster, productivity per metre and weeks of cover.

    Also carries the year's net ``units`` and the shelf ``stock`` behind the
    cover, which the cluster totals reuse.
    """
    w = Window.partitionBy("cluster")  # one row per product group in a cluster
    z = F.lit(0).cast(MONEY28)
    f = facts.select("cluster", "product_group",
                     F.coalesce("sales", z).cast(MONEY28).alias("sales"),
                     F.coalesce("gp", z).cast(MONEY28).alias("gp"),
                     F.coalesce("shelf_metres", F.lit(0.0)).alias("shelf_metres"),
                     F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("stock", F.lit(0)).alias("stock"))

    def share(c):
        total = F.sum(F.col(c).cast("double")).over(w)
        return F.when(total != 0, F.lit(100.0) * F.col(c).cast("double") / total)

    metres = F.col("shelf_metres")
    weekly = F.col("units") / F.lit(52.0)
    return f.select(
        "cluster", group_ord(F.col("product_group")).cast("int").alias("ord"), "product_group", "sales", "gp",
        "shelf_metres", share("sales").alias("sales_share"), share("gp").alias("profit_share"),
        share("shelf_metres").alias("space_share"),
        F.when(metres != 0, F.col("sales").cast("double") / metres).alias("sales_per_metre"),
        F.when(metres != 0, F.col("gp").cast("double") / metres).alias("gp_per_metre"),
        F.when(F.col("units") > 0, F.col("stock") / weekly).alias("cover_weeks"),
        F.col("units").cast("bigint").alias("units"), F.col("stock").cast("bigint").alias("stock"))


METRIC_COLUMNS = ["cluster", "ord", "product_group", "sales", "gp", "shelf_metres", "sales_share", "profit_share",
                  "space_share", "sales_per_metre", "gp_per_metre", "cover_weeks"]


def sku_review_flags(valid: DataFrame, products_current: DataFrame, store_stock: DataFrame, year: int = 2025,
                     slow_weeks: float = 12.0, low_share: float = 0.1, min_group: int = 10) -> DataFrame:
    """Slow, duplicate and low-profit flags per current SKU.

    Duplicates rank SKUs inside groups of identical attributes (small by
    nature). The low-profit percent rank within a product group, which may
    hold a large share of the catalogue, is computed from a distributed
    global order rather than a window over the whole group.
    """
    per = year_lines(valid, year).groupBy("sku").agg(
        F.sum("units").alias("_u"), F.sum("revenue").alias("_r"), F.sum(_gp()).alias("_g"))
    stock = latest_stock(store_stock).groupBy("sku").agg(F.sum("usable").alias("_s"))
    p = (products_current.select("sku", "brand", "category", "product_group", "size_ml", "variant")
         .join(per, "sku", "left").join(stock, "sku", "left"))
    z = F.lit(0).cast(MONEY28)
    p = p.select("sku", "brand", "category", "product_group", "size_ml", "variant",
                 F.coalesce("_u", F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce("_r", z).cast(MONEY28).alias("revenue"),
                 F.coalesce("_g", z).cast(MONEY28).alias("gp"),
                 F.coalesce("_s", F.lit(0)).cast("bigint").alias("stock"))
    slow = (F.col("stock") > 0) & ((F.col("units") <= 0) | (F.col("stock") / (F.col("units") / 52.0) >= slow_weeks))
    attrs = ["brand", "category", "product_group", "size_ml", "variant"]
    complete = F.lit(True)
    for a in attrs:
        complete = complete & F.col(a).isNotNull()
    # SKUs with a missing attribute may be many; each is a group of its own.
    dw = (Window.partitionBy(*attrs, F.when(~complete, F.col("sku")))
          .orderBy(F.col("revenue").desc(), F.col("sku").asc()))
    p = checkpointed(p.withColumn("duplicate", complete & (F.row_number().over(dw) > 1)))
    # Percent rank of gp within the product group, ties sharing the lowest rank.
    grouped = p.where(F.col("product_group").isNotNull())
    ranked = global_position(grouped, [F.col("product_group"), F.col("gp"), F.col("sku")], "_pos")
    firsts = ranked.groupBy("product_group").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ties = ranked.groupBy("product_group", "gp").agg(F.min("_pos").alias("_tie"))
    pr = (ranked.select("sku", "product_group", "gp", "_pos").join(F.broadcast(firsts), "product_group")
          .join(ties, ["product_group", "gp"])
          .select("sku", ((F.col("_n") >= min_group)
                          & (F.when(F.col("_n") > 1, (F.col("_tie") - F.col("_first")) / (F.col("_n") - 1))
                             .otherwise(0.0) < low_share)).alias("low")))
    out = p.join(pr, "sku", "left").withColumn("low", F.coalesce("low", F.lit(False)))
    out = out.withColumn("slow", slow)
    return out.select("sku", "product_group", "units", "revenue", "gp", "stock", "slow", "duplicate", "low",
                      (F.col("slow") | F.col("duplicate") | F.col("low")).alias("flagged"))


def cluster_rollup(metrics: DataFrame, flags: DataFrame, valid: DataFrame, products_current: DataFrame,
                   stores: DataFrame, store_stock: DataFrame, year: int = 2025) -> DataFrame:
    """Cluster totals: sales, gp, metres, cover, flagged SKUs sold and slow stock at cost."""
    totals = metrics.groupBy("cluster").agg(
        F.sum("sales").cast(MONEY28).alias("sales"), F.sum("gp").cast(MONEY28).alias("gp"),
        F.sum("shelf_metres").alias("shelf_metres"), F.sum("units").alias("_u"), F.sum("stock").alias("_s"))
    clusters = store_clusters(stores)
    flagged = flags.where("flagged").select("sku")
    sold = (year_lines(valid, year).join(clusters, "store_code").select("cluster", "sku").distinct()
            .join(flagged, "sku").groupBy("cluster").agg(F.count(F.lit(1)).alias("review")))
    slow_skus = flags.where("slow").select("sku").join(
        products_current.select("sku", F.coalesce("unit_cost", F.lit(0.0)).alias("_cost")), "sku")
    slow = (latest_stock(store_stock).join(clusters, "store_code").join(slow_skus, "sku")
            .groupBy("cluster").agg(F.sum(F.col("usable") * F.col("_cost")).alias("slow")))
    j = totals.join(sold, "cluster", "left").join(slow, "cluster", "left")
    return j.select("cluster", "sales", "gp", "shelf_metres",
                    F.when(F.col("_u") > 0, F.col("_s") / (F.col("_u") / 52.0)).alias("cover_weeks"),
                    F.coalesce("review", F.lit(0)).cast("bigint").alias("review"),
                    F.coalesce("slow", F.lit(0.0)).alias("slow"))


def store_mission_mix(valid: DataFrame, products_current: DataFrame, stores: DataFrame, year: int = 2025,
                      rules: dict | None = None) -> DataFrame:
    """Each mission's product-group sales mix against the estate's."""
    rules = rules or MISSION_RULES
    mission = None
    for fmt, m in rules.items():
        mission = F.when(F.col("store_format") == fmt, F.lit(m)) if mission is None else mission.when(
            F.col("store_format") == fmt, F.lit(m))
    missions = F.broadcast(stores.select("store_code", mission.alias("mission")))
    groups = products_current.select("sku", "product_group").where(F.col("product_group").isNotNull())
    per = (year_lines(valid, year).join(groups, "sku").join(missions, "store_code")
           .groupBy("mission", "product_group").agg(F.sum("revenue").cast(MONEY28).alias("revenue")))
    mission_w = Window.partitionBy("mission")  # one row per group in a mission
    group_w = Window.partitionBy("product_group")  # one row per mission for a group
    rev = F.col("revenue").cast("double")
    out = (per.withColumn("mix", F.lit(100.0) * rev / F.sum(rev).over(mission_w))
           .withColumn("_grp", F.sum(rev).over(group_w)))
    estate_total = F.sum(rev).over(Window.partitionBy())  # missions x groups: a fixed small table
    out = out.withColumn("estate_mix", F.lit(100.0) * F.col("_grp") / estate_total)
    # Stores without a mission are part of the estate, but get no rows.
    out = out.where(F.col("mission").isNotNull())
    return out.select("mission", "product_group", "revenue", "mix", "estate_mix",
                      F.when(F.col("estate_mix") != 0, F.lit(100.0) * F.col("mix") / F.col("estate_mix")).alias("mix_index"))


# ---------------------------------------------------------------- actions and proposals

def strategy_fan(df: DataFrame) -> DataFrame:
    return df.select("*", F.inline(F.array(*[
        F.struct(F.lit(n).alias("strategy"), F.lit(s).alias("m_sales"), F.lit(g).alias("m_gp"),
                 F.lit(c).alias("m_cover"), F.lit(r).alias("review_add"), F.lit(sl).alias("m_slow"),
                 F.lit(sh).alias("space_shift"))
        for n, s, g, c, r, sl, sh in STRATEGIES])))


def range_action(strategy: Column) -> Column:
    sales, profit, space, cover = (F.col("sales_share"), F.col("profit_share"), F.col("space_share"),
                                   F.col("cover_weeks"))
    return (F.when((strategy == "recovery") & (cover >= 9), F.lit("Review"))
            .when((strategy == "margin") & (profit - space >= 4), F.lit("Expand"))
            .when((strategy == "growth") & (sales - space >= 3), F.lit("Expand"))
            .when((cover >= 12) | ((sales < space) & (profit < space)), F.lit("Review"))
            .when((sales - space >= 4) | (profit - space >= 5), F.lit("Expand"))
            .when(space - sales >= 4, F.lit("Reduce"))
            .otherwise(F.lit("Retain")))


def range_actions(metrics: DataFrame) -> DataFrame:
    """Action and severity per cluster, strategy and product group."""
    f = strategy_fan(metrics)
    f = f.withColumn("action", range_action(F.col("strategy")))
    return severity_labels(f, "range")


ACTION_COLUMNS = ["cluster", "strategy", "ord", "product_group", "action", "severity"]


def range_rationale(actions: DataFrame) -> DataFrame:
    return actions.select("cluster", "strategy", "product_group", "action",
                          lookup("action", {k: v[0] for k, v in RANGE_RATIONALE.items()}).alias("reason"),
                          lookup("action", {k: v[1] for k, v in RANGE_RATIONALE.items()}).alias("risk"))


def range_worklist(actions: DataFrame, strategy: str = "balanced", action: str | None = None,
                   sort: str = "product_group", ascending: bool = True) -> DataFrame:
    a = actions.where(F.col("strategy") == strategy)
    if action is not None:
        a = a.where(F.col("action") == action)
    key = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    w = Window.partitionBy("cluster").orderBy(key, F.col("ord").asc())  # one row per group
    return a.select("cluster", F.row_number().over(w).cast("bigint").alias("pos"), "product_group", "sales_share",
                    "profit_share", "space_share", "sales_per_metre", "gp_per_metre", "cover_weeks", "action")


def range_priorities(actions: DataFrame, k: int = 4) -> DataFrame:
    prio = lookup("action", {a: i for i, a in enumerate(RANGE_ACTION_ORDER)})
    w = Window.partitionBy("cluster", "strategy").orderBy(prio, F.col("ord"))
    r = actions.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("cluster", "strategy", F.col("rank").cast("int").alias("rank"), "product_group", "action")


def range_comparison(metrics: DataFrame) -> DataFrame:
    measures = ["sales_share", "profit_share", "space_share", "sales_per_metre", "gp_per_metre"]
    return metrics.select("cluster", "product_group", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])))


def space_allocation(actions: DataFrame, anchor: str = "Core") -> DataFrame:
    """Proposed space after the action shift, as whole percentages summing to 100.

    The rounding gap goes to the anchor group (the lowest ord when the
    anchor is absent from a cluster).
    """
    shift = (F.when(F.col("action") == "Expand", F.col("space_shift") + 2)
             .when(F.col("action") == "Reduce", F.lit(-2)).when(F.col("action") == "Review", F.lit(-3))
             .otherwise(F.lit(0)))
    a = actions.withColumn("proposed", F.greatest(F.lit(2.0), F.coalesce("space_share", F.lit(0.0)) + shift))
    w = Window.partitionBy("cluster", "strategy")  # at most one row per group
    a = a.withColumn("_raw", rnd(F.col("proposed") / F.sum("proposed").over(w) * 100))
    a = a.withColumn("gap", (F.lit(100) - F.sum("_raw").over(w)).cast("bigint"))
    has_anchor = F.max((F.col("product_group") == anchor).cast("int")).over(w) == 1
    is_anchor = F.when(has_anchor, F.col("product_group") == anchor).otherwise(
        F.col("ord") == F.min("ord").over(w))
    a = a.withColumn("share", (F.col("_raw") + F.when(is_anchor, F.col("gap")).otherwise(0)).cast("bigint"))
    return a


def cluster_kpis(rollup: DataFrame) -> DataFrame:
    f = strategy_fan(rollup)
    sales = F.col("sales").cast("double") * F.col("m_sales")
    gp = F.col("gp").cast("double") * F.col("m_gp")
    metres = F.col("shelf_metres")
    return f.select("cluster", "strategy", sales.alias("sales"), gp.alias("gp"),
                    (F.col("cover_weeks") * F.col("m_cover")).alias("cover_weeks"),
                    (F.col("slow") * F.col("m_slow")).alias("slow"),
                    F.when(sales != 0, gp / sales * 100).alias("margin_pct"),
                    F.when(metres != 0, sales / metres).alias("sales_per_metre"),
                    F.when(metres != 0, gp / metres).alias("gp_per_metre"),
                    F.greatest(F.lit(0), F.col("review") + F.col("review_add")).cast("bigint").alias("review"))


def lead_recommendation(actions: DataFrame) -> DataFrame:
    pick = F.struct("ord", "product_group", "action")
    a = actions.groupBy("cluster", "strategy").agg(
        F.min(F.when(F.col("action") == "Expand", pick)).alias("_e"), F.min(pick).alias("_f"))
    chosen = F.coalesce("_e", "_f")
    return a.select("cluster", "strategy", chosen["product_group"].alias("product_group"),
                    chosen["action"].alias("action"), F.col("_e").isNull().alias("fallback"))


def baseline_impact(rollup: DataFrame, kpis: DataFrame, divisors: dict | None = None) -> DataFrame:
    d = divisors or BASELINE_DIVISORS
    r = rollup.select("cluster", (F.col("sales").cast("double") / d["sales"]).alias("b_sales"),
                      (F.col("gp").cast("double") / d["gp"]).alias("b_gp"),
                      (F.col("slow") / d["slow"]).alias("b_slow"), F.col("shelf_metres").alias("_m"))
    r = r.withColumn("b_spm", F.when(F.col("_m") != 0, F.col("b_sales") / F.col("_m")))
    j = kpis.join(r, "cluster")
    rows = [("sales", "b_sales", "sales"), ("gp", "b_gp", "gp"), ("sales_per_metre", "b_spm", "sales_per_metre"),
            ("slow", "b_slow", "slow")]
    long = j.select("cluster", "strategy", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(b).alias("baseline"), F.col(p).alias("proposed"))
        for m, b, p in rows])))
    return long.withColumn("change_pct", F.when(F.col("baseline") != 0,
                                                (F.col("proposed") / F.col("baseline") - 1) * 100))


def reallocation_response(strategy: Column, measure: Column, space_moved: float | Column,
                          skus_cut: float | Column) -> Column:
    """Percent change of a cluster measure for a space move, bounded on one side."""
    expr = None
    for m in REALLOCATION_MEASURES:
        kind, bound = REALLOCATION_BOUNDS[m]
        for s, (a, b, c) in REALLOCATION_RESPONSE[m].items():
            raw = F.lit(a) + F.lit(space_moved).cast("double") * b + F.lit(skus_cut).cast("double") * c
            val = F.least(raw, F.lit(bound)) if kind == "max" else F.greatest(raw, F.lit(bound))
            cond = (measure == m) & (strategy == s)
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def _current_measures() -> dict[str, Column]:
    metres = F.col("shelf_metres")
    return {"sales": F.col("sales").cast("double"), "gp": F.col("gp").cast("double"), "slow": F.col("slow"),
            "sales_per_metre": F.when(metres != 0, F.col("sales").cast("double") / metres),
            "gp_per_metre": F.when(metres != 0, F.col("gp").cast("double") / metres),
            "cover": F.col("cover_weeks")}


def reallocation_outcomes(rollup: DataFrame, space_moved: float = 8, skus_cut: float = 8) -> DataFrame:
    current = _current_measures()
    per = rollup.select("cluster", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), current[m].alias("current")) for m in REALLOCATION_MEASURES])))
    long = per.select("cluster", "measure", "current",
                      F.explode(F.array(*[F.lit(s) for s in STRATEGY_NAMES])).alias("strategy"))
    change = reallocation_response(F.col("strategy"), F.col("measure"), space_moved, skus_cut)
    return long.select("cluster", "strategy", "measure", "current", change.alias("change"),
                       (F.col("current") * (F.lit(1.0) + change / 100)).alias("proposed"))


def cluster_reallocation_impact(rollup: DataFrame, space_moved: float = 8, skus_cut: float = 8) -> DataFrame:
    """What a space move does to each cluster's headline measures, as an amount and in percent,
    with the strategy's note."""
    out = reallocation_outcomes(rollup, space_moved, skus_cut).where(F.col("measure").isin(*IMPACT_MEASURES))
    return out.select("cluster", "strategy", "measure", "current", "proposed",
                      (F.col("proposed") - F.col("current")).alias("difference"), "change",
                      lookup("strategy", REALLOCATION_NOTES).alias("note"))


def reallocation_grid(rollup: DataFrame, space_moved: Sequence[int] = range(0, 21, 4),
                      skus_cut: Sequence[int] = range(0, 21, 4)) -> DataFrame:
    """Sales and gross profit per cluster and strategy for every pair of lever values."""
    levers = F.array(*[F.struct(F.lit(m).alias("space_moved"), F.lit(c).alias("skus_cut"), F.lit(s).alias("strategy"))
                       for m in space_moved for c in skus_cut for s in STRATEGY_NAMES])
    fanned = rollup.select("cluster", "sales", "gp", F.inline(levers))

    def proposed(measure):
        change = reallocation_response(F.col("strategy"), F.lit(measure), F.col("space_moved"), F.col("skus_cut"))
        return (F.col(measure).cast("double") * (F.lit(1.0) + change / 100)).alias(measure)

    return fanned.select("cluster", "strategy", "space_moved", "skus_cut", proposed("sales"), proposed("gp"))


def reallocation_sweep(rollup: DataFrame, most_moved: int = 20, most_cut: int = 20) -> DataFrame:
    """All measures per cluster and strategy for every whole setting of both levers, from 0 up."""
    fanned = (rollup.select("cluster", *[c.alias(m) for m, c in _current_measures().items()],
                            F.explode(F.array(*[F.lit(s) for s in STRATEGY_NAMES])).alias("strategy"))
              .withColumn("space_moved", F.explode(F.sequence(F.lit(0), F.lit(most_moved))))
              .withColumn("skus_cut", F.explode(F.sequence(F.lit(0), F.lit(most_cut)))))

    def proposed(measure):
        change = reallocation_response(F.col("strategy"), F.lit(measure), F.col("space_moved"), F.col("skus_cut"))
        return (F.col(measure) * (F.lit(1.0) + change / 100)).alias(measure)

    return fanned.select("cluster", "strategy", "space_moved", "skus_cut",
                         *[proposed(m) for m in ("sales", "gp", "slow", "sales_per_metre", "gp_per_metre", "cover")])


def supplied_baseline_impact(rollup: DataFrame, kpis: DataFrame, baselines: DataFrame,
                             on_date: str = "2025-12-31") -> DataFrame:
    """Change of each cluster's proposed KPIs against the baselines supplied for it.

    The version in force on ``on_date`` holds, also where its amount is null:
    then there is no baseline and no change.
    """
    version = F.struct("valid_from", F.col("baseline").isNotNull().alias("known"), "baseline")
    in_force = (baselines.where(F.col("valid_from") <= date_lit(on_date))
                .groupBy(F.lower(F.trim("cluster")).alias("_key"))
                .agg(*[F.max(F.when(F.col("measure") == m, version)).alias(f"b_{m}") for m in ("sales", "gp", "slow")]))
    rows = (kpis.join(rollup.select("cluster", "shelf_metres"), "cluster")
            .withColumn("_key", F.lower(F.trim("cluster"))).join(in_force, "_key", "left"))
    baseline = {m: F.col(f"b_{m}.baseline") for m in ("sales", "gp", "slow")}
    baseline["sales_per_metre"] = F.when(F.col("shelf_metres") != 0, baseline["sales"] / F.col("shelf_metres"))
    long = rows.select("cluster", "strategy", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), baseline[m].alias("baseline"), F.col(m).alias("proposed"))
        for m in IMPACT_MEASURES])))
    return long.withColumn("change_pct", F.when(F.col("baseline") != 0,
                                                (F.col("proposed") / F.col("baseline") - 1) * 100))


def reallocation_impact(strategies: DataFrame, space_moved: float = 8, skus_cut: float = 8) -> DataFrame:
    """Headline changes of a space move per strategy: signed change, its size
    for charts, whether it reads as favourable, and the strategy's note.

    ``strategies`` holds a ``strategy`` column (the strategies to report).
    Slow stock and cover read as favourable whatever their sign, as the
    review page shows them.
    """
    long = strategies.select("strategy", F.explode(F.array(*[F.lit(m) for m in IMPACT_MEASURES])).alias("measure"))
    change = reallocation_response(F.col("strategy"), F.col("measure"), space_moved, skus_cut)
    return long.select("strategy", "measure", change.alias("change"), F.abs(change).alias("abs_change"),
                       ((change >= 0) | F.col("measure").isin("slow", "cover")).alias("favourable"),
                       lookup("strategy", REALLOCATION_NOTES).alias("note"))
