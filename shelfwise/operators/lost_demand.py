"""Demand that empty shelves hid.

A week in which a store ran out of a SKU shows what was sold, not what was
wanted: demand was at least that. Per store and SKU, weekly demand is taken as
Poisson with one mean, the likeliest one given the whole weeks and the lower
bounds of the short ones. A short week then counts with the demand expected
above its bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, std_code, week_start
from shelfwise.operators.demand import SERIES_END_WEEK

WINDOW_WEEKS = 12


def surplus_ratio(bound: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """P(demand >= bound) / P(demand = bound) of a Poisson demand.

    Demand expected at or above the bound is mean + bound / ratio.
    """
    total, term, step = np.ones(len(bound)), np.ones(len(bound)), 0
    with np.errstate(over="ignore", invalid="ignore"):
        while len(term) and (term > 1e-17 * total).any() and np.isfinite(total).any():
            step += 1
            term = term * mean / (bound + step)
            total = total + term
    return np.where(np.isnan(total), np.inf, total)


def likeliest_means(whole_weeks: np.ndarray, whole_units: np.ndarray, bounds: list[np.ndarray]) -> np.ndarray:
    """The mean weekly demand of each series, from its whole weeks, their units and the bounds of its short weeks.

    At the likeliest mean, whole_weeks * mean = whole_units + sum of bound / ratio. The right
    side falls as the mean grows, so halving an interval finds it. Bounds of 0
    say nothing. Series need a whole week.
    """
    owner = np.repeat(np.arange(len(bounds)), [len(b) for b in bounds])
    bound = np.concatenate([*bounds, np.zeros(0)]).astype(float)
    owner, bound = owner[bound > 0], bound[bound > 0]
    low = whole_units / whole_weeks
    high = low + np.bincount(owner, bound, len(bounds)) / whole_weeks
    for _ in range(60 if len(bound) else 0):
        middle = (low + high) / 2
        pulled = whole_units + np.bincount(owner, bound / surplus_ratio(bound, middle[owner]), len(bounds))
        low, high = np.where(pulled > whole_weeks * middle, middle, low), np.where(pulled > whole_weeks * middle, high, middle)
    return (low + high) / 2


def short_weeks(store_stock: DataFrame) -> DataFrame:
    """(store_code, sku, week_start) of the weeks in which a shelf count found nothing."""
    return (store_stock.where(F.col("on_hand") <= 0)
            .select(std_code("store_code").alias("store_code"), std_code("sku").alias("sku"),
                    week_start("counted_at").alias("week_start")).distinct())


def hidden_demand(valid: DataFrame, store_stock: DataFrame, end_week: str = SERIES_END_WEEK,
                  tasks: int | None = None) -> DataFrame:
    """(sku, week_start, short_stores, hidden): in how many stores a week was short and how
    much more was wanted there than sold.

    A series runs from the first valid line of its store and SKU to
    ``end_week``. Empty weeks need no rows: their number follows from the first week.
    Only short weeks, at most one per calendar week, are brought together per store and SKU.
    With ``tasks``, SKUs are dealt out over that many tasks.
    """
    pair = ["store_code", "sku"]
    end = date_lit(end_week)
    sold = (valid.withColumn("week_start", week_start("sold_at")).where(F.col("week_start") <= end)
            .groupBy(*pair, "week_start").agg(F.sum("units").alias("units")))
    short = short_weeks(store_stock).where(F.col("week_start") <= end).withColumn("short", F.lit(True))
    weekly = sold.unionByName(short, allowMissingColumns=True)
    if tasks:
        weekly = weekly.repartition(tasks, "sku")
    wanted = F.greatest(F.coalesce("units", F.lit(0)), F.lit(0))
    series = (weekly.groupBy(*pair, "week_start").agg(F.sum("units").alias("units"), F.max("short").alias("short"))
              .groupBy(*pair).agg(
                  F.min(F.when(F.col("units").isNotNull(), F.col("week_start"))).alias("first"),
                  F.sum(F.when(F.col("short").isNull(), wanted).otherwise(0)).alias("whole_units"),
                  F.collect_list(F.when(F.col("short"), F.struct(
                      "week_start", F.coalesce("units", F.lit(0)).alias("units")))).alias("shorts"))
              .withColumn("shorts", F.filter("shorts", lambda s: s["week_start"] >= F.col("first")))
              .where(F.size("shorts") > 0))
    weeks = (F.datediff(end, "first") / 7 + 1).cast("bigint")
    series = series.withColumn("whole_weeks", weeks - F.size("shorts"))

    @F.pandas_udf("array<double>")
    def extra(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for whole_weeks, whole_units, units in batches:
            known = whole_weeks.to_numpy() > 0
            bounds = [np.maximum(u, 0).astype(float) for u in units]
            means = np.zeros(len(units))
            means[known] = likeliest_means(whole_weeks.to_numpy()[known], whole_units.to_numpy()[known],
                                           [b for b, k in zip(bounds, known, strict=True) if k])
            yield pd.Series([m + b / surplus_ratio(b, np.full(len(b), m)) - u if k else np.zeros(len(b))
                             for m, b, u, k in zip(means, bounds, units, known, strict=True)])

    found = series.select(F.inline(F.arrays_zip(
        F.col("shorts.week_start").alias("week_start"),
        extra("whole_weeks", "whole_units", F.col("shorts.units")).alias("hidden"))), "sku")
    return found.groupBy("sku", "week_start").agg(F.count(F.lit(1)).alias("short_stores"), F.sum("hidden").alias("hidden"))


def corrected_history(history: DataFrame, hidden: DataFrame, end_week: str = SERIES_END_WEEK) -> DataFrame:
    """The weekly history per SKU with ``demand``: units sold and what short stores would have sold besides."""
    # Joined by SKU alone, as the history is dealt out; a SKU has at most one entry per calendar week.
    weeks = hidden.groupBy("sku").agg(F.map_from_entries(F.collect_list(
        F.struct("week_start", F.struct("short_stores", "hidden")))).alias("_weeks"))
    rows = (history.where(F.col("week_start") <= date_lit(end_week)).join(weeks, "sku", "left")
            .withColumn("_week", F.col("_weeks")[F.col("week_start")]))
    return rows.select("sku", "week_start", "units", F.coalesce("_week.short_stores", F.lit(0)).cast("bigint").alias("short_stores"),
                       (F.col("units") + F.coalesce("_week.hidden", F.lit(0.0))).alias("demand"))


def corrected_inventory(inventory: DataFrame, corrected: DataFrame, end_week: str = SERIES_END_WEEK) -> DataFrame:
    """The SKU inventory with daily demand raised by what the last twelve whole weeks hid,
    for a replenishment plan that does not mistake sold-out SKUs for unwanted ones."""
    recent = corrected.where(F.col("week_start") > F.date_sub(date_lit(end_week), 7 * WINDOW_WEEKS))
    extra = recent.groupBy("sku").agg((F.sum(F.col("demand") - F.col("units")) / (7.0 * WINDOW_WEEKS)).alias("_extra"))
    return (inventory.join(extra, "sku", "left")
            .withColumn("daily", F.col("daily") + F.coalesce("_extra", F.lit(0.0))).drop("_extra"))
