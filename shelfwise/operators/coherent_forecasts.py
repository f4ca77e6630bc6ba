"""Forecasts of SKUs, categories and the total that add up."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit
from shelfwise.operators import demand
from shelfwise.operators.common import checkpointed

LEVELS = ("sku", "category", "total")


def level_series(history: DataFrame, products_current: DataFrame) -> DataFrame:
    """(level, category, item, week_start, units): weekly units of every SKU, category and of all together."""
    h = history.join(products_current.select("sku", "category"), "sku")
    grouped = h.groupBy("category", "week_start").agg(F.sum("units").alias("units"))
    total = grouped.groupBy("week_start").agg(F.sum("units").alias("units"))
    return (h.select(F.lit("sku").alias("level"), "category", F.col("sku").alias("item"), "week_start", "units")
            .unionByName(grouped.select(F.lit("category").alias("level"), "category", F.col("category").alias("item"),
                                        "week_start", "units"))
            .unionByName(total.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("category"),
                                      F.lit("all").alias("item"), "week_start", "units")))


def base_forecasts(series: DataFrame, first_week: str = demand.HISTORY_END_WEEK, weeks: int = 13) -> DataFrame:
    """Each item's forecasts by its own best method, whatever its level; items without any are left out."""
    keyed = series.withColumn("sku", F.concat_ws("|", "level", "item"))
    chosen = demand.best_methods(demand.forecast_backtest(keyed))
    items = keyed.select("sku", "level", "category", "item").distinct()
    return (demand.weekly_forecasts(keyed, chosen, first_week, weeks).where(F.col("forecast").isNotNull())
            .join(items, "sku").select("level", "category", "item", "week_start", F.col("forecast").alias("base")))


def _prices(week: dict, groups: dict) -> dict:
    """How much each category's SKUs must give way per unit of weight, if those above zero stay there.

    ``groups`` has per category the sum of bases and weights of those SKUs, and ``week`` the bases of categories and total.
    """
    pull, slope = -week[None], week[None] + 1
    for category, (bases, weights) in groups.items():
        own = week[category] + 1
        pull += bases - weights * (bases - week[category]) / (own + weights)
        slope += weights * own / (own + weights)
    total = pull / slope
    return {c: (bases - week[c] + (week[c] + 1) * total) / (week[c] + 1 + weights) for c, (bases, weights) in groups.items()}


def coherent_forecasts(bases: DataFrame) -> DataFrame:
    """``bases`` with ``forecast``: SKUs sum to their category and categories to the total, and nothing is negative.

    Of all such values these have the least sum of (forecast - base) ** 2 / (base + 1). In them all SKUs of
    a category move by the same share of their weight base + 1, down to zero at most. Which SKUs end at
    zero decides that share, and it decides which do; a few rounds settle both.
    Each round sums up the SKUs per category and week, so only those sums reach the driver.
    """
    rows = checkpointed(bases)
    skus = rows.where(F.col("level") == "sku")
    tops: dict = {}
    for r in rows.where(F.col("level") != "sku").collect():  # categories are few
        tops.setdefault(r.week_start, {})[r.category] = r.base
    spark = rows.sparkSession
    price, before = {(w, c): -math.inf for w, week in tops.items() for c in week if c is not None}, None
    while True:
        table = F.broadcast(spark.createDataFrame([(*k, float(v)) for k, v in price.items()],
                                                  "week_start date, category string, price double"))
        priced = skus.join(table, ["week_start", "category"])
        stays = F.col("base") > (F.col("base") + 1) * F.col("price")
        sums = {(r.week_start, r.category): (r.bases or 0.0, r.weights or 0.0, r.n) for r in priced.groupBy("week_start", "category").agg(
            F.sum(F.when(stays, F.col("base"))).alias("bases"), F.sum(F.when(stays, F.col("base") + 1)).alias("weights"),
            F.count(F.when(stays, 1)).alias("n")).collect()}
        if before == {k: n for k, (*_, n) in sums.items()}:
            break
        before = {k: n for k, (*_, n) in sums.items()}
        price = {(w, c): p for w, week in tops.items() for c, p in _prices(
            week, {c: v[:2] for (w2, c), v in sums.items() if w2 == w}).items()}
    found = priced.withColumn("forecast", F.greatest(F.col("base") - (F.col("base") + 1) * F.col("price"), F.lit(0.0)))
    found = found.select("level", "category", "item", "week_start", "base", "forecast")
    per_category = found.groupBy("category", "week_start").agg(F.sum("forecast").alias("forecast"))
    total = per_category.groupBy("week_start").agg(F.sum("forecast").alias("forecast"))
    upper = rows.where(F.col("level") == "category").join(per_category, ["category", "week_start"])
    top = rows.where(F.col("level") == "total").join(total, "week_start")
    return found.unionByName(upper.select(*found.columns)).unionByName(top.select(*found.columns))


def level_errors(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per level the sum of absolute errors in percent of demand, before and after the forecasts were made to add up."""
    actual = series.select("level", "item", "week_start", "units")
    joined = forecasts.join(actual, ["level", "item", "week_start"])
    error = lambda c: F.try_divide(100.0 * F.sum(F.abs(F.col(c) - F.col("units"))), F.sum(F.abs("units")))
    return joined.groupBy("level").agg(error("base").alias("error_before_pct"), error("forecast").alias("error_after_pct"))


def holdout_errors(series: DataFrame) -> DataFrame:
    """``level_errors`` on the holdout weeks, forecast from the weeks before. Methods were chosen on the same weeks, so
    both columns flatter; their difference does not."""
    start = demand.HOLDOUT_START
    known = series.where(F.col("week_start") < date_lit(demand.HISTORY_END_WEEK))
    return level_errors(known, coherent_forecasts(base_forecasts(known, start, demand.HOLDOUT_WEEKS)))
