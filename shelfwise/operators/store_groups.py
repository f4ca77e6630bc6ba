"""Comparing stores with each other: after a change of shelf space, and by what their customers buy.

All tables here are at the grain of store, product group and day, so their size follows
the store master and the calendar, not the till lines.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit, std_code, week_start
from shelfwise.functions.policy import PRODUCT_GROUPS
from shelfwise.operators.assortment import store_clusters, year_lines
from shelfwise.operators.common import checkpointed
from shelfwise.operators.masters import canonical_group

MONEY28 = "decimal(28,2)"
GROUP_KEY = ["store_code", "product_group"]


def space_change_effect(valid: DataFrame, products_current: DataFrame, stores: DataFrame, shelf_space: DataFrame,
                        first: str = "2024-04-01", last: str = "2025-10-02", days: int = 91) -> DataFrame:
    """Sales growth of a product group after its shelf space changed, against stores of the
    same format that left theirs alone in the ``days`` before and after."""
    versions = (shelf_space.withColumn("product_group", canonical_group(F.col("product_group")))
                .where(F.col("product_group").isNotNull())
                .groupBy(*GROUP_KEY, F.col("valid_from").alias("day")).agg(F.max("shelf_metres").alias("metres_after"))
                .withColumn("metres_before", F.lag("metres_after").over(Window.partitionBy(*GROUP_KEY).orderBy("day")))
                .join(store_clusters(stores), "store_code"))
    changes = versions.where((F.col("metres_before") != F.col("metres_after"))
                             & F.col("day").between(date_lit(first), date_lit(last)))
    # Each day of change is looked at in all stores of the format that carry the group.
    looks = (versions.select(*GROUP_KEY, "cluster").distinct()
             .join(changes.select("cluster", "product_group", "day").distinct(), ["cluster", "product_group"]))
    groups = products_current.select("sku", "product_group").where(F.col("product_group").isNotNull())
    sales = (valid.join(groups, "sku").groupBy(*GROUP_KEY, F.to_date("sold_at").alias("day"))
             .agg(F.sum("revenue").cast(MONEY28).alias("revenue")))
    # Sales, new versions and looks share one time line, so one pass sums up all periods.
    events = (sales.unionByName(versions.select(*GROUP_KEY, "day", F.lit(1).alias("starts")), allowMissingColumns=True)
              .unionByName(looks, allowMissingColumns=True).withColumn("_n", F.unix_date("day")))
    line = Window.partitionBy(*GROUP_KEY).orderBy("_n")  # a few rows per day of the calendar

    def revenue(start, end):
        return F.coalesce(F.sum("revenue").over(line.rangeBetween(start, end)), F.lit(0)).cast(MONEY28)

    periods = (events.withColumn("before", revenue(-days, -1)).withColumn("after", revenue(0, days - 1))
               .withColumn("_starts", F.sum("starts").over(line.rangeBetween(-days, days - 1)))
               .where(F.col("cluster").isNotNull()))
    controls = (periods.where(F.col("_starts").isNull()).groupBy("cluster", "product_group", "day")
                .agg(F.count(F.lit(1)).alias("controls"), F.sum("before").alias("_before"), F.sum("after").alias("_after")))

    def growth(before, after):
        return F.when(F.col(before) > 0, (F.col(after).cast("double") / F.col(before).cast("double") - 1) * 100)

    return (changes.join(periods.select(*GROUP_KEY, "day", "before", "after"), [*GROUP_KEY, "day"])
            .join(controls, ["cluster", "product_group", "day"], "left")
            .withColumn("growth_pct", growth("before", "after"))
            .withColumn("control_growth_pct", growth("_before", "_after"))
            .select(*GROUP_KEY, F.col("day").alias("changed_on"), "metres_before", "metres_after", "before", "after",
                    "growth_pct", F.coalesce("controls", F.lit(0)).cast("bigint").alias("controls"), "control_growth_pct",
                    (F.col("growth_pct") - F.col("control_growth_pct")).alias("effect_pct")))


def store_profiles(valid: DataFrame, products_current: DataFrame, year: int = 2025) -> DataFrame:
    """(store_code, profile): the share of each product group in the store's revenue of the year.
    Stores without revenue have no profile."""
    groups = products_current.select("sku", "product_group").where(F.col("product_group").isNotNull())
    per_store = year_lines(valid, year).join(groups, "sku").groupBy("store_code").agg(
        F.sum("revenue").cast("double").alias("_all"),
        *[F.coalesce(F.sum(F.when(F.col("product_group") == g, F.col("revenue"))), F.lit(0)).cast("double").alias(g)
          for g in PRODUCT_GROUPS])
    return per_store.where(F.col("_all") > 0).select(
        "store_code", F.array(*[F.col(g) / F.col("_all") for g in PRODUCT_GROUPS]).alias("profile"))


def store_behaviour_clusters(profiles: DataFrame, k: int = 3, starts: int = 5) -> DataFrame:
    """Stores grouped by k-means on their profiles, the best of several starts, with each
    store's distance to the mean profile of its cluster."""
    stores = checkpointed(profiles.orderBy("store_code").withColumn("features", array_to_vector("profile")))
    if stores.isEmpty():
        return stores.select("store_code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    models = [KMeans(k=k, seed=seed, maxIter=200, tol=0.0, predictionCol="cluster").fit(stores)
              for seed in range(1, starts + 1)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    grouped = best.transform(stores).select("store_code", "profile", "cluster")
    size = len(PRODUCT_GROUPS)
    means = grouped.groupBy("cluster").agg(F.array(*[F.avg(F.col("profile")[i]) for i in range(size)]).alias("mean"))
    squares = [F.pow(F.col("profile")[i] - F.col("mean")[i], 2) for i in range(size)]
    return grouped.join(means, "cluster").select("store_code", "cluster", F.sqrt(sum(squares)).alias("distance"))


def pilot_controls(valid: DataFrame, stores: DataFrame, first_week: str = "2024-12-30", weeks: int = 52,
                   open_on: str = "2026-01-01") -> DataFrame:
    """For every trading store the store of its format whose weekly revenue differs least from its own.

    ``difference_pct`` is the sum of the weekly differences in percent of the store's
    revenue. The store master is a fixed, small table, so comparing the stores of a format with each other is cheap
    whatever the number of till lines; those are summed up by store and week before.
    """
    first = date_lit(first_week)
    week = (F.datediff(week_start("sold_at"), first) / 7).cast("int")
    trading = stores.where(F.col("closed_on").isNull() | (F.col("closed_on") > date_lit(open_on)))
    sales = (valid.withColumn("week", week).where((week_start("sold_at") >= first) & (F.col("week") < weeks))
             .groupBy("store_code", "week").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    zero = F.lit(0).cast("decimal(28,2)")
    series = sales.groupBy("store_code").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.map_from_entries(F.collect_list(F.struct("week", "revenue"))).alias("by_week"))
    series = (series.where("revenue > 0").join(trading.select(std_code("store_code").alias("store_code"), "store_format"), "store_code")
              .withColumn("weekly", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                                                lambda w: F.coalesce(F.try_element_at("by_week", w), zero))))
    series = checkpointed(series.select("store_code", "store_format", "revenue", "weekly"))
    other = series.select("store_format", F.col("store_code").alias("control_code"), F.col("weekly").alias("other"))
    apart = F.aggregate(F.zip_with("weekly", "other", lambda a, b: F.abs(a - b).cast("decimal(28,2)")), zero,
                        lambda total, d: (total + d).cast("decimal(28,2)"))
    pairs = (series.join(other, "store_format").where(F.col("store_code") != F.col("control_code"))
             .withColumn("difference_pct", F.lit(100.0) * apart.cast("double") / F.col("revenue").cast("double")))
    best = pairs.groupBy("store_code").agg(F.min(F.struct("difference_pct", "control_code")).alias("b"))
    return series.join(best, "store_code", "left").select("store_code", "store_format", "revenue", "b.control_code",
                                                          "b.difference_pct")
