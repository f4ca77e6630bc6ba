"""Weeks in which a SKU's demand moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit
from shelfwise.operators.demand import SERIES_END_WEEK

#: Series that are cut together, so that their sums stay in the processor's cache.
SERIES_AT_ONCE = 500


def level_starts(units: np.ndarray, shortest: int = 4, penalty: float = 3.0) -> list[int]:
    """Where the segments of the cheapest cut of one series start; see ``level_starts_of_all``."""
    return level_starts_of_all([units], shortest, penalty)[0]


def level_starts_of_all(series: Sequence[np.ndarray], shortest: int = 4, penalty: float = 3.0) -> list[list[int]]:
    """Where the segments of the cheapest cut of each series start.

    The cost is the squared distance of all weeks from their segment's mean, plus ``penalty`` * v *
    ln(n) for every cut, with v half the mean squared change from week to week. Of equally cheap cuts
    (within 1e-9) that with the fewest segments wins, then the earliest. The best rest from
    each week on is found from the last week to the first, for all series at once: they are
    laid side by side so that they end together, and what lies before a series' first week is unused.
    """
    n = np.array([len(u) for u in series])
    last = n.max()
    y = np.zeros((last, len(n)))
    for i, units in enumerate(series):
        y[last - n[i]:, i] = units - int(units.mean())  # near zero, sums stay exact
    sums, squares = np.zeros((2, last + 1, len(n)))
    np.cumsum(y, axis=0, out=sums[1:])
    np.cumsum(y * y, axis=0, out=squares[1:])
    within = np.arange(1, last)[:, None] > last - n
    cut = penalty * (np.diff(y, axis=0) ** 2 * within).sum(axis=0) / np.maximum(n - 1, 1) / 2 * np.log(n)
    # For a segment that ends before a week: the cost from there on, and the number of cuts with the week as one number.
    rest, rank = np.full((last + 1, len(n)), np.inf), np.zeros((last + 1, len(n)), int)
    following = np.full((last + 1, len(n)), last)
    rest[last], rank[last] = 0, last
    for start in range(last - shortest, -1, -1):
        ends = slice(start + shortest, None)
        lengths = np.arange(shortest, last - start + 1)[:, None]
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / lengths
        total = np.maximum(spread, 0) + rest[ends]
        near = total <= total.min(axis=0) * (1 + 1e-9)
        cuts, end = np.divmod(np.where(near, rank[ends], np.iinfo(int).max).min(axis=0), last + 1)
        following[start] = end
        rest[start] = np.take_along_axis(total, (end - start - shortest)[None], axis=0)[0] + cut
        rank[start] = (cuts + 1) * (last + 1) + start
    starts = []
    for i, first in enumerate(last - n):
        starts.append([0])
        while (end := following[first + starts[-1][-1], i]) < last:
            starts[-1].append(int(end - first))
    return starts


def demand_level_breaks(history: DataFrame, end_week: str = SERIES_END_WEEK, shortest: int = 4,
                        penalty: float = 3.0) -> DataFrame:
    """Segments of like demand per SKU, with their mean and how far it lies from the one before.

    A series holds one number per calendar week, however much a SKU sells.
    """
    @F.pandas_udf("array<int>")
    def starts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([found for i in range(0, len(rows), SERIES_AT_ONCE)
                             for found in level_starts_of_all(rows.iloc[i:i + SERIES_AT_ONCE].tolist(), shortest, penalty)])

    series = (history.where(F.col("week_start") <= date_lit(end_week)).groupBy("sku")
              .agg(F.sort_array(F.collect_list(F.struct("week_start", "units"))).alias("s"))
              .withColumn("starts", starts(F.col("s.units"))))
    # No list is empty. Without "outer", Spark searches each series once more beforehand to see that.
    rows = series.select("sku", "s", "starts", F.posexplode_outer("starts").alias("i", "start"))
    def mean(i):
        first = F.get("starts", i)
        part = F.slice("s", first + 1, F.coalesce(F.get("starts", i + 1), F.size("s")) - first)
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda t, x: t + x["units"]) / F.size(part)
    length = F.coalesce(F.get("starts", F.col("i") + 1), F.size("s")) - F.col("start")
    return rows.select("sku", (F.col("i") + 1).alias("segment"), F.get("s", F.col("start"))["week_start"].alias("from_week"),
                       length.cast("int").alias("weeks"), mean(F.col("i")).alias("mean_units"),
                       F.when(F.col("i") > 0, mean(F.col("i")) - mean(F.greatest(F.col("i") - 1, F.lit(0)))).alias("change"))
