"""Shelf metres per product group that earn the most gross profit within limits on change."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import date_lit
from shelfwise.operators.assortment import year_lines

#: Twice the space earns 2 ** RESPONSE times the gross profit.
RESPONSE = 0.2


def _crossing(rising: Callable[[float], float], high: float) -> float:
    """Where a function that rises with its argument passes zero, between 0 and ``high``."""
    low = 0.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if rising(middle) >= 0 else (middle, high)
    return high


def best_metres(metres: np.ndarray, profit: np.ndarray, *, moved: float = 0.08, least: float = 0.02,
                response: float = RESPONSE) -> np.ndarray:
    """How to share out the same total so that sum(profit * (x / metres) ** response) is greatest.

    All increases together stay within ``moved`` of the total, and no group falls below ``least``
    of it or its present metres, if fewer. What one more metre earns falls as a group grows. So groups
    that give space end at one marginal value and groups that take it at another, or all at
    the same if the limit on moves does not bind.
    """
    total = metres.sum()
    if not profit.any():
        return metres
    marginal = response * profit / metres
    floor = np.minimum(metres, least * total)
    at = lambda value: metres * (marginal / max(value, 1e-300)) ** (1 / (1 - response))
    taken = lambda value: np.maximum(at(value), metres) - metres
    given = lambda value: metres - np.clip(at(value), floor, metres)
    top = marginal.max() * 2
    limit = moved * total
    value = _crossing(lambda v: given(v).sum() - taken(v).sum(), top)
    low = high = value
    if taken(value).sum() > limit:
        high = _crossing(lambda v: limit - taken(v).sum(), top)
        low = _crossing(lambda v: given(v).sum() - limit, top)
    more, less = taken(high), given(low)
    # Both sums are equal but for rounding; the smaller one holds.
    units = min(more.sum(), less.sum())
    share = lambda part: part * (units / part.sum()) if part.sum() > 0 else part
    return metres + share(more) - share(less)


def space_inputs(valid: DataFrame, products_current: DataFrame, stores: DataFrame, shelf_current: DataFrame,
                 year: int = 2025, open_on: str = "2026-01-01") -> DataFrame:
    """(store_code, product_group, metres, gp): present space and a year's gross profit in stores that stay open."""
    trading = F.broadcast(stores.where(F.col("closed_on").isNull() | (F.col("closed_on") > date_lit(open_on)))
                          .select("store_code"))  # the store master is a fixed, small table
    metres = (shelf_current.where((F.col("shelf_metres") > 0) & (F.col("shelf_metres") < float("inf")))
              .join(trading, "store_code").select("store_code", "product_group", F.col("shelf_metres").alias("metres")))
    profit = (year_lines(valid, year).where(F.col("cost").isNotNull())
              .groupBy("store_code", "sku").agg(F.sum(F.col("revenue") - F.col("cost")).alias("gp"))
              .join(products_current.select("sku", "product_group"), "sku")
              .groupBy("store_code", "product_group").agg(F.sum("gp").alias("gp")))
    gp = F.greatest(F.coalesce("gp", F.lit(0)), F.lit(0)).cast("decimal(28,2)")
    return metres.join(profit, ["store_code", "product_group"], "left").withColumn("gp", gp)


def optimised_space(inputs: DataFrame, *, moved: float = 0.08, least: float = 0.02, response: float = RESPONSE) -> DataFrame:
    """``inputs`` with proposed metres and what the store's groups earn together at them. A store has few groups."""
    @F.pandas_udf("proposed array<double>, store_gp double")
    def propose(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for all_metres, profits in batches:
            found = []
            for metres, profit in zip(all_metres, profits, strict=True):
                x = best_metres(metres, profit, moved=moved, least=least, response=response)
                found.append((x, float((profit * (x / metres) ** response).sum())))
            yield pd.DataFrame(found, columns=["proposed", "store_gp"])

    groups = inputs.groupBy("store_code").agg(F.sort_array(F.collect_list(F.struct("product_group", "metres", "gp"))).alias("g"))
    rows = groups.withColumn("p", propose(F.col("g.metres"), F.transform("g", lambda x: x["gp"].cast("double"))))
    return rows.select("store_code", "p.store_gp", F.inline(F.arrays_zip("g", F.col("p.proposed").alias("proposed")))).select(
        "store_code", "g.product_group", "g.metres", "g.gp", "proposed", "store_gp")
