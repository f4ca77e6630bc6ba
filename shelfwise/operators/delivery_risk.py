"""Safety stock from how demand and deliveries really vary, without assuming a bell curve."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import ts_ntz

DAYS = 84


def reorder_point(daily: np.ndarray, leads: np.ndarray, weights: np.ndarray, service: float, days: int = DAYS) -> int:
    """The least stock that lasts until delivery with probability ``service``.

    ``daily`` holds units of the days with demand; the rest of ``days`` had
    none, and each day is as likely as any other. A lead time is one of ``leads`` with
    the given weights. The demand of n days is the n-fold convolution of a day's, here
    a power of its Fourier transform; lead times mix those.
    """
    longest = int(leads.max(initial=0)) * int(daily.max(initial=0))
    if not longest:
        return 0
    size = 1 << int(longest + 1).bit_length()
    chances = np.bincount(daily, minlength=size)[:size] / days
    chances[0] += 1 - len(daily) / days
    transform = np.fft.rfft(chances)
    mixed = sum(w * transform ** int(n) for n, w in zip(leads, weights / weights.sum(), strict=True))
    reached = np.cumsum(np.fft.irfft(mixed, size)) >= service - 1e-9
    return int(reached.argmax()) if reached.any() else longest


def daily_units(valid: DataFrame, as_of: str, days: int = DAYS) -> DataFrame:
    """(sku, daily): net units of each day with demand before ``as_of``, at most one a day."""
    first = (date.fromisoformat(as_of) - timedelta(days=days)).isoformat()
    lines = valid.where((F.col("sold_at") >= ts_ntz(first)) & (F.col("sold_at") < ts_ntz(as_of)))
    return (lines.groupBy("sku", F.to_date("sold_at").alias("day")).agg(F.sum("units").alias("units")).where("units > 0")
            .groupBy("sku").agg(F.collect_list("units").alias("daily")))


def lead_time_safety_stock(valid: DataFrame, status: DataFrame, products_current: DataFrame, as_of: str = "2026-01-01",
                           service: float = 0.95, days: int = DAYS) -> DataFrame:
    """Demand until delivery, safety stock and reorder point per current SKU.

    Lead times are those of the SKU's delivered orders (``status``, see ``purchasing.order_status``), or the product
    master's where there are none. Orders are counted per lead time before they are brought together.
    """
    lead = F.greatest(F.datediff("arrived", "ordered_on"), F.lit(0))
    leads = (status.where(F.col("arrived").isNotNull()).groupBy("sku", lead.alias("lead")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("sku").agg(F.collect_list(F.struct("lead", "n")).alias("leads"), F.sum("n").alias("orders")))
    master = F.array(F.struct(F.greatest("lead_days", F.lit(0)).alias("lead"), F.lit(1).cast("bigint").alias("n")))
    rows = (products_current.select("sku", "lead_days").join(leads, "sku", "left").join(daily_units(valid, as_of, days), "sku", "left")
            .select("sku", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), F.coalesce("leads", master).alias("leads"),
                    F.coalesce("daily", F.array().cast("array<bigint>")).alias("daily")))

    @F.pandas_udf("bigint")
    def point(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for daily, leads_, weights in batches:
            yield pd.Series([reorder_point(d.astype(np.int64), n.astype(np.int64), w.astype(float), service, days)
                             for d, n, w in zip(daily, leads_, weights, strict=True)], dtype="int64")

    add = lambda total, x: total + x
    total = F.aggregate("leads", F.lit(0).cast("bigint"), lambda t, x: t + x["lead"] * x["n"])
    count = F.aggregate("leads", F.lit(0).cast("bigint"), lambda t, x: t + x["n"])
    demand = F.aggregate("daily", F.lit(0).cast("bigint"), add) / F.lit(float(days)) * total / count
    return (rows.withColumn("lead_demand", demand)
            .withColumn("reorder_point", point("daily", F.col("leads.lead"), F.col("leads.n")))
            .select("sku", "orders", "lead_demand", (F.col("reorder_point") - F.col("lead_demand")).alias("safety"),
                    "reorder_point"))
