"""Misplaced bookings that would explain stock differences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import ts_ntz
from shelfwise.operators.reconciliation import standard_movements, stock_waterfall

#: What a movement adds to the stock of its warehouse; counts add nothing.
EFFECT = {"receipt": 1, "transfer_in": 1, "adjustment": 1, "dispatch": -1, "transfer_out": -1}


def _pick(copies: np.ndarray, times: int) -> int:
    """In how many ways ``times`` of some copies can be picked."""
    n = int(copies)
    return [1, n, n * (n - 1) // 2, n * (n - 1) * (n - 2) // 6][times]


def smallest_explanation(target: int, amounts: np.ndarray, copies: np.ndarray, most: int = 3) -> tuple[int | None, int, list[int]]:
    """(size, ways, amounts of the only way or of none) of the fewest movements, ``most`` at most, that add up to ``target``.

    Movements of one amount are interchangeable, so ``amounts`` holds each amount once, in
    order, and ``copies`` how many there are. Work grows with the number of
    different amounts, not of movements.
    """
    def copies_of(wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(amounts, wanted), len(amounts) - 1)
        return np.where(amounts[at] == wanted, copies[at], 0)

    found: list[tuple[int, list[int]]] = []
    if len(amounts) and most >= 1 and (n := int(copies_of(np.array([target]))[0])):
        found = [(n, [target])]
    if len(amounts) and most >= 2 and not found:
        rest = target - amounts
        for i in np.flatnonzero((rest >= amounts) & (copies_of(rest) > 0)):
            a, b = int(amounts[i]), int(rest[i])
            found.append((_pick(copies[i], 2) if a == b else int(copies[i]) * int(copies_of(rest[i:i + 1])[0]), [a, b]))
    if len(amounts) and most >= 3 and not any(n for n, _ in found):
        found = []
        for i, a in enumerate(amounts.tolist()):
            second = amounts[i:]
            third = target - a - second
            other = copies_of(third)
            for j in np.flatnonzero((third >= second) & (other > 0)):
                b, c = int(second[j]), int(third[j])
                kinds = {x: [a, b, c].count(x) for x in (a, b, c)}
                have = {a: copies[i], b: copies[i + j], c: other[j]}
                found.append((int(np.prod([_pick(have[x], times) for x, times in kinds.items()], dtype=object)), [a, b, c]))
    found = [(n, way) for n, way in found if n]
    ways = sum(n for n, _ in found)
    return (len(found[0][1]) if found else None), ways, found[0][1] if ways == 1 else []


def unexplained_stock_causes(movements: DataFrame, code_map: DataFrame, start: str = "2025-10-01", end: str = "2026-01-01",
                             most: int = 3) -> DataFrame:
    """The fewest bookings that may be in the wrong place and would explain each unexplained difference.

    A movement at the row's own warehouse may belong elsewhere, one at any
    other may belong here. Candidates are counted per amount before they are
    brought together, so that a SKU with very many movements makes no large group.
    """
    counted = stock_waterfall(movements, code_map, start, end, with_times=True).where("unexplained != 0")
    effect = F.coalesce(*[F.when(F.col("kind") == kind, sign * F.col("units")) for kind, sign in EFFECT.items()])
    booked = (standard_movements(movements, code_map, keep_unmapped=True)
              .where((F.col("ts") < ts_ntz(end)) & F.col("kind").isin(*EFFECT) & (F.col("units") != 0))
              .select("sku", F.col("warehouse").alias("_at"), "ts", "movement_id", effect.alias("effect")))
    candidates = (counted.select("sku", "warehouse", "unexplained", "opened_at", "closed_at").join(booked, "sku")
                  .where((F.col("ts") > F.col("opened_at")) & (F.col("ts") < F.col("closed_at"))))
    own = F.coalesce(F.col("_at") == F.col("warehouse"), F.lit(False))
    key = ["sku", "warehouse", "unexplained"]
    per_amount = (candidates.groupBy(*key, F.when(own, F.col("effect")).otherwise(-F.col("effect")).alias("amount"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min("movement_id").alias("low"), F.max("movement_id").alias("high"),
                       F.bit_xor("movement_id").alias("mixed")))
    groups = per_amount.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("amount", "n", "low", "high", "mixed"))).alias("c"))

    @F.pandas_udf("size int, ways bigint, amounts array<bigint>")
    def explain(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for targets, amounts, copies in batches:
            rows = [smallest_explanation(t, a, n, most) for t, a, n in zip(targets.tolist(), amounts, copies, strict=True)]
            yield pd.DataFrame({"size": pd.array([r[0] for r in rows], "Int32"), "ways": [r[1] for r in rows],
                                "amounts": [r[2] for r in rows]})

    found = groups.withColumn("e", explain("unexplained", F.col("c.amount"), F.col("c.n")))
    # All movements of an amount are used if there is but one way: one, two, or three, whose middle id is what remains.
    used = F.filter("c", lambda c: F.array_contains(F.col("e.amounts"), c["amount"]))
    ids = F.flatten(F.transform(used, lambda c: F.when(c["n"] == 1, F.array(c["low"])).when(
        c["n"] == 2, F.array(c["low"], c["high"])).otherwise(
        F.array(c["low"], c["mixed"].bitwiseXOR(c["low"]).bitwiseXOR(c["high"]), c["high"]))))
    explained = found.select(*key, "e.size", "e.ways", F.when(F.col("e.ways") == 1, F.sort_array(ids)).alias("movement_ids"))
    return counted.select(*key).join(explained, key, "left").select(
        "sku", "warehouse", "unexplained", "size", F.coalesce("ways", F.lit(0)).cast("bigint").alias("ways"), "movement_ids")
