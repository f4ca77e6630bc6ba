"""Column expressions used across the operators.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c) -> Column:
    """Round half toward positive infinity, as business spreadsheets do.

    Spark's ``round`` sends -2.5 to -3 and ``bround`` sends 2.5 to 2; the
    planning rules want floor(x + 0.5), which gives -2 and 3.
    """
    return F.floor(col_(c) + F.lit(0.5))


def clamp(c, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col_(c), F.lit(lo)), F.lit(hi))


def std_code(c) -> Column:
    """Codes as keys: outer spaces removed, upper case."""
    return F.upper(F.trim(col_(c)))


def ts_ntz(text: str) -> Column:
    """A timestamp literal without time zone."""
    return F.lit(text).cast("timestamp_ntz")


def date_lit(text: str) -> Column:
    return F.lit(text).cast("date")


def week_start(c) -> Column:
    """Monday of the week holding a timestamp or date."""
    return F.date_trunc("week", col_(c)).cast("date")


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (both without time zone)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def safe_div(num, den) -> Column:
    """num / den, null when the divisor is zero or null."""
    return F.try_divide(col_(num), col_(den))


def lookup(key, mapping: dict, default=None) -> Column:
    """Map a key through a fixed dictionary written as a CASE expression."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col_(key) == F.lit(k), F.lit(v)) if expr is None
                else expr.when(col_(key) == F.lit(k), F.lit(v)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def fan_out(rows: list[dict], schema: str | None = None) -> Column:
    """An inline array of structs to expand each row over a fixed policy list.

    Used with ``F.inline``: every input row is repeated once per policy
    entry inside the same task, with no join and no shuffle.
    """
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in r.items()]) for r in rows])
