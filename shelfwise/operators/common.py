"""Table operators shared by every domain: optional filters, sorted
positions, match counts, severity labels and zero-filled group counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.policy import SEVERITY_RULES
from shelfwise.session import ensure_checkpoint_dir


def severity_label(domain: str) -> Column:
    """The display severity of a decision: good, neutral, warn or bad."""
    column, mapping, other = SEVERITY_RULES[domain]
    expr = None
    for value, label in mapping.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def severity_labels(df: DataFrame, domain: str, name: str = "severity") -> DataFrame:
    return df.withColumn(name, severity_label(domain))


def filter_optional(df: DataFrame, **equals) -> DataFrame:
    """Equality filters where None means "no filter" (the predicate is left out
    of the plan). A null column value never equals a set value."""
    for column, value in equals.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def sort_keys(sort: str, ascending: bool, tiebreak: Sequence[str]) -> list[Column]:
    key = F.col(sort).asc_nulls_last() if ascending else F.col(sort).desc_nulls_last()
    return [key, *[F.col(c).asc() for c in tiebreak]]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for plans that read it more than once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """1-based position of every row in a total order, computed distributed.

    A plain ``row_number()`` over an unpartitioned window moves every row
    into one task. Here the rows are range-sorted by the order (Spark samples
    the keys to balance the ranges); ``monotonically_increasing_id`` then
    carries each row's index within its sorted partition, and the position
    adds the row counts of the preceding partitions. Only the count table,
    one row per partition, is gathered and broadcast.

    The numbered rows are checkpointed to the shared checkpoint folder, so
    the counts and the rows come from one evaluation of the sort (two
    evaluations could sample different range bounds), and a lost executor
    re-reads them instead of re-sorting. ``order`` must be a total order
    (end it with a unique key) for positions to be repeatable.
    """
    ranked = checkpointed(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a small table, ordered in one task.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def match_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that pass ``predicate`` and rows in total, as one row."""
    return df.agg(F.count(F.when(predicate, 1)).cast("bigint").alias("shown"),
                  F.count(F.lit(1)).cast("bigint").alias("total"))
