"""Distributed positions against a single-task row_number, with a hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.common import global_position


def test_global_position_matches_row_number(spark):
    # One hot group holds a third of the rows; ties on the sort key are broken by id.
    df = spark.range(3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        (F.col("id") % 7).alias("v")).repartition(6)
    order = [F.col("g"), F.col("v").desc(), F.col("id")]
    got = {r.id: r.pos for r in global_position(df, order).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want
