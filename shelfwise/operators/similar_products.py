"""Products whose names are nearly the same: misspelt ones and those created twice."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.common import checkpointed

PIECE = 3


def plain_name(name: Column) -> Column:
    """Lower case, without outer white space and with single spaces inside."""
    spaced = F.regexp_replace(F.lower(name), r"(?U)[\s\x1c-\x1f]+", " ")
    return F.trim(spaced)


def pieces_of(name: Column) -> Column:
    """The distinct runs of ``PIECE`` characters of a name, or the name itself if it is shorter; none of an empty one."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - PIECE + 1, F.lit(1))), lambda i: F.substring(name, i, F.lit(PIECE)))
    return F.when(F.length(name) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def near_identical_products(products_current: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs of SKUs of one category and size whose names share enough of their pieces.

    Two sets that alike must share one of their rarest pieces: of n pieces, the first n - ceil(similarity * n) + 1 in
    order of how rare they are. Only names that meet in such a piece are compared, each distinct name once, and then in full. No name is paired with
    all others of its category, and frequent pieces seldom bring names together.
    """
    least = Fraction(str(similarity))
    block = ["category", "size_ml"]
    named = products_current.select("sku", "product", *block, plain_name(F.col("product")).alias("name"))
    names = (named.select(*block, "name").distinct().withColumn("pieces", pieces_of(F.col("name")))
             .where(F.size("pieces") > 0).withColumn("id", F.xxhash64(*block, "name")))
    each = names.select("id", *block, F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    rarity = each.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("names", "piece"))  # a name has few pieces
    needed = F.ceil(F.col("n") * F.lit(least.numerator) / F.lit(least.denominator))
    marks = checkpointed(each.join(rarity, "piece").withColumn("place", place).where(F.col("place") <= F.col("n") - needed + 1)
                         .select("id", *block, "n", "piece"))
    a, b = (marks.select(*block, "piece", F.col("id").alias(f"id_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    near = (a.join(b, [*block, "piece"]).where(F.col("id_a") < F.col("id_b"))
            .where((F.col("n_a") * least.denominator >= F.col("n_b") * least.numerator)
                   & (F.col("n_b") * least.denominator >= F.col("n_a") * least.numerator))
            .select("id_a", "id_b").distinct())
    full = names.select("id", "pieces")
    both = (near.join(full.withColumnsRenamed({"id": "id_a", "pieces": "p_a"}), "id_a")
            .join(full.withColumnsRenamed({"id": "id_b", "pieces": "p_b"}), "id_b"))
    shared, either = F.size(F.array_intersect("p_a", "p_b")), F.size(F.array_union("p_a", "p_b"))
    alike = (both.select("id_a", "id_b", shared.alias("shared"), either.alias("either"))
             .where(F.col("shared") * least.denominator >= F.col("either") * least.numerator)
             .select("id_a", "id_b", (F.col("shared") / F.col("either")).alias("similarity")))
    same = names.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1.0).alias("similarity"))
    ways = alike.unionByName(alike.select(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"), "similarity")).unionByName(same)
    skus = named.select(F.xxhash64(*block, "name").alias("id"), "sku", "product")
    left, right = (skus.select(F.col("id").alias(f"id_{s}"), F.col("sku").alias(f"sku_{s}"), F.col("product").alias(f"product_{s}"))
                   for s in "ab")
    return (ways.join(left, "id_a").join(right, "id_b").where(F.col("sku_a") < F.col("sku_b"))
            .select("sku_a", "sku_b", "product_a", "product_b", "similarity"))
