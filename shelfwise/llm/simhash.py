"""Near-duplicate documents by SimHash fingerprints within a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import cut, free_name, id_and_text
from shelfwise.llm.components import connected_components

HASH_SEED = 42
BITS = 64
BLOCK = 1 << 15


def simhash(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are runs of bytes other than ASCII white
    space. A text of fewer words than ``shingle`` is one shingle; a text
    without words has fingerprint zero. A bit is set if over half of the
    shingles' hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(s, seed) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(len(block), 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a signed long."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return of(text)


def _ball(radius: int) -> list[int]:
    """Masks with at most ``radius`` bits set, as signed longs."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(BITS), k)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` values within ``max_bits`` bits.

    Meet in the middle: two fingerprints within ``max_bits`` bits share a
    variant that lies within half of that of one and the other half of the
    other. Every fingerprint emits all its variants in that radius; rows that
    meet on a variant are linked to the smallest fingerprint that is near
    enough to it, which keeps exactly the components of the full pair list
    without writing pairs. A variant meets at most as many fingerprints as the
    ball has masks, whatever the corpus. Each link's distance is verified.
    """
    near, far = _ball(max_bits // 2), _ball(max_bits - max_bits // 2)
    emitted = (prints.select("fp").distinct()
               .select("fp", F.posexplode(F.array(*map(F.lit, far))).alias("mask_no", "mask"))
               .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"),
                       (F.col("mask_no") < len(near)).alias("inner")))
    anchored = emitted.selectExpr(
        "fp", "min(CASE WHEN inner THEN fp END) OVER (PARTITION BY variant) AS anchor")
    return (anchored.where("anchor IS NOT NULL AND anchor != fp")
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("anchor"))) <= max_bits)
            .select(F.col("fp").alias("a"), F.col("anchor").alias("b")).distinct())


def _rooted(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(fp, first, root) of each distinct fingerprint: an aggregate of its rows, and what all linked ones share."""
    roots = connected_components(close_fingerprints(prints, max_bits), "a", "b")
    return (prints.groupBy("fp").agg(first.alias("first")).join(roots.withColumnRenamed("node", "fp"), "fp", "left")
            .select("fp", "first", F.coalesce("component", "fp").alias("root")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest id reachable over links, the
    document's own included. Null and empty texts have fingerprint zero and
    are linked like any other. Repeated rows stay repeated. Rows without an
    id are linked too; their component_id is null only if nothing they reach
    has an id. An empty table gives no rows.

    Only distinct fingerprints are compared, so a text copied into a third
    of the corpus costs one row here.
    """
    prints = cut(id_and_text(docs, id_col, text_col).select("id", fingerprint(F.col("text"), shingle).alias("fp")))
    rooted = _rooted(prints, F.min("id"), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 3,
             max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Unlike texts with the same id each stand for their own group. A document without an id stays only where its
    group has no member with one.
    """
    key, digest, rank = (free_name(docs, name) for name in ("key", "digest", "rank"))
    # Stands in for a missing id; above all ids in use, and equal for equal texts only.
    stand_in = F.shiftrightunsigned(F.xxhash64(text_col), 2).bitwiseOR(F.lit(1 << 62))
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = (docs.withColumn(key, F.coalesce(F.col(id_col).cast("bigint"), stand_in))
             .withColumn(digest, F.xxhash64(text)))
    prints = cut(keyed.select(F.col(key).alias("id"), F.col(digest).alias("digest"), fingerprint(text, shingle).alias("fp")))
    first = (_rooted(prints, F.min(F.struct("id", "digest")), max_bits).groupBy("root").agg(F.min("first").alias("first"))
             .select(F.col("first.id").alias(key), F.col("first.digest").alias(digest)))
    return (keyed.join(first, [key, digest], "left_semi")
            .withColumn(rank, F.row_number().over(Window.partitionBy(key, digest).orderBy(text_col)))
            .where(F.col(rank) == 1).select(*docs.columns))
