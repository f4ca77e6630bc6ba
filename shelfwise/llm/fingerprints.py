"""Order-independent document fingerprints that add up, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each hash gives 64 lanes, summed two to a long. Sums are kept modulo 2 ** LANE_BITS.
HASHES = 2
LANE_BITS = 16
#: A part ends with a line break or a punctuation mark, which it keeps.
PART_END = r"(?<=[\n.,;:!?|])"
_PAIR = (1 << 32) + 1
_LOW = (1 << 32) - 1


def _lane_sums(part: Column) -> list[Column]:
    """How many parts have each bit of their hashes set; bits i and i + 32 share a long."""
    hashes = [F.xxhash64(part, F.lit(seed)) for seed in range(HASHES)]
    return [F.sum(F.shiftright(h, i).bitwiseAND(F.lit(_PAIR))) for h in hashes for i in range(32)]


def fingerprint_parts(parts: DataFrame, keys: list[str], part: str) -> DataFrame:
    """``keys`` with the fingerprint of their parts, array<long>.

    Every part is a wide vector of +1 and -1 hashed from its text; a
    fingerprint is the sum of the vectors, and first the number of parts, each
    modulo a power of two. So order plays no role, and a paragraph is put in or
    taken out by adding or subtracting its own fingerprint, see ``combine``.
    """
    sums = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.array(*_lane_sums(F.col(part))).alias("_sums"))
    signed = lambda ones: F.pmod(2 * ones - F.col("_n"), F.lit(1 << LANE_BITS))
    lanes = F.flatten(F.transform("_sums", lambda s: F.array(signed(s.bitwiseAND(F.lit(_LOW))),
                                                             signed(F.shiftright(s, 32)))))
    return sums.select(*keys, F.concat(F.array("_n"), lanes).alias("fingerprint"))


def parts_of(text: Column) -> Column:
    """The parts of a text. A paragraph is the sum of its clauses, so that a change
    within it moves the fingerprint a little and not by the whole paragraph."""
    return F.split(text, PART_END)


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of two texts' parts together, or with ``sign`` -1 of the first without the second's."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(1 << LANE_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of parts that two fingerprints have in common, 0 to 1.

    Lanes of unshared parts add up like a random walk, so the mean square of
    the lanes' differences estimates how many parts are unshared. Equal fingerprints give 1.
    """
    half, lanes = 1 << (LANE_BITS - 1), 64 * HASHES
    apart = F.zip_with(F.slice(a, 2, lanes), F.slice(b, 2, lanes),
                       lambda x, y: F.pmod(x - y + half, F.lit(2 * half)) - half)
    unshared = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d) / lanes
    return F.greatest(F.lit(0.0), 1 - unshared / (F.get(a, F.lit(0)) + F.get(b, F.lit(0))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), LANE_BITS // 4, "0")), ""))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of another version of each, with their likeness.

    ``rows`` have id, text and edited, the other version, and lie in order: by bucket and by
    place within it. A bucket ends with a copy of the row that follows it, marked as guest, so that
    no row has to look beyond its bucket. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, the likeness to
    the other version and to the next text. Repeated rows stay repeated; an empty table gives no rows.
    """
    keys = ["bucket", "place", "guest", "id", "n_chars", "edited_sha256", "version"]
    parts = (rows.withColumn("n_chars", F.length("text")).withColumn("edited_sha256", F.sha2("edited", 256))
             .select(*keys[:-1], F.posexplode(F.array("text", "edited")).alias("version", "body"))
             .select(*keys, F.explode(parts_of(F.col("body"))).alias("part")))
    order = Window.partitionBy("bucket").orderBy("place", "version")
    found = fingerprint_parts(parts, keys, "part").select(
        "*", F.lead("fingerprint", 1).over(order).alias("_edited"), F.lead("fingerprint", 2).over(order).alias("_next"))
    return found.where("version = 0 AND NOT guest").select(
        F.col("id").alias("doc_id"), F.col("n_chars").cast("bigint").alias("n_chars"), "edited_sha256",
        as_text(F.col("fingerprint")).alias("fingerprint"), as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))


