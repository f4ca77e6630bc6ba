"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import cut

#: Vectors in a block of the index, and queries scored together.
BLOCK, QUERIES = 2048, 512
#: Below every score.
NO_FLOOR = -(1 << 63)
_BLOCKS = "ring int, ids binary, vectors binary"


def whole_numbers(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component as array<long>; null where the vector is null or
    has a null, infinite or NaN component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass(frozen=True)
class Pivots:
    """Vectors are laid on a sphere: a component that fills their length up to the longest
    makes the largest inner product the smallest distance.

    A ring holds the vectors whose nearest pivot is ``ring // rings`` and whose
    distance from it falls between two of that pivot's ``bounds``.
    """

    points: np.ndarray   # pivots on the sphere
    radius: float        # length of the longest vector
    bounds: np.ndarray   # per pivot, ascending distances that part its rings

    def distances(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """From every vector to every pivot. Queries are stretched to the sphere, which keeps their order of scores."""
        square = np.square(vectors).sum(axis=1)
        if query:
            scale, fill = self.radius / np.sqrt(np.maximum(square, 1e-300)), np.zeros(len(vectors))
        else:
            scale, fill = np.ones(len(vectors)), np.sqrt(np.maximum(self.radius ** 2 - square, 0))
        near = (vectors @ self.points[:, :-1].T) * scale[:, None] + fill[:, None] * self.points[:, -1]
        return np.sqrt(np.maximum(2 * self.radius ** 2 - 2 * near, 0))

    def rings(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's ring and distance from its pivot."""
        all_distances = self.distances(vectors)
        pivot = all_distances.argmin(axis=1)
        distance = all_distances[np.arange(len(vectors)), pivot]
        within = (self.bounds[pivot] < distance[:, None]).sum(axis=1)
        return pivot * (self.bounds.shape[1] + 1) + within, distance


def fit_pivots(sample: np.ndarray, radius: float, pivots: int, rings: int) -> Pivots:
    """Choose pivots far from each other in a sample, and rings that share out its vectors evenly."""
    fill = np.sqrt(np.maximum(radius ** 2 - np.square(sample).sum(axis=1), 0))
    points = np.c_[sample, fill]
    chosen, apart = [0], np.full(len(points), np.inf)
    while len(chosen) < min(pivots, len(points)):
        apart = np.minimum(apart, np.square(points - points[chosen[-1]]).sum(axis=1))
        chosen.append(int(apart.argmax()))
    index = Pivots(points[chosen], radius, np.zeros((len(chosen), 0)))
    pivot, distance = index.rings(sample)
    shares = np.arange(1, rings) / rings
    bounds = np.array([np.quantile(distance[pivot == p], shares) if (pivot == p).any() else np.zeros(rings - 1)
                       for p in range(len(chosen))]).reshape(len(chosen), rings - 1)
    return Pivots(points[chosen], radius, bounds)


def _matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of one ring, in order of id. Rows must be sorted by ring and id."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ring, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("ring", "id"))
            rows, parts = _matrix(batch["v"], width), []
            edges = [0, *(np.flatnonzero(np.diff(ring)) + 1), len(ring)]
            for a, b in zip(edges, edges[1:], strict=False):
                parts += [(int(ring[a]), ids[i:min(i + size, b)].tobytes(), rows[i:min(i + size, b)].tobytes())
                          for i in range(a, b, size)]
            yield pa.RecordBatch.from_arrays([pa.array([p[c] for p in parts], t) for c, t in enumerate(
                (pa.int32(), pa.binary(), pa.binary()))], names=["ring", "ids", "vectors"])
    return vectors.mapInArrow(build, _BLOCKS)


def _best(scores: np.ndarray, ids: np.ndarray, own: int, least: int, k: int) -> np.ndarray:
    """Places of the k highest scores from ``least`` up, but for the query's own; ids ascend, so ties go to smaller ones."""
    able = np.flatnonzero((scores >= least) & (ids != own))
    if len(able) > k:
        edge = np.partition(scores[able], len(able) - k)[len(able) - k]
        able = able[scores[able] >= edge]
    return able[np.argsort(-scores[able], kind="stable")[:k]]


def _scored(pairs: DataFrame, width: int, k: int) -> DataFrame:
    """Top k within each pair of a query block and an index block, of the queries that ``wanted`` marks."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: np.frombuffer(batch[c][i].as_buffer(), np.int64)
                       for c in ("query_ids", "queries", "wanted", "ids", "vectors")}
                wanted, floors = row["wanted"], np.array(batch["least"][i].as_py())
                q, x = row["queries"].reshape(-1, width)[wanted], row["vectors"].reshape(-1, width)
                # Sums below 2**53 are exact in floating point, where matrix products are fast.
                exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * width < 2 ** 53
                scores = np.rint(q.astype(float) @ x.T.astype(float)).astype(np.int64) if exact else q @ x.T
                best = [_best(s, row["ids"], own, least, k)
                        for s, own, least in zip(scores, row["query_ids"][wanted], floors[wanted], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(row["query_ids"][wanted], [len(b) for b in best])),
                    pa.array(row["ids"][np.concatenate(best)] if best else np.zeros(0, np.int64)),
                    pa.array(np.concatenate([s[b] for s, b in zip(scores, best, strict=True)]) if best
                             else np.zeros(0, np.int64))], names=["query_id", "vec_id", "score"])
    return pairs.mapInArrow(score, "query_id bigint, vec_id bigint, score bigint")


def _top(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
           scale: float = 64.0, pivots: int = 16, rings: int = 8, sample_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with all other vectors.

    Components are taken as floor(``scale`` * x), so scores are whole numbers
    and exact; ties go to the smaller id. Vectors that are null, empty or hold a
    null or non-finite component take no part; shorter ones count as filled up with zeros.
    Exact copies of a row count once. An id names one vector: a query never meets its own id.

    Every vector is keyed by its nearest pivot and its ring around it. Pivots
    and ring bounds come from about ``sample_rows`` vectors, but all vectors are
    indexed, and each ring's true extent is measured. A query first searches
    the ring that the triangle inequality puts nearest. The k-th best score
    found there then rules out every ring whose bound lies below it; only the
    others are searched. Queries and vectors meet in blocks joined on the ring,
    so a ring with a third of all vectors is many blocks that any task may take.
    """
    spark = vectors.sparkSession
    rows = (vectors
            .select(F.col(id_col).cast("bigint").alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("id IS NOT NULL AND size(v) > 0").distinct())
    rows = cut(rows)
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("width"), F.max(square).alias("square")).first()
    if not facts.n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = facts.width
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("v"))))
    share = int(min(1, sample_rows / facts.n) * (1 << 40))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) <= share).select("id", "v").limit(2 * sample_rows).collect()
    drawn = sorted(drawn) or [rows.select("id", "v").first()]
    index = fit_pivots(np.array([r.v for r in drawn], float), float(np.sqrt(facts.square)), pivots, rings)

    @F.arrow_udf("struct<ring: int, distance: double>")
    def placed(v: pa.Array) -> pa.Array:
        ring, distance = index.rings(_matrix(v, width).astype(float))
        return pa.StructArray.from_arrays([pa.array(ring.astype(np.int32)), pa.array(distance)], ["ring", "distance"])

    keyed = cut(rows.withColumn("at", placed("v")).select("id", "v", "asks", "at.ring", "at.distance"))
    extents = keyed.groupBy("ring").agg(F.min("distance"), F.max("distance")).collect()  # at most pivots * rings rows
    ring, low, high = (np.array(c) for c in zip(*sorted(map(tuple, extents)), strict=True))
    center = ring // rings
    blocks = cut(_blocks(keyed.repartitionByRange("ring", "id").sortWithinPartitions("ring", "id"), width, BLOCK))
    asking = cut(_blocks(keyed.where("asks").repartitionByRange("ring", "id").sortWithinPartitions("ring", "id"),
                         width, QUERIES).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))

    def reach(queries: np.ndarray) -> np.ndarray:
        """The highest score that each query could have in each ring, by the triangle inequality."""
        to_pivot = index.distances(queries, query=True)[:, center]
        gap = np.maximum(np.maximum(to_pivot - high, low - to_pivot) - 1e-6 * (1 + index.radius), 0)
        length = np.sqrt(np.square(queries).sum(axis=1))[:, None]
        return length * (2 * index.radius ** 2 - gap ** 2) / (2 * max(index.radius, 1e-300)) + 1e-6 * (1 + length)

    def visits(first: bool) -> Column:
        """The rings a query block has to visit, with the queries that want each: in the
        first pass each query's nearest ring, then all others that may hold a better score."""
        @F.arrow_udf("array<struct<ring: int, wanted: binary>>")
        def chosen(queries: pa.Array, least: pa.Array) -> pa.Array:
            found = []
            for q, floor in zip(queries, least, strict=True):
                able = reach(np.frombuffer(q.as_buffer(), np.int64).reshape(-1, width).astype(float))
                nearest = np.arange(len(ring)) == able.argmax(axis=1)[:, None]
                want = nearest if first else ~nearest & (able >= np.array(floor.as_py())[:, None])
                found.append([{"ring": int(ring[r]), "wanted": np.flatnonzero(want[:, r]).tobytes()}
                              for r in np.flatnonzero(want.any(axis=0))])
            return pa.array(found, pa.list_(pa.struct([("ring", pa.int32()), ("wanted", pa.binary())])))
        return chosen("queries", "least")

    def search_rings(asked: DataFrame, first: bool) -> DataFrame:
        pairs = asked.select("*", F.explode(visits(first)).alias("visit")).select(
            "query_ids", "queries", "least", "visit.ring", "visit.wanted").join(blocks, "ring")
        return _scored(pairs, width, k)

    near = cut(_top(search_rings(asking.withColumn(
        "least", F.array_repeat(F.lit(NO_FLOOR), (F.octet_length("query_ids") / 8).cast("int"))), True), k))
    floors = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))

    @F.arrow_udf("array<bigint>")
    def listed(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(i.as_buffer(), np.int64) for i in ids], pa.list_(pa.int64()))

    # Each query block gets its queries' floors, in the order of its ids; blocks hold QUERIES ids at most.
    ordered = (asking.select("query_ids", F.posexplode(listed("query_ids")).alias("place", "query_id"))
               .join(floors, "query_id", "left").groupBy("query_ids")
               .agg(F.sort_array(F.collect_list(F.struct("place", F.coalesce(
                   "floor", F.lit(NO_FLOOR)).alias("floor")))).alias("floors")))
    asked = asking.join(ordered.select("query_ids", F.col("floors.floor").alias("least")), "query_ids")
    return _top(near.drop("rank").unionByName(search_rings(asked, False)), k).select("query_id", "rank", "vec_id", "score")
