"""Embeddings turned into components without correlation and of equal spread."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import cut, join_counted
from shelfwise.llm.vector_search import whole_numbers


class Moments(NamedTuple):
    """How many vectors there are, with their sums and covariances by dimension."""

    n: int
    total: np.ndarray
    covariance: np.ndarray


def _matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _added(parts: DataFrame, tasks: int) -> np.ndarray:
    """The sum of equally long arrays of doubles, one a row of ``data``. Several tasks add up a share each before one
    adds those, so none reads more than about the root of their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + _matrix(batch["data"]).sum(axis=0)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"data": pa.array([total])})

    for share in (int(tasks ** 0.5) + 1, 1):
        parts = parts.repartition(share).mapInArrow(add, "data array<double>")
    return np.array(parts.first()["data"])


def moments(vectors: DataFrame, column: str, copies: str) -> Moments:
    """Moments of an array column, where each row stands for ``copies`` equal vectors.

    Sums come first, so that products are taken of centred values. Whole numbers are
    summed and centred exactly. The covariance has divisor n. ``vectors`` are read twice and must not be empty.
    """
    sums = (vectors.select(copies, F.posexplode(column).alias("place", "value")).groupBy("place")
            .agg(F.sum(copies).alias("n"), F.sum(F.col("value") * F.col(copies)).alias("total")).orderBy("place").collect())
    n, total = sums[0]["n"], np.array([r["total"] for r in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(total), len(total)))
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch[column]) * n - total) / n
                found += (centred * batch[copies].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"data": pa.array([found.ravel()])})

    parts = vectors.select(column, copies).mapInArrow(products, "data array<double>")
    added = _added(parts, vectors.rdd.getNumPartitions())
    return Moments(n, total, added.reshape(len(total), -1) / n)


def _components(found: Moments, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the greatest down and their unit vectors as columns. Directions in which
    nothing varies, but for rounding, are left out, since nothing can give them spread."""
    values, directions = np.linalg.eigh(found.covariance)
    varied = values > max(values.max(), 0) * len(values) * np.finfo(float).eps
    order = np.argsort(-values)[:most]
    order = order[varied[order]]
    return values[order], directions[:, order]


def _projected(vector: Column, found: Moments, values: np.ndarray, directions: np.ndarray) -> Column:
    scaled = directions / np.sqrt(values)

    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        done = (_matrix(rows) * found.n - found.total) / found.n @ scaled if len(rows) else np.zeros((0, len(values)))
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(values)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(done.ravel()))
    return project(vector)


def whiten(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0,
           shift: int = 1_000_000, components: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): every vector by its principal components.

    Entries are taken as x = floor(``scale`` * entry) + ``shift``. All n vectors set the mean and the covariance of x. Component 1
    varies most; ``whitened`` is a vector's place on a component in standard deviations, and
    ``explained`` the component's share of all variance. ``deviation`` is the sum of (n * x - sum of x) ** 2 over all dimensions;
    one too large for a long is an error. ``identity_error`` is how far the covariance of
    all whitened vectors is from the identity at most.

    Equal x are summed up, multiplied and whitened once, weighted by their number. Vectors that are null or hold a null,
    infinite or NaN entry take no part; shorter ones count as filled up with zeros. Repeated rows and rows without an id each count and
    are returned. There are fewer components if the vectors vary in fewer directions, and no rows without any.
    """
    x = whole_numbers(F.col(vector_col), scale)
    rows = vectors.select(F.col(id_col).alias("vec_id"), x.alias("x")).where("x IS NOT NULL")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x")))
    rows = rows.select("vec_id", F.transform(filled, lambda v: v + F.lit(shift)).alias("x"))
    distinct = cut(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    found = moments(distinct, "x", "copies") if width else Moments(0, np.zeros(0, int), np.zeros((0, 0)))
    values, directions = _components(found, components) if width else (np.zeros(0), np.zeros((0, 0)))
    if not len(values):
        return rows.where("false").selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")

    total = F.array(*(F.lit(int(t)) for t in found.total))
    deviation = F.aggregate(F.zip_with("x", total, lambda v, t: v * F.lit(found.n) - t), F.lit(0).cast("bigint"),
                            lambda sum_, d: sum_ + d * d)
    done = cut(distinct.select("x", "copies", deviation.alias("deviation"),
                               _projected(F.col("x"), found, values, directions).alias("whitened")))
    error = float(np.abs(moments(done, "whitened", "copies").covariance - np.eye(len(values))).max())
    explained = F.array(*(F.lit(float(v)) for v in values / np.trace(found.covariance)))
    return (join_counted(rows, done, "x", "copies")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
