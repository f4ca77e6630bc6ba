"""Document quality: a linear hinge-loss model over Naive Bayes features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import labelled_sample

FEATURE_BITS = 18
SHORTEST = 3


def ngram_indicators(text: str) -> np.ndarray:
    """Indexes of the n-grams that occur in a text, each once.

    Byte trigrams (case and punctuation kept) show a text's make-up. Trigrams
    over "is this word the same as the one before?" show stuck repetition,
    whatever the word is.
    """
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    seen = np.zeros((1 << FEATURE_BITS) + 8, bool)
    seen[(codes * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
    words = text.split()
    same = np.fromiter(map(str.__eq__, words[1:], words), bool, max(0, len(words) - 1)).astype(np.int64)
    if len(same) >= SHORTEST:
        seen[(1 << FEATURE_BITS) + (same[:-2] << 2 | same[1:-1] << 1 | same[2:])] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """weights: per feature, the log-count ratio times the hinge model's weight.
    ratios: the log-count ratios, for a text's norm. slope, shift: margin to probability."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        norm = np.sqrt(np.square(self.ratios[features], dtype=np.float64).sum()) or 1.0
        return float(self.weights[features].sum(dtype=np.float64) / norm + self.bias)

    def score(self, text: str) -> float:
        """How likely label 1 is, 0 to 1."""
        z = self.slope * self.margin(ngram_indicators(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def score_column(self, text: Column) -> Column:
        """The score of a text column; null texts count as empty."""
        model = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([model.score(t) for t in texts], dtype="float64")
        return scores(F.coalesce(text, F.lit("")))


def _dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, y: np.ndarray, cost: float,
                             passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge loss, one example's dual variable at a time."""
    values = [ratios[r] for r in rows]
    values = [v / (np.linalg.norm(v) or 1.0) for v in values]
    w, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    upper = np.where(y > 0, cost * len(y) / max(1, 2 * (y > 0).sum()), cost * len(y) / max(1, 2 * (y < 0).sum()))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / (values[i] @ values[i] + 1.0), 0.0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return w, bias


def _probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from margins to labels, with smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, theta = np.c_[margins, np.ones(len(margins))], np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta)
    return float(theta[0]), float(theta[1])


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, *, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit on feature indexes per text and 0/1 labels. Every fifth text sets the
    probability curve and takes no part in the weights."""
    good = labels.astype(bool)
    size = (1 << FEATURE_BITS) + 8
    if not len(rows) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0, 0.0,
                            float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    if len({*good[held]}) < 2 or len({*good[~held]}) < 2:
        held = np.zeros(len(rows), bool)
    counts = np.ones((2, size))
    for i in np.flatnonzero(~held):
        counts[int(good[i]), rows[i]] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(share[1] / share[0])
    learn = np.flatnonzero(~held)
    w, bias = _dual_coordinate_descent([rows[i] for i in learn], ratios, np.where(good[learn], 1.0, -1.0), cost, passes)
    model = QualityModel((w * ratios).astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)
    curve = np.flatnonzero(held) if held.any() else learn
    slope, shift = _probability(np.array([model.margin(rows[i]) for i in curve]), good[curve])
    return QualityModel(model.weights, model.ratios, bias, slope, shift)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, *, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 8000) -> QualityModel:
    """Fit the model on the texts of ``docs`` that ``labels`` marks 0 or 1.

    It learns from a sample of about ``max_rows`` labels, see ``labelled_sample``.
    Workers turn texts into n-gram indexes; only those of the sample reach the
    driver. With one class or no rows, every score is that class's smoothed share.
    """
    @F.pandas_udf("binary")
    def indicators(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngram_indicators(t).tobytes())

    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    rows = sorted(sample.select("id", "label", indicators("text").alias("features")).collect(),
                  key=lambda r: (r.id, r.label, bytes(r.features)))
    return fit_rows([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.label for r in rows], dtype=int))


def score_documents(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted): predicted is 1 where the score reaches ``threshold``.
    Every row gets a score, null and empty texts included."""
    return (docs.select(F.col(id_col).alias("doc_id"), model.score_column(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
