"""Toxicity grades: cumulative-link ordinal regression over sparse word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import labelled_sample
from shelfwise.llm.hashing import Slices, fold_to, mix

FEATURE_BITS = 20
#: Byte lengths of the word beginnings that are features beside whole words; they
#: catch inflected forms of a term.
STEMS = (4, 5, 6, 7, 8, 10)
#: Telling terms in a toxic text from which on it is of grade 2 and of grade 3.
GRADE_STEPS = (3, 8)
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True
_WHOLE = np.uint64(0xA5A5A5A5A5A5A5A5)


def word_features(text: str) -> np.ndarray:
    """Feature indexes of a text's lower-cased words (first) and word beginnings, repeats included."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_LETTER[data])) + 1
    start, end = edges[::2], edges[1::2]
    slices = Slices(data)
    hashes = [mix(slices.of(start, end) ^ _WHOLE)]
    for n in STEMS:
        at = start[end - start >= n]
        hashes.append(slices.of(at, at + n))
    return fold_to(np.concatenate(hashes), FEATURE_BITS).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per feature, shared by all grades, and an ordered threshold between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, text: str) -> np.ndarray:
        """The chance that the text's grade is above 0, above 1, ..."""
        found = word_features(text)
        found = np.unique(found[self.weights[found] != 0])
        total = self.weights[found].sum(dtype=np.float64)
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -30, 30)))

    def grade_columns(self, text: Column) -> Column:
        """struct(severity, toxic_probability) of a text column; null texts count as empty."""
        model = self

        @F.pandas_udf("severity double, toxic_probability double")
        def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                chances = np.array([model.exceeds(t) for t in texts]).reshape(len(texts), len(model.thresholds))
                yield pd.DataFrame({"severity": chances.sum(axis=1), "toxic_probability": chances[:, 0]})
        return graded(F.coalesce(text, F.lit("")))


def _telling(rows: list[np.ndarray], toxic: np.ndarray, least: int) -> np.ndarray:
    """Features that at least ``least`` toxic texts have, at ten times the share of the clean ones or more."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for row, t in zip(rows, toxic, strict=True):
        counts[int(t), row] += 1
    clean, bad = (counts[0] + 0.5) / ((~toxic).sum() + 1), (counts[1] + 0.5) / (toxic.sum() + 1)
    return np.flatnonzero((counts[1] >= least) & (bad >= 10 * clean))


def _cumulative_link(x: list[np.ndarray], grades: np.ndarray, size: int, penalty: float,
                     steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds of P(grade > k) = logistic(x w - threshold k).

    Every threshold is a yes-or-no question on the same weighted sum. Thresholds
    are kept in order by fitting the first and the logarithms of the gaps.
    """
    lengths = np.array([len(r) for r in x])
    flat, row = (np.concatenate(x) if len(x) else np.zeros(0, int)).astype(int), np.repeat(np.arange(len(x)), lengths)
    levels = len(GRADE_STEPS) + 1
    params = np.concatenate([np.zeros(size), [2.0], np.zeros(levels - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:size], np.exp(params[size + 1:])
        thresholds = params[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(row, w[flat], len(x))
        above = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -30, 30)))
        edge = np.c_[np.ones(len(x)), above, np.zeros(len(x))]
        chance = np.maximum(edge[np.arange(len(x)), grades] - edge[np.arange(len(x)), grades + 1], 1e-12)
        slope = edge * (1 - edge)
        upper, lower = slope[np.arange(len(x)), grades] / chance, slope[np.arange(len(x)), grades + 1] / chance
        by_total = -(upper - lower) / len(x)
        by_threshold = np.bincount(grades, upper, levels + 1)[1:] - np.bincount(grades + 1, lower, levels + 2)[1:-1]
        by_threshold /= len(x)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(flat, by_total[row], size) + penalty * w, [tail[0]], tail[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        params -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return params[:size], params[size] + np.concatenate([[0.0], np.cumsum(np.exp(params[size + 1:]))])


def fit_rows(rows: list[np.ndarray], toxic: np.ndarray, *, least: int = 4, penalty: float = 1e-4,
             steps: int = 600) -> ToxicityModel:
    """Fit on feature indexes per text, each once, and 0/1 labels."""
    toxic = toxic.astype(bool)
    if not toxic.any() or toxic.all():
        share = (toxic.sum() + 1) / (len(rows) + 2)
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32),
                             np.full(len(GRADE_STEPS) + 1, np.log((1 - share) / share)))
    chosen = _telling(rows, toxic, least)
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    x = [place[r][place[r] >= 0] for r in rows]
    hits = np.array([len(r) for r in x])
    grades = np.where(toxic, 1 + np.searchsorted(GRADE_STEPS, hits, side="right"), 0)
    w, thresholds = _cumulative_link(x, grades, len(chosen), penalty, steps)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, thresholds)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, *, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 12000) -> ToxicityModel:
    """Fit the model on the texts of ``docs`` that ``labels`` marks 0 (clean) or 1 (toxic).

    Labels say whether, not how much: a toxic text's grade, 1 to 3, follows
    from how many telling terms it has. It learns from a sample of about
    ``max_rows`` labels, see ``labelled_sample``. With one class or no rows,
    every text gets the same grade.
    """
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(word_features(t)).tobytes())

    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    rows = sorted(sample.select("id", "label", features("text").alias("features")).collect(),
                  key=lambda r: (r.id, r.label, bytes(r.features)))
    return fit_rows([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.label for r in rows], dtype=int))


def grade_documents(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.5) -> DataFrame:
    """(doc_id, severity, toxic_probability, toxic): severity is the expected grade, 0 to 3; toxic
    is true where the chance of any toxic grade reaches ``threshold``. Every row gets a grade,
    null and empty texts included."""
    return (docs.select(F.col(id_col).alias("doc_id"), model.grade_columns(F.col(text_col)).alias("g"))
            .select("doc_id", "g.severity", "g.toxic_probability")
            .withColumn("toxic", F.col("toxic_probability") >= threshold))
