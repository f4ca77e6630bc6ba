"""Quality rules learnt from document statistics: boosted trees that respect known directions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import labelled_sample

#: Statistics of a text, and whether more of each can only speak for it (1), against it (-1) or either way (0).
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "same_as_before": -1, "distinct_words": 0, "capitals": -1, "punctuation": 0, "words_a_line": 0}
SYMBOLS = "#*$%&|<>"
#: Words in a row that make a repeat if they stand twice.
WINDOW = 8
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_KIND = np.zeros(256, np.int8)  # of a byte: 1 white space, 2 symbol, 3 capital letter, 4 other punctuation
_KIND[[0x20, *range(9, 14)]] = 1
_KIND[list(b"!\"'()+,-./:;=?@[\\]^_`{}~")] = 4
_KIND[list(SYMBOLS.encode())] = 2
_KIND[ord("A"):ord("Z") + 1] = 3


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window that stands twice or more. Words are given as numbers.

    Two halves that are numbered make a window that can be numbered, so the comparison is exact.
    """
    if len(words) <= window:
        return 0
    size = 1
    while size < window:
        step = min(size, window - size)
        _, words = np.unique(words[:-step] * (int(words.max()) + 1) + words[step:], return_inverse=True)
        size += step
    repeated = np.bincount(words)[words] > 1
    edges = np.zeros(len(words) + window, np.int64)
    edges[:len(words)] += repeated
    edges[window:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts of ``_COUNTS`` and the values of ``FEATURES`` for a whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    codes = np.frombuffer(data, np.uint8)
    spaces, symbols, capitals, marks = np.bincount(_KIND[codes], minlength=5)[1:].tolist()
    chars = len(text) - spaces
    lines = [line for line in data.split(b"\n") if line.strip()]
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    repeats = repeated_words(numbers)
    same = int((numbers[1:] == numbers[:-1]).sum())
    repeated_lines = len(lines) - len(set(lines))
    some, letters = max(n, 1), max(chars, 1)
    return ([n, chars, symbols, repeated_lines, repeats],
            [np.log1p(n), chars / some, symbols / some, repeated_lines / max(len(lines), 1), repeats / some, same / some,
             len(known) / some ** 0.8, capitals / letters, marks / some, n / max(len(lines), 1)])


@dataclass(frozen=True)
class Trees:
    """Boosted trees of one depth as flat arrays, a row per tree and its nodes from the root down.

    Node i leads to 2i + 1, or to 2i + 2 if the feature is above the threshold;
    what follows the last ones are the leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row of features; all rows go down a tree together."""
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: list[int], *, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smallest: float = 2.0) -> Trees:
    """Boost trees on the logistic loss. Along a feature with a direction no score ever turns back.

    Each node takes the split that gains most among those that keep to the directions. Below
    a split on such a feature, both sides stay on their side of the middle between the two.
    With one class or no rows the trees say nothing beyond the share of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T] if len(rows) else []
    places = [np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=False)]
    margin, made = np.full(len(rows), start), []
    for _ in range(trees if len({*labels.tolist()}) > 1 else 0):
        chance = 1 / (1 + np.exp(-margin))
        pull, weight = labels - chance, chance * (1 - chance)
        feature, threshold, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(rows), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for at in range(2 * inner + 1):
            low, high = limits[at]
            here = np.flatnonzero(node == at)
            value = lambda g, h, low=low, high=high: np.clip(g / (h + 1), low, high)
            if at >= inner:
                leaf[at - inner] = rate * value(pull[here].sum(), weight[here].sum())
                continue
            best, split = 1e-6, None
            for f, direction in enumerate(directions):
                size = len(cuts[f]) + 1
                g, h = (np.cumsum(np.bincount(places[f][here], v[here], size)) for v in (pull, weight))
                left, right = value(g[:-1], h[:-1]), value(g[-1] - g[:-1], h[-1] - h[:-1])
                worth = lambda g, h, v: g * v - (h + 1) * v * v / 2
                gain = worth(g[:-1], h[:-1], left) + worth(g[-1] - g[:-1], h[-1] - h[:-1], right) - worth(
                    g[-1], h[-1], value(g[-1], h[-1]))
                able = (h[:-1] >= smallest) & (h[-1] - h[:-1] >= smallest) & (direction * (right - left) >= 0)
                gain = np.where(able, gain, 0)
                if len(gain) and gain.max() > best:
                    best, split = gain.max(), (f, int(gain.argmax()), direction, left[gain.argmax()], right[gain.argmax()])
            limits[2 * at + 1] = limits[2 * at + 2] = (low, high)
            if split:
                f, place, direction, left, right = split
                feature[at], threshold[at] = f, cuts[f][place]
                middle = (left + right) / 2
                if direction:
                    below, above = (low, middle), (middle, high)
                    limits[2 * at + 1], limits[2 * at + 2] = (below, above) if direction > 0 else (above, below)
                node[here] = 2 * at + 1 + (places[f][here] > place)
            else:
                node[here] = 2 * at + 1
        margin += leaf[node - inner]
        made.append((feature, threshold, leaf))
    stacked = [np.array(part) for part in zip(*made, strict=True)] or [
        np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1))]
    return Trees(*stacked, start)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, *, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 20_000) -> Trees:
    """Learn which statistics mark good texts, those that ``labels`` marks 1 and not 0.

    It learns from a sample of about ``max_rows`` labels, see ``labelled_sample``;
    only their statistics reach the driver.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: statistics(t)[1])

    sample = labelled_sample(docs, labels, label_col, max_rows, id_col, text_col)
    rows = sorted((r.id, r.label, r.features) for r in sample.select("id", "label", features("text").alias("features")).collect())
    return fit_trees(np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float),
                     list(FEATURES.values()))


def rule_columns(text: Column, model: Trees) -> Column:
    """struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score) of a text column.

    score is how likely the text is good, 0 to 1. Null texts count as empty. Words are parted by ASCII white space; n_symbols
    counts the characters of ``SYMBOLS``, n_dup_lines the lines with a word that equal an earlier one, and
    n_repeat_words the words in runs of ``WINDOW`` words that stand twice or more in the text.
    """
    @F.pandas_udf(", ".join(f"{c} bigint" for c in _COUNTS) + ", score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [statistics(t) for t in texts]
            rows = pd.DataFrame([c for c, _ in found], columns=_COUNTS, dtype="int64")
            margins = model.margins(np.array([f for _, f in found]).reshape(-1, len(FEATURES)))
            yield rows.assign(score=1 / (1 + np.exp(-margins)))
    return judged(F.coalesce(text, F.lit("")))


def judge_documents(docs: DataFrame, model: Trees, *, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.5, fewest_words: int = 20, repeated_pct: int = 30) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept), one row per row.

    Texts of fewer than ``fewest_words`` words, or with more than ``repeated_pct`` percent of them in repeats, fail at
    once. Of the others those are kept whose score reaches ``threshold``.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), rule_columns(F.col(text_col), model).alias("r")).select("doc_id", "r.*")
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > repeated_pct * F.col("n_words"))
    return (found.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
