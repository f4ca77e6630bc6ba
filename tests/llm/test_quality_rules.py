import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality_rules
from shelfwise.llm.common import crc_fold


def plain_counts(text):
    words = text.encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return [len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside)]


def test_counts_equal_plain_ones():
    rng = random.Random(1)
    parts = ["a", "b", "É", "#x", "|", "\n", " ", "\t", "a b a b a b a b a b", "\xa0", "…", "\n\n"]
    texts = ["", " ", *("".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(1, 60))) for _ in range(400))]
    for text in texts:
        assert quality_rules.statistics(text)[0] == plain_counts(text)


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(2)
    rows = rng.uniform(size=(3000, 2))
    labels = (np.sin(9 * rows[:, 0]) + 2 * rows[:, 1] + rng.normal(size=3000) / 2 > 1).astype(float)
    model = quality_rules.fit_trees(rows, labels, [1, 0])
    line = np.c_[np.linspace(0, 1, 200), np.full(200, 0.4)]
    assert (np.diff(model.margins(line)) >= -1e-12).all()
    free = quality_rules.fit_trees(rows, labels, [0, 0])
    assert ((free.margins(rows) > 0) == labels).mean() > 0.85 > ((model.margins(rows) > 0) == labels).mean() > 0.6


def test_verdicts_on_held_out_labels(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{name}.parquet"))
    held = crc_fold(F.col("doc_id"), 5) == 0
    docs, labels = read("documents"), read("labels")
    model = quality_rules.fit(docs, labels.where(~held), "quality")
    rows = quality_rules.judge_documents(docs.join(labels.where(held).select("doc_id"), "doc_id"), model).join(
        labels, "doc_id").where("NOT base_failed").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.98 * len(rows) > 400


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, 1), (None, 1), (3, None), (99, 0)]])
def test_odd_rows_get_a_verdict(spark, labels):
    docs = spark.createDataFrame(
        [(1, "fine text", 0.5), (2, None, None), (2, None, None), (None, "", 0.1), (4, "word " * 50_000, 0.2),
         (5, " ".join(map(str, range(40))), 1.0)], "doc_id long, text string, score double")
    model = quality_rules.fit(docs, spark.createDataFrame(labels, "doc_id long, label int"), "label")
    rows = quality_rules.judge_documents(docs, model).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed) for r in rows) == [
        (0, 0, True), (1, 2, True), (2, 0, True), (2, 0, True), (4, 50_000, True), (5, 40, False)]
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality_rules.judge_documents(docs.where("false"), model).count() == 0
