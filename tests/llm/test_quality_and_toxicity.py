import os

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality, toxicity
from shelfwise.llm.common import crc_fold


def tables(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    return read("documents"), labels.where(crc_fold(F.col("doc_id"), 5) != 0), labels.where(
        crc_fold(F.col("doc_id"), 5) == 0)


def test_quality_on_held_out_labels(spark, sf001):
    docs, learn, held = tables(spark, sf001)
    model = quality.fit(docs, learn, "quality", max_rows=2000)
    scored = quality.score_documents(docs.join(held, "doc_id"), model)
    rows = scored.join(held, "doc_id").select("score", "predicted", "quality").collect()
    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.97
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) / len(good) / len(bad) > 0.98


def test_toxicity_on_held_out_labels(spark, sf001):
    docs, learn, held = tables(spark, sf001)
    model = toxicity.fit(docs, learn, "toxic")
    graded = toxicity.grade_documents(docs.join(held, "doc_id"), model).withColumnRenamed("toxic", "found")
    rows = graded.join(held, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(r.found for r in toxic) > 0.85 * len(toxic) and sum(r.found for r in clean) < 0.01 * len(clean)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    assert all(0 <= r.severity <= 3 for r in rows)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (2, 1), (None, 1), (3, None), (99, 0)]])
def test_odd_rows_get_a_score(spark, labels):
    docs = spark.createDataFrame(
        [(1, "fine text", 0.5), (2, None, None), (2, None, None), (None, "", 0.1), (4, "word " * 50_000, 0.2), (5, "é\x00|", 1.0)],
        "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels, "doc_id long, label int")
    scored = quality.score_documents(docs, quality.fit(docs, marks, "label")).collect()
    graded = toxicity.grade_documents(docs, toxicity.fit(docs, marks, "label")).collect()
    assert len(scored) == len(graded) == 6
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    assert all(0 <= r.severity <= 3 for r in graded)
    empty = docs.where("false")
    assert quality.score_documents(empty, quality.fit(empty, marks, "label")).count() == 0
