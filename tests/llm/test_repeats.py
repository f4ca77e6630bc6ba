import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.repeats import index_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(int)))
        out.append((len(d), edges.reshape(-1, 2).tolist(), bytes(np.frombuffer(d, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("length", [200, 24])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    word = lambda: "".join(rng.choices("abcdeé ", k=9))
    prose = lambda n: "".join(word() for _ in range(n))
    passage = prose(40)
    texts = [None, "", "short", "x" * 900, "ab" * 500 + prose(30), prose(30) + "For " * 300, "abc " * 60 + "."]
    for _ in range(60):
        a, b = sorted(rng.sample(range(len(passage)), 2))
        texts.append(prose(rng.randint(0, 40)) + passage[a:b] + prose(rng.randint(0, 40)))
    texts += texts[10:20] + [texts[11][:-1] + "!", passage, passage + passage]
    for period in (128, 16):  # as many bytes as a window has trigger places, for either length
        texts += ["".join(rng.choices("fghijklm", k=period)) * 5, prose(9) + "".join(rng.choices("nopqrstu", k=period)) * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(4)
    index = index_repeats(docs, length=length)
    got = {r.doc_id: r.r for r in docs.select("doc_id", index.remove(F.col("text")).alias("r")).collect()}
    for i, want in enumerate(plain(texts, length)):
        assert (got[i].n_bytes, got[i].spans, bytes(got[i].kept)) == want, i


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "word " * 100), (None, "other text")], "doc_id long, text string")
    assert {len(r.k) for r in docs.select(index_repeats(docs).remove(F.col("text")).getField("kept").alias("k")).collect()} == {0, 10}
    empty = docs.where("false")
    assert empty.select(index_repeats(empty).remove(F.col("text"))).count() == 0
