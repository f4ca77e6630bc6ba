import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.vector_search import search


def brute_force(rows, k):
    able = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    return {(q, n + 1, i, -s) for q in able if q % 20 == 0
            for n, (s, i) in enumerate(sorted((-dot(able[q], v), i) for i, v in able.items() if i != q)[:k])}


@pytest.mark.parametrize("n", [0, 1, 7, 700])
def test_equals_brute_force(spark, n):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        center = rng.choice([(3, 0, 0, 0, 1), (0, -2, 0, 1, 0), (0, 0, 0.1, 0, 0)])
        rows.append((i, [c + rng.gauss(0, 0.3) for c in center]))
    if n > 7:
        rows += [(i, [1.5, 0.0, 0.0, 0.0, 0.5]) for i in range(2000, 2300)]  # copies of one vector
        rows += [(4000, None), (4020, [float("nan")] * 5), (4040, [1.0, None, 0.0, 0.0, 0.0]), (4060, [float("inf")] * 5),
                 (4080, [0.0] * 5), (4100, [2.0, 1.0]), (4120, []), (None, [1.0] * 5), rows[20]]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, ring int").repartition(3)
    got = search(df, F.col("vec_id") % 20 == 0, k=20, pivots=4, rings=3, sample_rows=200).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force([(i, v) for i, v in rows], 20)
