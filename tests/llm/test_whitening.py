import numpy as np
import pytest

from shelfwise.llm.whitening import whiten


def rows_of(spark, vectors, **options):
    df = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")
    return whiten(df.repartition(3), **options).collect()


def test_equals_numpy_with_many_copies(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors = np.concatenate([base, np.repeat(base[:1], 150, axis=0)])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    total, n = x.sum(axis=0), len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    found = rows_of(spark, [*vectors.tolist(), *odd], components=4)
    assert len(found) == 4 * n
    for component in range(1, 5):
        mine = sorted((r for r in found if r.component == component), key=lambda r: r.vec_id)
        want = (x - total / n) @ directions[:, -component] / np.sqrt(values[-component])
        got = np.array([r.whitened for r in mine])
        assert np.allclose(got, want if got @ want > 0 else -want, atol=1e-8)
        assert np.isclose(mine[0].explained, values[-component] / values.sum())
        assert [r.deviation for r in mine] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_directions_without_variance_are_left_out(spark):
    found = rows_of(spark, [[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [3.0, 6.0]])
    assert {r.component for r in found} == {1, 2}  # the short vector counts as [3, 6, 0]
    assert found[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert rows_of(spark, vectors) == []
