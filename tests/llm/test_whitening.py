"""Whitening against plain linear algebra, and the eigenvectors on matrices that are hard to tell apart."""

import numpy as np
import pytest

from mailsift.llm.eigen import leading_eigenvectors
from mailsift.llm.whitening import whiten


def symmetric(values, seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize(
    "matrix",
    [
        symmetric(np.linspace(1, 9, 30), 1),
        symmetric([5.0] * 6 + [1.0] * 20, 2),
        symmetric([3, 3 - 1e-9, 3 - 1e-7, 2, *[1e-12] * 20], 3),
        np.eye(12),
        np.diag([1.0, 4.0, 4.0, 2.0, 0.0]),
        np.zeros((5, 5)),
        np.array([[2.0]]),
        np.array([[1e-9, 1e-10], [1e-10, 3e-9]]),
        symmetric(np.arange(40.0) ** 6, 4),
    ],
)
def test_leading_eigenvectors(matrix):
    values, vectors = leading_eigenvectors(matrix, 8)
    size = np.abs(matrix).max() or 1.0
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:8], abs=1e-13 * size * len(matrix))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)


def test_rows_match_plain_linear_algebra(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(700, 11)) * np.linspace(3, 0.1, 11) + 5).astype("float32")
    odd = [(-1, None), (-2, [1.0] * 10 + [None]), (-3, [float("nan")] * 11), (-4, [float("-inf")] * 11)]
    rows = [*((i, v.tolist()) for i, v in enumerate(data)), *odd, (None, data[0].tolist()), (1, data[1].tolist())]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<float>, n int").repartition(6)
    x = np.floor(1024 * np.array([v for _, v in rows if v is not None and None not in v and np.isfinite(v).all()])).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = whiten(table).toPandas()
    assert len(got) == 8 * len(x) and set(got.n) == {len(x)} and set(got.identity_error.round(9)) == {0.0}
    for component, part in got[got.vec_id >= 0].sort_values("vec_id", kind="stable").groupby("component"):
        expected = np.insert(white[:700, component - 1], 1, white[1, component - 1])
        assert np.allclose(part.whitened, expected, atol=1e-8) or np.allclose(part.whitened, -expected, atol=1e-8)
        assert np.allclose(part.explained, values[::-1][component - 1] / values.sum())
        exact = ((len(x) * x - x.sum(0)) ** 2).sum(1)
        assert part.deviation.tolist() == np.insert(exact[:700], 1, exact[1]).tolist()


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(same).count() == whiten(same.limit(0)).count() == whiten(same.where("vec_id = 1")).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 4.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in whiten(flat).collect()) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
