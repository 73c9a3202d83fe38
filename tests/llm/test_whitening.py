"""Whitening against NumPy's dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlens.llm import whitening


@pytest.mark.parametrize("values", [
    [2.0], [3, 3, 3, 1, 0], [1.0] * 40, list(10.0 ** -np.arange(0, 12.8, 0.2)), list(np.linspace(1, 2, 90)), [0.0, 0.0]])
def test_eigenpairs(values):
    n = len(values)
    q = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    a = q @ np.diag(values) @ q.T
    a = (a + a.T) / 2
    e, u = whitening.leading_eigenpairs(a, 32)
    assert len(e) == min(32, np.count_nonzero(values))
    np.testing.assert_allclose(e, sorted(values, reverse=True)[:len(e)], atol=1e-13, rtol=1e-9)
    np.testing.assert_allclose(a @ u, u * e, atol=1e-13)
    np.testing.assert_allclose(u.T @ u, np.eye(len(e)), atol=1e-13)


def test_inertia_counts():
    a = np.cov(np.random.default_rng(5).standard_normal((12, 30)))
    values = np.linalg.eigvalsh(a)
    form = whitening.tridiagonal(a)
    for k in range(11):
        assert whitening.count_above(form, (values[k] + values[k + 1]) / 2) == 11 - k


def test_whitened_vectors_far_from_zero(spark):
    rng = np.random.default_rng(8)
    x = np.floor(rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 20) + 10**9
    odd = [(-1, None), (-2, []), (-3, [None] + [1.0] * 5), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6), (-6, [1.0])]
    rows = [*enumerate(x.tolist()), (0, x[0].tolist()), *odd]  # the first vector comes twice
    vectors = spark.createDataFrame([(k, v, "own", "own") for k, v in rows], "id long, v array<double>, whitened string, row string")
    model = whitening.fit(vectors, "v", 4)
    x = np.vstack([x, x[:1]])
    assert model.n == 501 and model.sums() == x.sum(axis=0).astype(int).tolist()
    white = whitening.whiten(vectors, model, "v").cache()
    assert whitening.identity_error(white, model.n, 4) < 1e-10
    e, u = np.linalg.eigh(np.cov(x.T, bias=True))
    want = dict(enumerate((x - x.mean(axis=0)) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])))
    got = white.select("row.id", "row.whitened", F.col("whitened").alias("components")).collect()
    assert len(got) == 501 and {r[1] for r in got} == {"own"}
    found = np.array([r[2] for r in got])
    wanted = np.array([want[r[0]] for r in got])
    np.testing.assert_allclose(np.abs(found), np.abs(wanted), atol=1e-6)


def test_nothing_to_fit(spark):
    assert whitening.fit(spark.createDataFrame([(1, None)], "id long, embedding array<float>")) is None
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, embedding array<double>")
    model = whitening.fit(same)
    assert model.n == 2 and len(model.variances) == 0
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], []]
    assert whitening.identity_error(same, 2, 0) == 0.0
