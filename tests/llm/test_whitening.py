"""Whitening compared with a full eigendecomposition, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quantfold.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def test_equals_the_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, 24)) * np.linspace(1.5, 0.3, 24)).astype(np.float32)
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 300  # copies must not bend the components
    odd = [None, [], [None] * 24, [float("nan")] + [0.0] * 23, [float("inf")] * 24, [1.0, 2.0], [1e30] * 24]
    got = whitening.whiten(table(spark, rows + odd)).collect()
    x = np.floor(256 * np.array(rows, np.float64))
    fit = np.unique(x, axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    assert len(got) == 4 * len(rows)
    along = np.zeros((len(rows), 4))
    for r in got:
        along[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(fit) and r["identity_error"] < 1e-10
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-12)
    want = (x - fit.mean(axis=0)) @ basis[:, :4] / np.sqrt(values[:4])
    want *= np.sign((want * along).sum(axis=0))
    assert np.abs(want - along).max() < 1e-9
    far = {r["vec_id"]: r["deviation"] for r in got}
    whole = fit.astype(int).sum(axis=0)
    assert far == {i: sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, whole)) for i, row in enumerate(x)}


@pytest.mark.parametrize("values", [[5.0] * 6, [9.0, 9.0, 9.0, 9.0, 9.0, 1.0], [4.0, 1.0], [7.0, 7.0 - 1e-9] + [1.0] * 60])
def test_equal_and_close_eigenvalues(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, len(values), min(4, len(values)))
    assert found == pytest.approx(sorted(values, reverse=True)[:4], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_few_vectors(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [1.0, 2.0], [1.0, 2.0]])).count() == 0
    line = whitening.whiten(table(spark, [[0.0, 0.0, 1.0], [1.0, 1.0, 1.0], [2.0, 2.0, 1.0]])).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in line) == [(0, 1, 1.224744871), (1, 1, 0), (2, 1, 1.224744871)]
