"""Whitening against numpy's eigenvectors and exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from ratelake.llm.whitening import polar_factor, principal_components, whiten

SPECTRA = [
    np.linspace(1, 50, 40),
    np.geomspace(1e-9, 1, 30),
    np.array([5.0] * 6 + [1.0] * 6 + [0.0] * 4),
    np.array([1.0, 1 + 1e-9, 2, 3]),
    np.array([7.0]),
    np.zeros(5),
]


@pytest.mark.parametrize("spectrum", SPECTRA, ids=str)
def test_components_are_eigenvectors(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))
    a = q * spectrum @ q.T
    a = (a + a.T) / 2
    values, vectors = principal_components(a)
    top = max(spectrum.max(), 1e-300)
    assert np.allclose(values / top, np.sort(spectrum)[::-1] / top, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * values).max() <= 1e-13 * top


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a = np.diag([3.0, -1e-6, 2.0, -5.0])
    assert np.allclose(polar_factor(a), np.diag([1, -1, 1, -1]), atol=1e-12)


def test_whitened_values_equal_a_plain_computation(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 7).astype(np.float32)
    odd = [(900, None, 0), (901, [None] + [0.5] * 11, 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0), (904, [], 0), (905, [1.0], 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(7, data[7].tolist(), 0)] + odd
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5)).collect()
    assert len(got) == 301 * 8

    x = np.floor(np.vstack([data, data[7:8]]).astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, vectors = np.linalg.eigh(covariance)
    for r in got:
        v = vectors[:, -r.component]
        want = centred[r.vec_id] @ v / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert r.deviation == sum((301 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
        assert r.n == 301 and r.identity_error < 1e-9


def test_few_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    one = whiten(spark.createDataFrame([(1, [0.5, 0.25])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened) for r in one] == [(1, 1, 0, None), (2, 1, 0, None)]
    two = whiten(spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.0, 0.0])], schema)).collect()
    assert sorted((r.component, r.whitened is None) for r in two) == [(1, False), (1, False), (2, True), (2, True)]
