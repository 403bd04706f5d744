"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from donorscope.llm import whitening


@pytest.mark.parametrize("spectrum", [np.linspace(2, 1, 40), 10.0 ** -np.arange(40), np.ones(40), [5, 4, 3] + [0] * 37,
                                      np.repeat([3.0, 2.0], 20), np.zeros(40)])
def test_components_of_any_spectrum(spectrum):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(40, 40)))[0]
    covariance = turn * np.asarray(spectrum, float) @ turn.T
    values, vectors, image = whitening.leading_components(lambda block: covariance @ block, 40, 8)
    assert np.allclose(values, spectrum[:8], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12) and np.allclose(image, covariance @ vectors)
    assert np.allclose(covariance @ vectors, vectors * values, atol=1e-11)


def test_whitened_rows(spark):
    draw = np.random.default_rng(7)
    values = draw.normal(size=(300, 12)) * np.linspace(3, 1, 12) + 5
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0] * 3)]
    rows = [(i, v.tolist()) for i, v in enumerate(values.astype(np.float32))] + [(None, [0.0] * 12)]
    rows += rows[:4]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<float>, x int, n int")
    found = whitening.whiten(frame).toPandas()
    assert len(found) == 8 * len(rows)
    whole = np.floor(1024 * np.array([r[1] for r in rows])).astype(int) + 100_000
    n, total = len(whole), whole.sum(axis=0)
    variance, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    variance, vectors = variance[::-1], vectors[:, ::-1]
    expected = (whole - total / n) @ vectors[:, :8] / np.sqrt(variance[:8])
    one = found[found.vec_id == 17].sort_values("component")
    assert np.allclose(one.whitened.abs(), np.abs(expected[17]), atol=1e-9)
    assert one.deviation.tolist() == [int(((n * whole[17] - total)**2).sum())] * 8 and set(found.n) == {n}
    assert np.allclose(one.explained, variance[:8] / variance.sum()) and found.identity_error.max() < 1e-9


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema)).collect()
    assert [(r.component, r.whitened, r.deviation, r.identity_error) for r in one] == [(1, 0.0, 0, 1.0), (2, 0.0, 0, 1.0)]


def test_deviations_beyond_64_bits_are_null():
    centre = whitening.Centre(3, np.array([2**40]), np.array([1]))
    assert whitening.exact_deviations(np.array([[2**40], [2**50]]), centre) == [1, None]
