"""Whitening against a full eigendecomposition in memory."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm import whitening as W


def grid_rows(spark, vectors, scale=64, shift=1_000_000):
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, length string")
    return table.select("vec_id", "length", F.transform(W.on_grid(F.col("vector"), scale), lambda x: x + shift).alias("grid"))


def test_matches_full_decomposition(spark, monkeypatch):
    monkeypatch.setattr(W, "BLOCK_BYTES", 4000)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 40)) * np.linspace(3, 2, 40)  # no clear gap between the variances
    odd = [None, [], [1.0, None], [float("nan")] * 40, [float("inf")] * 40, [1e300] * 40]
    rows = grid_rows(spark, [*vectors.tolist(), *odd])
    fitted = W.fit_whitening(rows, 10)
    assert fitted[40].products > 2  # 18 directions are kept, fewer than there are
    x = np.floor(vectors * 64) + 1_000_000
    moved = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(moved.T @ moved / len(x))
    want = (moved @ directions / np.sqrt(values))[:, ::-1][:, :10]
    got = W.whitened_vectors(rows, fitted, "vec_id").toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.nunique() == 400 and len(got) == 4000 and set(got.n) == {400}
    found = got.whitened.to_numpy().reshape(400, 10)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert got.explained.to_numpy()[:10] == pytest.approx(values[::-1][:10] / values.sum(), rel=1e-12)
    assert got.identity_error.max() < 1e-12
    exact = [sum((len(x) * int(c) - int(s))**2 for c, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert got.deviation.to_numpy()[::10].tolist() == exact


def test_few_directions_and_two_lengths(spark):
    """Each length is whitened by itself, and directions without variance are left out."""
    flat = [[float(i), 2.0 * i, 7.0] for i in range(6)]
    rows = grid_rows(spark, [*flat, [1.0, 0.0], [0.0, 1.0], [1.0, 1.0], *[[5.0]] * 3], scale=1)
    out = W.whitened_vectors(rows, W.fit_whitening(rows, 4), "vec_id").collect()
    assert sorted({(r.vec_id, r.component) for r in out}) == [(i, 1) for i in range(6)] + [(i, c) for i in (6, 7, 8) for c in (1, 2)]
    assert {r.n for r in out} == {6, 3}
    assert sum(r.whitened**2 for r in out if r.n == 6) == pytest.approx(6)


def test_no_vectors(spark):
    rows = grid_rows(spark, [None, []])
    assert W.whitened_vectors(rows, W.fit_whitening(rows, 4), "vec_id").collect() == []


def test_deviation_beyond_a_long_is_null():
    model = W.Whitening(2**31, [0, 0], *[np.empty(0)] * 3, 0.0)
    assert model.deviations(np.array([[1, 1], [2, 1], [1, 0]])).to_pylist() == [None, None, 2**62]
