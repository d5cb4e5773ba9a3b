"""Whitened vectors against the eigenvectors of their covariance matrix."""

from __future__ import annotations

import numpy as np

from tradebook.llm.whitening import whitened


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")


def test_against_eigenvectors(spark):
    random = np.random.default_rng(9)
    vectors = random.normal(size=(500, 6)) @ np.diag([5, 3, 2, 1, 0.5, 1e-3]) @ np.linalg.qr(random.normal(size=(6, 6)))[0] + 100
    vectors[50:90] = vectors[50]  # repeated vectors count once
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0])]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(*r, "x") for r in odd] + [(None, vectors[3].tolist(), "x")]
    found = whitened(table(spark, rows)).toPandas()
    assert len(found) == 501 * 4 and found["identity_error"].max() < 1e-9
    x = np.floor(256 * vectors)
    fitted = np.unique(x, axis=0)
    spread, turned = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - fitted.mean(axis=0)) @ turned[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])
    known = found[found["vec_id"].notna()]
    values = known.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-8)
    assert np.allclose(known["explained"].to_numpy()[:4], spread[::-1][:4] / spread.sum(), rtol=1e-9)
    away = ((len(fitted) * x - fitted.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in known[known["component"] == 1].sort_values("vec_id")["deviation"]] == [int(d) for d in away]


def test_dependent_equal_and_missing_vectors(spark):
    plane = [(k, [float(k), float(k * k % 17), float(k + k * k % 17), 4.0], "x") for k in range(40)]
    found = whitened(table(spark, plane)).toPandas()
    assert set(found["component"]) == {1, 2} and found["identity_error"].max() < 1e-9
    assert whitened(table(spark, [(k, [1.0, 2.0], "x") for k in range(5)])).count() == 0
    assert whitened(table(spark, [])).count() == 0


def test_deviation_beyond_a_long(spark):
    rows = [(k, [1e12 * k, 0.0], "x") for k in range(3)]
    found = {r["vec_id"]: int(r["deviation"]) for r in whitened(table(spark, rows)).collect()}
    step = 256 * 10**12
    assert found == {k: (3 * step * k - 3 * step) ** 2 for k in range(3)}
