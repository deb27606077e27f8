"""Scaling and principal components against hand results and a dense eigen-decomposition."""

import numpy as np
import pytest

from assocflow.operators.features import explained_variance, fit_minmax, fit_pca

ROWS = [[1.0, 7.0, 2.0], [2.0, 7.0, 5.0], [4.0, 7.0, 3.0], [9.0, 7.0, 1.0]]


def test_minmax_hand_case(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(ROWS)], "row_id long, features array<double>")
    model = fit_minmax(df)
    got = [r["scaled"] for r in model.transform(df).orderBy("row_id").collect()]
    want = [[0, 0.5, 0.25], [0.125, 0.5, 1], [0.375, 0.5, 0.5], [1, 0.5, 0]]
    assert np.allclose(got, want)


def test_explained_variance_hand_case(spark):
    df = spark.createDataFrame([(r,) for r in ROWS], "scaled array<double>")
    model = fit_pca(df, "scaled")
    ratios = [r["ratio"] for r in explained_variance(spark, model).orderBy("component").collect()]
    assert ratios == pytest.approx([0.891444, 0.108556, 0.0], abs=1e-6)
    assert np.cumsum(ratios)[1] >= 0.95


def test_pca_matches_numpy_up_to_sign_rule(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 3))
    data = np.hstack([base, base @ rng.normal(size=(3, 3)) + 0.1 * rng.normal(size=(400, 3))])
    df = spark.createDataFrame([(row.tolist(),) for row in data], "scaled array<double>").repartition(5)
    model = fit_pca(df, "scaled")
    cov = np.cov(data, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for i in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, i])), i] < 0:
            vecs[:, i] *= -1
    assert np.allclose(model.eigenvalues, vals, atol=1e-9)
    assert np.allclose(np.asarray(model.components), vecs, atol=1e-6)
    projected = np.asarray([list(r) for r in df.select(*model.projection("scaled")).collect()])
    raw = np.asarray([r["scaled"] for r in df.collect()])
    assert np.allclose(projected, raw @ vecs, atol=1e-9)
