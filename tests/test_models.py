"""Model fitting on small made-up tables with planted structure."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from assocflow.plans import modelling


def _svr_objective(x, y, b, w, c=1.0, eps=0.1):
    return 0.5 * w @ w + c * np.maximum(0.0, np.abs(y - x @ w - b) - eps).sum()


def _brute_force_svr(x, y, iters=20000):
    """Brute-force check: subgradient descent with a decaying step, keeping the best iterate."""
    n, d = x.shape
    theta = np.zeros(d + 1)
    theta[0] = np.median(y)
    best = (np.inf, theta.copy())
    for t in range(1, iters + 1):
        b, w = theta[0], theta[1:]
        r = y - x @ w - b
        s = np.where(np.abs(r) > 0.1, np.sign(r), 0.0)
        g = np.concatenate([[-s.sum()], w - x.T @ s])
        theta = theta - (0.5 / np.sqrt(t)) * g / max(1.0, np.linalg.norm(g))
        j = _svr_objective(x, y, theta[0], theta[1:])
        if j < best[0]:
            best = (j, theta.copy())
    return best


def test_clustering_keeps_the_vectors_alone(spark, monkeypatch):
    """Every round reads the stored rows, so texts and ids that it does not use are not stored."""
    seen = []
    fit = modelling.KMeans.fit
    monkeypatch.setattr(modelling.KMeans, "fit", lambda self, data: seen.append(data.columns) or fit(self, data))
    rows = spark.createDataFrame([(i, [float(i % 3), 1.0], "trait") for i in range(30)], "row_id long, features array<double>, label string")
    model = modelling.fit_kmeans(rows)
    assert seen == [["vec"]]
    assert sorted(round(float(c[0])) for c in model.clusterCenters()) == [0, 1, 2]
