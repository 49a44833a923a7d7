"""The sparse ridge solver and the text model against dense solutions in NumPy."""

import math

import numpy as np
import pytest

from lendcast.ml.sparse_ridge import ALL_ROWS, Design, System
from tests.test_model_jobs import fold


def dense(x, y, penalty):
    """Weights, intercept last, of the penalised least squares on all rows."""
    mean, n = x.mean(axis=0), len(y)
    centred = x - mean
    w = np.linalg.solve(centred.T @ centred / n + np.diag(penalty), centred.T @ (y - y.mean()) / n)
    return np.append(w, y.mean() - mean @ w)


def test_solver_equals_the_dense_solution(spark):
    draw = np.random.default_rng(1)
    x = draw.random((60, 90)) * (draw.random((60, 90)) < 0.1)
    x[7] = 0  # a row without features
    y = x @ draw.normal(size=90) * 3 + draw.normal(size=60) + 5
    rows = spark.createDataFrame([(i, float(v), i % 3) for i, v in enumerate(y)], "id long, label double, fold int").repartition(4)
    features = spark.createDataFrame([(int(i), "ab"[int(j) % 2], f"{j:03}", float(x[i, j])) for i, j in np.argwhere(x)],
                                     "id long, kind string, feature string, feature_value double")
    used = sorted({int(j) for j in np.argwhere(x)[:, 1]})
    systems = [System({"a": 0.01, "b": p}, f) for p in (0.001, 1.0) for f in (ALL_ROWS, 0, 2)]
    weights, errors = Design(rows, features, "id").solve(systems)
    for system, w, error in zip(systems, weights.T, errors):
        train = np.arange(60) % 3 != system.left_out
        want = dense(x[train][:, used], y[train], np.array([system.penalties["ab"[j % 2]] for j in used]))
        assert np.allclose(w, want, atol=1e-7)
        missed = y[~train] - x[~train][:, used] @ want[:-1] - want[-1]
        assert math.isclose(error, (missed ** 2).sum(), rel_tol=1e-6, abs_tol=1e-9)


def test_solved_systems_leave_the_passes(spark, monkeypatch):
    widths, summed = [], Design._summed
    monkeypatch.setattr(Design, "_summed", lambda self, of: widths.append((x := summed(self, of)).shape[-1]) or x)
    rows = spark.createDataFrame([(i, float(i * i % 7), 0) for i in range(30)], "id long, label double, fold int")
    features = spark.createDataFrame([(i, "a", f"{j}", 1.0 + i % (j + 2)) for i in range(30) for j in range(6)],
                                     "id long, kind string, feature string, feature_value double")
    Design(rows, features, "id").solve([System({"a": 1e-4}), System({"a": 1e12})])
    assert widths[1] == 2 and widths[-2] == 1
