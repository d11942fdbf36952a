"""Learned models checked against exact solutions and their defining properties."""

import numpy as np
import pytest
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from panelcast.operators import models as md
from panelcast.plans import model_jobs


def _train_arrays(d):
    tr = d.train.select(vector_to_array("features").alias("x"), "score").toPandas()
    return np.stack(tr.x.to_numpy()), tr.score.to_numpy()


def test_ridge_matches_closed_form(spark, small_dir):
    d = model_jobs.design(spark, small_dir)
    x, y = _train_arrays(d)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    got = model_jobs.fit_ridge(spark, small_dir).toPandas()
    assert np.abs(got.coefficient.to_numpy()[:-1] - w).max() < 1e-6


def test_lasso_optimality_conditions(spark, small_dir):
    """Subgradient conditions of RSS/(2n) + alpha |w|_1 at the fitted coefficients."""
    d = model_jobs.design(spark, small_dir)
    x, y = _train_arrays(d)
    m = md.fit_linear(d.train, md.LinearSpec("lasso", 1.0), d.width)
    w, b = m.coefficients.toArray(), m.intercept
    grad = x.T @ (y - b - x @ w) / len(y)
    nz = w != 0
    assert np.allclose(grad[nz], np.sign(w[nz]) * 1.0, atol=1e-4)
    assert np.all(np.abs(grad[~nz]) <= 1.0 + 1e-4)
    assert abs(np.mean(y - b - x @ w)) < 1e-6


def test_lasso_leaves_rare_slots_out_before_it_solves(spark):
    rows = [(Vectors.sparse(1001, {0: float(i % 7), 1 + i % 1000: 1.0}), 100.0 + 5 * (i % 7)) for i in range(2000)]
    fit = md.fit_linear(spark.createDataFrame(rows, ["features", "score"]), md.LinearSpec("lasso", 1.0), 1001)
    assert fit.stages[-1].coefficients.size == 1 and fit.coefficients.size == 1001
    assert fit.coefficients[0] == pytest.approx(5 - 1 / 4, abs=0.01)


def test_tree_importances_sum_to_one(spark, small_dir):
    imp = model_jobs.tree_importance(spark, small_dir).toPandas()
    assert len(imp) == 18 and (imp.importance >= 0).all()
    assert abs(imp.importance.sum() - 1.0) < 1e-9


def test_decision_tree_laws(spark, small_dir):
    out = model_jobs.fit_decision_tree(spark, small_dir).toPandas()
    d = model_jobs.design(spark, small_dir)
    _, y = _train_arrays(d)
    assert out.prediction.nunique() <= 16
    assert out.prediction.min() >= y.min() - 1e-9 and out.prediction.max() <= y.max() + 1e-9
