"""Regressors of the score on the encoded predictors, all fitted by MLlib.

Linear penalties are stated per training objective and converted to MLlib's
parameters. MLlib's normal-equation solver scales the label by its population
standard deviation sigma before penalising, so for the objective

    RSS / (2n) + l1 * |w|_1 + (l2 / 2) * |w|^2

the equivalent setting is regParam = l1 + l2 * sigma and
elasticNetParam = l1 / regParam, with standardization off (numerics are already
standardised; one-hot slots stay raw). Ridge as `RSS + alpha * |w|^2` is
l1 = 0, l2 = alpha / n.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NORMAL_SOLVER_MAX_FEATURES = 4096


@dataclass(frozen=True)
class LinearSpec:
    family: str  # ridge, lasso, elastic_net
    alpha: float
    ratio: float | None = None

    def penalties(self, n: int) -> tuple[float, float]:
        """(l1, l2) of the objective RSS/(2n) + l1|w|_1 + l2/2 |w|^2."""
        if self.family == "ridge":
            # RSS + alpha|w|^2 = 2n * (RSS/(2n) + (alpha/(2n))|w|^2), so l2 = alpha / n.
            return 0.0, (self.alpha / n) if n else 0.0
        if self.family == "lasso":
            return self.alpha, 0.0
        r = 0.5 if self.ratio is None else self.ratio
        return self.alpha * r, self.alpha * (1.0 - r)


def linear_estimator(spec: LinearSpec, n: int, label_std: float, width: int,
                     features: str = "features", label: str = "score",
                     max_iter: int = 10_000, tol: float | None = None) -> LinearRegression:
    l1, l2 = spec.penalties(n)
    solver = "normal" if width <= NORMAL_SOLVER_MAX_FEATURES else "l-bfgs"
    if tol is None:  # only the iterative solver reads the rows again in each step
        tol = 1e-14 if solver == "normal" else 1e-10
    sigma = label_std if label_std and label_std > 0 else 1.0
    if solver == "l-bfgs" and n > 1:
        # The iterative solver scales by the sample standard deviation instead.
        sigma *= (n / (n - 1)) ** 0.5
    reg = l1 + l2 * sigma
    enet = (l1 / reg) if reg > 0 else 0.0
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol="prediction",
                            regParam=reg, elasticNetParam=enet, standardization=False,
                            fitIntercept=True, solver=solver, maxIter=max_iter, tol=tol)


def label_moments(train: DataFrame, label: str = "score") -> tuple[int, float]:
    r = train.agg(F.count(label).alias("n"), F.stddev_pop(label).alias("s")).first()
    return int(r["n"]), float(r["s"] or 0.0)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: its pipeline stages, and its weight for every slot of the features."""

    stages: list
    coefficients: DenseVector
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        return PipelineModel(stages=self.stages).transform(rows)


def least_variance(l1: float, label_variance: float) -> float:
    """An input whose variance is not above this has weight 0 under the penalty l1.

    The optimum's residuals vary no more than the label, so by Cauchy-Schwarz the pull on an
    input is at most the product of both standard deviations.
    """
    return (1 - 1e-9) * l1 * l1 / label_variance if label_variance > 0 else 0.0


def fit_linear(train: DataFrame, spec: LinearSpec, width: int, label: str = "score",
               moments: tuple[int, float] | None = None) -> LinearFit:
    """Fit one model. Under an L1 penalty, slots too rare to have a weight are left out first,
    so that the solver's width depends on the penalty and not on how many names occur."""
    n, s = moments or label_moments(train, label)
    l1, _ = spec.penalties(n)
    if not l1 or not n:
        model = linear_estimator(spec, n, s, width, label=label).fit(train)
        return LinearFit([model], model.coefficients, model.intercept)
    variance = train.agg(Summarizer.variance(F.col("features"))).first()[0].toArray()
    used = np.flatnonzero(~(variance <= least_variance(l1, s * s)))
    used = used if len(used) else np.arange(1)
    slicer = VectorSlicer(inputCol="features", outputCol="used_features", indices=used.tolist())
    model = linear_estimator(spec, n, s, len(used), "used_features", label).fit(slicer.transform(train))
    weights = np.zeros(width)
    weights[used] = model.coefficients.toArray()
    return LinearFit([slicer, model], DenseVector(weights), model.intercept)


TREE_PRESETS = {
    "decision_tree": dict(maxDepth=4, minInstancesPerNode=5),
    # 300 trees, depth 12, at least 2 rows per leaf (which also means at least 4 rows to
    # split), every predictor tried at each split, bootstrap samples.
    "random_forest_v2": dict(numTrees=300, maxDepth=12, minInstancesPerNode=2,
                             featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True),
    "random_forest_v1": dict(numTrees=200, maxDepth=6, minInstancesPerNode=4,
                             featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True),
}

# Boosted presets: 300 rounds at learning rate 0.05 each.
GBT_PRESETS = {
    "gbt_depth6": dict(maxDepth=6, subsamplingRate=0.8, featureSubsetStrategy="0.8"),
    "gbt_depth8": dict(maxDepth=8, subsamplingRate=0.8, featureSubsetStrategy="0.8"),
    "gbt_mae": dict(maxDepth=6, lossType="absolute"),
    "hist_gbt": dict(maxDepth=6, maxBins=255),
}
GBT_ROUNDS = 300
GBT_RATE = 0.05
SEED = 42


def tree_estimator(kind: str, features: str = "features", label: str = "score"):
    if kind == "decision_tree":
        return DecisionTreeRegressor(featuresCol=features, labelCol=label, seed=SEED,
                                     **TREE_PRESETS[kind])
    if kind.startswith("random_forest"):
        return RandomForestRegressor(featuresCol=features, labelCol=label, seed=SEED,
                                     **TREE_PRESETS[kind])
    if kind in GBT_PRESETS:
        return GBTRegressor(featuresCol=features, labelCol=label, seed=SEED, maxIter=GBT_ROUNDS,
                            stepSize=GBT_RATE, **GBT_PRESETS[kind])
    raise ValueError(f"unknown tree preset {kind!r}")


def fit_pipeline(design: PipelineModel, estimator, train_raw: DataFrame) -> PipelineModel:
    """Preprocessing (already fitted) + estimator as one persistable PipelineModel."""
    feats = design.transform(train_raw)
    model = estimator.fit(feats)
    return PipelineModel(stages=list(design.stages) + [model])

