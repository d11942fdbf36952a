"""Models fitted from summed cross-products: optimality, and independence of later years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from panelcast.operators import cross_products as cp
from panelcast.operators.models import LinearSpec
from panelcast.plans import model_jobs, panel_jobs
from panelcast.spec import NUMERIC_PREDICTORS


@pytest.fixture(scope="module")
def design(spark, small_dir):
    return model_jobs.design(spark, small_dir)


@pytest.fixture(scope="module")
def sums(design):
    slots = cp.Slots.of(design.train)
    return cp.TrainingSums(slots, cp.sum_products(design.train, slots),
                           cp.medians(design.train, [2023])[2023])


@pytest.mark.parametrize("spec", [LinearSpec("ridge", 1.0), LinearSpec("ridge", 100.0),
                                  LinearSpec("lasso", 1.0), LinearSpec("lasso", 0.01),
                                  LinearSpec("elastic_net", 0.1, 0.5), LinearSpec("elastic_net", 10.0, 0.9)])
def test_fits_are_optimal_on_the_encoded_rows(design, sums, spec):
    """No weight can move without raising RSS/(2n) + l1 |w| + l2/2 w^2 of the design rows."""
    rows = design.train.select(vector_to_array("features").alias("x"), "score").toPandas()
    x, y = np.stack(rows.x.to_numpy()), rows.score.to_numpy()
    w, converged = sums.fit(spec)
    names = [*sums.slots.spec.numeric, *(f"{c}={v}" for c, v in sums.slots.categories)]
    w = w[[names.index(n) for n in design.prep.slot_names()]]
    l1, l2 = spec.penalties(len(y))
    off = y - y.mean() - (x - x.mean(axis=0)) @ w
    slope = x.T @ off / len(y) - l2 * w
    assert converged and sums.n == len(y)
    assert np.abs(slope - l1 * np.sign(w))[w != 0].max(initial=0) < 1e-5
    assert (np.abs(slope[w == 0]) <= l1 + 1e-5).all()


def test_weak_penalties_reach_the_optimum_with_thousands_of_names():
    """20,001 names, each in one place, under penalties that leave most of them a weight."""
    n, spec = 60_000, cp.DEFAULT_SPEC
    random, name = np.random.default_rng(1), np.arange(n) % 20_001
    values = {c: name if c == "institution_name" else name % 7 for c in spec.categorical}
    slots = cp.Slots(spec, {(c, str(v)): 0 for c in spec.categorical for v in np.unique(values[c])})
    first = slots.constant + 2
    slots = cp.Slots(spec, {x: first + i for i, x in enumerate(slots.categories)})
    numbers = random.normal(size=(n, len(spec.numeric)))
    score = 150 + numbers[:, 0] + random.normal(size=20_001)[name]
    dense = np.column_stack([numbers, np.zeros_like(numbers), np.ones(n), score])
    chosen = [np.array([slots.categories[c, str(v)] for v in values[c]]) for c in spec.categorical]
    parts = [(np.repeat(np.arange(first), first), np.tile(np.arange(first), first), (dense.T @ dense).ravel())]
    for at, a in enumerate(chosen):
        parts += [(np.full(n, i), a, dense[:, i]) for i in range(first)]
        parts += [(a, b, np.ones(n)) for b in chosen[at:]]
    products = pd.DataFrame(dict(zip("ijs", map(np.concatenate, zip(*parts)))))
    products = products[products.i <= products.j].groupby(["i", "j"], as_index=False).s.sum()
    sums = cp.TrainingSums(slots, products, np.zeros(len(spec.numeric)), 1e-5)
    w = None
    for alpha in (0.001, 0.0001):
        w, converged = sums.fit(LinearSpec("elastic_net", alpha, 0.1), w)
        assert converged
    assert (w != 0).sum() > 10_000


@pytest.mark.parametrize("alpha", [0.001, 1.0, 100.0])
def test_ridge_of_the_largest_category_last_equals_the_joint_solution(design, sums, alpha):
    products = cp.sum_products(design.train, sums.slots)
    weights = cp.ridge_weights(sums.slots, products, cp.medians(design.train, [2023])[2023], [alpha])[:, 0]
    expected = sums.raw_weights(sums.fit(LinearSpec("ridge", alpha))[0])
    assert np.allclose(np.delete(weights, sums.slots.constant + 1), np.delete(expected, sums.slots.constant + 1),
                       atol=1e-6)


def test_rare_categories_left_out_change_no_lasso(design, sums):
    products = cp.sum_products(design.train, sums.slots)
    fewer = cp.TrainingSums(sums.slots, products, cp.medians(design.train, [2023])[2023], 5.0)
    assert len(fewer.kept) < len(sums.kept)
    for spec in (LinearSpec("lasso", 5.0), LinearSpec("lasso", 8.0)):
        pairs = fewer.raw_weights(fewer.fit(spec)[0]), sums.raw_weights(sums.fit(spec)[0])
        assert np.allclose(*pairs, atol=1e-5)
