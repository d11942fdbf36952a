"""Jobs without reference SQL, checked by what must hold for their results."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from panelcast.plans import (bundle_jobs, common, model_jobs, profile_jobs
                             )


def _shifted(design):
    design.rows = design.rows.withColumn("score", F.col("score") + F.col("depth"))
    return design


def test_estimates_stay_within_their_error(spark, small_dir):
    current = common.current(spark, small_dir).where("year is not null").toPandas()
    exact = current.groupby("year").apply(lambda g: len(g[["institution_id", "programme_id"]].drop_duplicates()))
    found = profile_jobs.approx_distinct_entities(spark, small_dir).toPandas().set_index("year").entities
    assert set(found.index) == set(exact.index) and (abs(found - exact) <= 0.05 * exact).all()
    for row in profile_jobs.approx_score_quantiles(spark, small_dir).collect():
        scores = np.sort(current[current.year == row.year].global_score.dropna())
        assert row.n == len(scores)
        for share, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            first, last = np.searchsorted(scores, value), np.searchsorted(scores, value, "right")
            assert last > first and first - 1 <= (share + 0.01) * row.n and last + 1 >= (share - 0.01) * row.n


def test_every_bundle_is_ranked_by_validation_error(spark, small_dir, monkeypatch):
    found = bundle_jobs.bundle_benchmark(spark, small_dir).toPandas().sort_values("rank")
    assert found.valid_mae.is_monotonic_increasing and found.winner.tolist() == [True] + [False] * (len(found) - 1)
    one = bundle_jobs.bundle_metrics(spark, small_dir, found.bundle_id.iloc[2]).where("split = 'validation'").first()
    assert one.mae == pytest.approx(found.valid_mae.iloc[2]) and one.r2 == pytest.approx(found.valid_r2.iloc[2])
    rows = bundle_jobs.panel_jobs.modeling_rows
    monkeypatch.setattr(bundle_jobs.panel_jobs, "modeling_rows", lambda *a: rows(*a).where("year < 2020"))
    empty = bundle_jobs.bundle_benchmark(spark, small_dir).toPandas()
    assert len(empty) == len(found) and empty.valid_mae.isna().all()


def test_coefficients_reproduce_the_served_predictions(spark, small_dir):
    table = model_jobs.coefficient_table(spark, small_dir).toPandas()
    d = model_jobs.design(spark, small_dir)
    weights = table.set_index("term").coefficient
    rows = d.rows.select(*model_jobs.KEYS, vector_to_array("features").alias("x")).join(
        model_jobs.fit_lasso(spark, small_dir), list(model_jobs.KEYS)).toPandas()
    guess = np.stack(rows.x.to_numpy()) @ weights[d.prep.slot_names()].to_numpy() + weights["intercept"]
    assert np.allclose(guess, rows.prediction) and (table.nonzero == (table.coefficient != 0)).all()
    kept = set(table[(table.kind == "numeric") & table.nonzero].term)
    changes = model_jobs.support_diff(spark, small_dir, tuple(kept)).where("change <> 'onehot'").toPandas()
    assert set(changes.feature) == kept and set(changes.verdict) == {"UNCHANGED"}
    other = model_jobs.support_diff(spark, small_dir, ("std_3",)).toPandas()
    assert dict(zip(other.feature, other.change))["std_3"] in ("dropped", "kept") and set(other.verdict) == {"CHANGED"}


def test_elastic_net_is_optimal(spark, small_dir):
    d = model_jobs.design(spark, small_dir)
    rows = d.train.select(vector_to_array("features").alias("x"), "score").toPandas()
    x, y = np.stack(rows.x.to_numpy()), rows.score.to_numpy()
    found = model_jobs.fit_elastic_net(spark, small_dir).toPandas().coefficient.to_numpy()
    w, b = found[:-1], found[-1]
    slope = x.T @ (y - b - x @ w) / len(y) - 0.5 * w
    assert np.allclose(slope[w != 0], 0.5 * np.sign(w[w != 0]), atol=1e-3) and (abs(slope[w == 0]) <= 0.501).all()
