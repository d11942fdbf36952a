"""Scoring with saved models: requests, the coming year and every kind of benchmark winner."""

import json

import pytest
from pyspark.sql import functions as F

from panelcast.plans import forecast_jobs, model_jobs, panel_jobs

KEYS = list(model_jobs.KEYS)


def test_next_year_forecast_margins_hold_on_past_rows(spark, small_dir):
    found = forecast_jobs.next_year_forecast(spark, small_dir).toPandas()
    panel = panel_jobs.build_feature_table(spark, small_dir)
    assert len(found) == panel.select("institution_id", "programme_id").distinct().count()
    assert (found.target_year == panel.agg(F.max("year")).first()[0] + 1).all()
    assert (found.groupby("state").margin.nunique() == 1).all() and found.prediction.notna().all()
    rows = panel_jobs.modeling_rows(spark, small_dir).where("year = 2024")
    past = model_jobs.fit_lasso(spark, small_dir).join(rows, KEYS).toPandas()
    errors = (past.score - past.prediction).abs()
    normal = errors[past.depth > 1]
    margin = found[found.state == "normal"].margin.iloc[0]
    assert (normal <= margin).mean() >= 0.9 and (normal < margin).mean() < 0.9
