"""Jobs over recorded model-comparison runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import runs as rn
from panelcast.sources import tables


def flatten_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, model entry and split with its metrics."""
    return rn.flatten(tables.run_metrics(spark, data_dir))


_FLAT = """
WITH e AS (
  SELECT run_id, created_at, feature_set, unnest(generate_series(1, len(model_results))) AS position,
    unnest(model_results) AS e FROM run_metrics
),
flat AS (
  SELECT run_id, created_at, feature_set, position::INTEGER AS position, e.model AS model, s.split,
    CASE WHEN isnan(s.m.mae) THEN NULL ELSE s.m.mae END AS mae,
    CASE WHEN isnan(s.m.rmse) THEN NULL ELSE s.m.rmse END AS rmse,
    CASE WHEN isnan(s.m.r2) THEN NULL ELSE s.m.r2 END AS r2
  FROM e, (SELECT 'validation' AS split, e.validation AS m UNION ALL SELECT 'test', e.test) s
  WHERE s.m IS NOT NULL
)"""

FLATTEN_RUN_METRICS_SQL = _FLAT + " SELECT * FROM flat"


def recorded_winner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did each run's recorded winner have the lowest validation MAE, and by what margin?"""
    return rn.winner_check(tables.run_metrics(spark, data_dir))


_CHECK = _FLAT + """,
v AS (SELECT run_id, position, model, mae FROM flat WHERE split = 'validation' AND mae IS NOT NULL),
r AS (SELECT run_id, model, mae, row_number() OVER (PARTITION BY run_id ORDER BY mae, position) AS rk FROM v),
chk AS (
  SELECT m.run_id, b.model AS best_model, b.mae AS best_mae,
    CASE WHEN b.model IS NULL THEN NULL WHEN s.mae IS NULL THEN 0.0 ELSE s.mae - b.mae END AS margin,
    m.winner AS recorded, coalesce(m.winner = b.model, false) AS agrees
  FROM run_metrics m LEFT JOIN r b ON b.run_id = m.run_id AND b.rk = 1
  LEFT JOIN r s ON s.run_id = m.run_id AND s.rk = 2
)"""

RECORDED_WINNER_CHECK_SQL = _CHECK + " SELECT * FROM chk"


def best_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature set and model family, the best recorded validation entry and ties."""
    return rn.best_per_model(flatten_run_metrics(spark, data_dir))


_BEST = _FLAT + """,
v AS (SELECT * FROM flat WHERE split = 'validation' AND mae IS NOT NULL),
b AS (
  SELECT feature_set, model, run_id, position, mae,
    count(*) OVER (PARTITION BY feature_set, model, mae) - 1 AS ties,
    row_number() OVER (PARTITION BY feature_set, model ORDER BY mae, created_at, run_id, position) AS rk
  FROM v
)"""

BEST_PER_MODEL_SQL = _BEST + " SELECT feature_set, model, run_id, position, mae, ties FROM b WHERE rk = 1"


def rank_models(spark: SparkSession, data_dir: str, feature_set: str = "v2") -> DataFrame:
    """Model families of one feature set ranked by best validation MAE, with the margin."""
    return rn.rank_models(best_per_model(spark, data_dir), feature_set)


RANK_MODELS_SQL = _BEST + """,
x AS (SELECT model, mae, (row_number() OVER (ORDER BY mae, model))::INTEGER AS rank
      FROM b WHERE rk = 1 AND feature_set = 'v2')
SELECT model, mae, rank, (SELECT model FROM x WHERE rank = 1) AS winner,
  coalesce((SELECT mae FROM x WHERE rank = 2) - (SELECT mae FROM x WHERE rank = 1), 0.0) AS margin
FROM x"""


def materiality(spark: SparkSession, data_dir: str, min_gain: float = 0.05) -> DataFrame:
    """Per run, whether the best challenger materially improves on the recorded champion."""
    return rn.materiality(tables.run_metrics(spark, data_dir), min_gain)


MATERIALITY_SQL = _CHECK + """,
te AS (SELECT run_id, position, model, mae FROM flat WHERE split = 'test'),
va AS (SELECT run_id, position, model, mae FROM flat WHERE split = 'validation'),
ents AS (
  SELECT e.run_id, e.position, e.e.model AS model,
    (SELECT mae FROM va WHERE va.run_id = e.run_id AND va.position = e.position) AS vmae,
    (SELECT mae FROM te WHERE te.run_id = e.run_id AND te.position = e.position) AS tmae
  FROM (SELECT run_id, unnest(generate_series(1, len(model_results))) AS position, unnest(model_results) AS e FROM run_metrics) e
),
champ AS (
  SELECT run_id, model, vmae, tmae FROM (SELECT ents.*, row_number() OVER (PARTITION BY run_id, model ORDER BY position) AS rk FROM ents) WHERE rk = 1
),
chal AS (
  SELECT run_id, model, vmae, tmae FROM (SELECT ents.*, row_number() OVER (PARTITION BY run_id ORDER BY vmae, position) AS rk FROM ents WHERE vmae IS NOT NULL) WHERE rk = 1
),
x AS (
  SELECT c.run_id, c.recorded AS champion, c.best_model AS challenger, ch.vmae - hl.vmae AS gain,
    ch.tmae AS ct, hl.tmae AS ht
  FROM chk c LEFT JOIN champ ch ON ch.run_id = c.run_id AND ch.model = c.recorded
  LEFT JOIN chal hl ON hl.run_id = c.run_id
  WHERE c.recorded IS NOT NULL AND c.best_model IS NOT NULL
),
y AS (
  SELECT *, CASE WHEN challenger = champion THEN 'same_model'
    WHEN NOT coalesce(gain >= 0.05, false) THEN 'gain_too_small'
    WHEN ct IS NULL OR ht IS NULL THEN 'missing_test'
    WHEN ht > ct THEN 'test_worse' END AS reason FROM x
)
SELECT run_id, champion, challenger, gain, reason IS NULL AS material, reason FROM y"""
