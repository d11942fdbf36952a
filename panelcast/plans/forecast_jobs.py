"""Forecast and diagnosis jobs: as-of inputs per ask, scored and banded; the
dominant linear driver of each programme's latest score."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import confidence_state, score_band
from panelcast.functions.frames import with_scalars
from panelcast.operators import asof
from panelcast.operators import bundles as bd
from panelcast.operators import recommend as rc
from panelcast.operators.models import LinearSpec, fit_linear
from panelcast.operators.panel import latest_per_entity
from panelcast.plans import common, model_jobs
from panelcast.plans.sql_parts import ALL_CTES, CURRENT_RESULTS_CTE, panel_cte, with_ctes
from panelcast.session import cut_lineage
from panelcast.sources import tables
from panelcast.spec import DEFAULT_BUNDLE, ENTITY, NUMERIC_PREDICTORS


def _asof_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What as-of inputs read of the panel, held since histories, ranks and years all start from it."""
    return (common.panel(spark, data_dir, columns=(*ENTITY, "year", "score", *asof.NAMES))
            .persist(StorageLevel.MEMORY_AND_DISK))


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asked programme's model inputs as of its target year, from earlier rows only."""
    panel = _asof_panel(spark, data_dir)
    return asof.features_as_of(panel, tables.forecast_asks(spark, data_dir))


_ASOF = with_ctes(CURRENT_RESULTS_CTE, panel_cte("cur", "panel")) + """,
lastyr AS (SELECT institution_id, programme_id, max(year) AS last_year FROM panel GROUP BY ALL),
ak AS (
  SELECT a.ask_id, a.institution_id, a.programme_id, a.target_year AS given_year,
    l.last_year IS NOT NULL AS known, coalesce(a.target_year, l.last_year + 1)::INTEGER AS t
  FROM forecast_asks a LEFT JOIN lastyr l USING (institution_id, programme_id)
),
h AS (
  SELECT ak.ask_id, ak.t, p.year, p.score, p.region_name, p.department_name, p.municipality_name,
    p.institution_name, p.programme_name,
    row_number() OVER (PARTITION BY ak.ask_id ORDER BY p.year DESC) AS rn
  FROM ak JOIN panel p USING (institution_id, programme_id) WHERE p.year < ak.t
),
agg AS (
  SELECT ask_id, count(*)::INTEGER AS depth,
    max(score) FILTER (WHERE rn = 1) AS prev_score, max(score) FILTER (WHERE rn = 2) AS s2,
    avg(score) FILTER (WHERE rn <= 2) AS mean_2,
    CASE WHEN count(score) FILTER (WHERE rn <= 2) = 2 THEN stddev_samp(score) FILTER (WHERE rn <= 2) END AS std_2,
    avg(score) FILTER (WHERE rn <= 3) AS mean_3,
    CASE WHEN count(score) FILTER (WHERE rn <= 3) = 3 THEN stddev_samp(score) FILTER (WHERE rn <= 3) END AS std_3,
    max(score) AS prior_max, min(score) AS prior_min, min(year) AS first_year,
    max(region_name) FILTER (WHERE rn = 1) AS region_name,
    max(department_name) FILTER (WHERE rn = 1) AS department_name,
    max(municipality_name) FILTER (WHERE rn = 1) AS municipality_name,
    max(institution_name) FILTER (WHERE rn = 1) AS institution_name,
    max(programme_name) FILTER (WHERE rn = 1) AS programme_name
  FROM h GROUP BY ask_id
),
ts AS (SELECT DISTINCT t FROM ak WHERE known),
st AS (
  SELECT ts.t, p.institution_id, p.programme_id, p.department_name, p.score,
    row_number() OVER (PARTITION BY ts.t, p.institution_id, p.programme_id ORDER BY p.year DESC) AS rn
  FROM ts JOIN panel p ON p.year < ts.t
),
elig AS (
  SELECT s.t, s.department_name, s.score FROM st s
  WHERE s.rn = 1 AND (
    EXISTS (SELECT 1 FROM panel q WHERE q.institution_id = s.institution_id AND q.programme_id = s.programme_id AND q.year = s.t)
    OR NOT EXISTS (SELECT 1 FROM panel q WHERE q.year = s.t))
),
asof_in AS (
  SELECT ak.ask_id, ak.institution_id, ak.programme_id, ak.t AS target_year, g.prev_score, g.mean_2, g.std_2,
    coalesce(g.depth, 0)::INTEGER AS depth, g.mean_3, g.std_3,
    CASE WHEN g.s2 <> 0 THEN (g.prev_score - g.s2) / g.s2 * 100 END AS growth_rate,
    g.prior_max, g.prior_min, g.prev_score - g.prior_max AS gap_to_peak,
    (ak.t - g.first_year)::INTEGER AS tenure,
    CASE WHEN g.prev_score IS NOT NULL AND g.department_name IS NOT NULL THEN
      (1 + (SELECT count(*) FROM elig e WHERE e.t = ak.t AND e.department_name = g.department_name
            AND e.score > g.prev_score))::INTEGER END AS dept_rank,
    g.region_name, g.department_name, g.municipality_name, g.institution_name, g.programme_name
  FROM ak LEFT JOIN agg g USING (ask_id) WHERE ak.known
)"""

FEATURES_AS_OF_SQL = _ASOF + " SELECT * FROM asof_in"


def forecast_entities(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE,
                      tolerance: float = 6.0) -> DataFrame:
    """Per ask: as-of inputs scored by a bundle (year term from the target year), the
    score band, and the observed score at the target year when there is one."""
    panel = _asof_panel(spark, data_dir)
    asks = tables.forecast_asks(spark, data_dir)
    feats = asof.features_as_of(panel, asks).withColumnRenamed("target_year", "year")
    b = bd.load_bundle(tables.model_terms(spark, data_dir), bundle_id)
    scored = feats.select("ask_id", "year", "depth",
                          bd.score_expr(b).alias("prediction"))
    actual = panel.select(*ENTITY, F.col("year"), F.col("score").alias("actual"))
    res = (asks.select("ask_id", *ENTITY, "target_year")
           .join(scored, "ask_id", "left")
           .join(actual, [*ENTITY, "year"], "left"))
    err = F.abs(F.col("actual") - F.col("prediction"))
    status = (F.when(F.col("depth").isNull(), "unknown_entity")
              .when(F.col("depth") == 0, "no_history").otherwise("ok"))
    return res.select(
        "ask_id", *ENTITY, F.coalesce(F.col("year"), F.col("target_year")).alias("target_year"),
        "depth", "prediction", score_band("prediction").alias("band"), "actual",
        err.alias("abs_error"), (err <= tolerance).alias("small_error"), status.alias("status"))


def _fe_sql() -> str:
    from panelcast.plans.sql_parts import bundle_score_cte

    rows = """
fin AS (SELECT ask_id, target_year AS year, prev_score, mean_2, std_2, depth, mean_3, std_3, growth_rate,
  prior_max, prior_min, gap_to_peak, tenure, dept_rank, region_name, department_name,
  municipality_name, institution_name, programme_name FROM asof_in),"""
    return _ASOF + "," + rows + bundle_score_cte("fin", ("ask_id",), "fb").strip("\n") + """
SELECT ak.ask_id, ak.institution_id, ak.programme_id,
  CASE WHEN ak.known THEN ak.t ELSE ak.given_year END AS target_year,
  a.depth, fb.prediction,
  CASE WHEN fb.prediction IS NULL THEN NULL WHEN fb.prediction < 151 THEN 'low'
       WHEN fb.prediction < 172 THEN 'medium' ELSE 'high' END AS band,
  p.score AS actual, abs(p.score - fb.prediction) AS abs_error, abs(p.score - fb.prediction) <= 6 AS small_error,
  CASE WHEN NOT ak.known THEN 'unknown_entity' WHEN a.depth = 0 THEN 'no_history' ELSE 'ok' END AS status
FROM ak LEFT JOIN asof_in a USING (ask_id) LEFT JOIN fb USING (ask_id)
LEFT JOIN panel p ON p.institution_id = ak.institution_id AND p.programme_id = ak.programme_id
  AND p.year = ak.t AND ak.known"""


FORECAST_ENTITIES_SQL = _fe_sql()


def next_year_forecast(spark: SparkSession, data_dir: str, alpha: float = 1.0, share: float = 0.9,
                       fewest: int = 5) -> DataFrame:
    """Every cohort programme's score in the year after the last published one, with a margin.

    The served lasso predicts from the inputs as of that year. The margin is the smallest error
    that `share` of the model's validation rows with a similar length of history kept within; a
    group of under `fewest` such rows takes the margin of all of them.
    """
    d = model_jobs.design(spark, data_dir)
    lasso = fit_linear(d.train, LinearSpec("lasso", alpha), d.width)
    state = F.when(F.col("depth") == 1, "low").otherwise("normal")
    past = (lasso.transform(d.rows.where(F.col("split") == "validation"))
            .select(state.alias("state"), F.abs(F.col("score") - F.col("prediction")).alias("error")))
    within = F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY error)").alias("margin")
    margins = past.groupBy("state").agg(within, F.count("*").alias("n")).where(F.col("n") >= fewest)

    panel = cut_lineage(common.panel(spark, data_dir, True, (*ENTITY, "year", "score", *asof.NAMES)))
    entities = panel.groupBy(*ENTITY).agg(F.max("year").cast("int").alias("last_year"))
    coming = panel.agg((F.max("year") + 1).cast("int").alias("target_year"))
    asks = with_scalars(entities, coming).withColumn("ask_id", F.lit(0))
    inputs = asof.features_as_of(panel, asks).withColumn("year", F.col("target_year"))
    scored = (lasso.transform(d.model.transform(inputs))
              .select(*ENTITY, "target_year", "depth", state.alias("state"), "prediction"))
    overall = past.agg(within).select(F.col("margin").alias("overall"))
    margin = F.coalesce("margin", "overall")
    return (with_scalars(scored.join(entities, list(ENTITY)).join(margins, "state", "left"), overall)
            .select(*ENTITY, "last_year", "target_year", "depth", "state", "prediction",
                    margin.alias("margin"), (F.col("prediction") - margin).alias("lower"),
                    (F.col("prediction") + margin).alias("upper")))


def diagnose_entities(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE,
                      lang: str = "es") -> DataFrame:
    """Per programme's latest year: confidence state, dominant linear contribution and
    the sentence written for that feature and sign."""
    latest = latest_per_entity(common.features(spark, data_dir, cohort=False))
    b = bd.load_bundle(tables.model_terms(spark, data_dir), bundle_id)
    dom = F.element_at(bd.contributions(b), 1)
    has = F.col("depth") > 0
    d = latest.select(*ENTITY, "year", "depth", confidence_state("depth").alias("state"),
                      F.when(has, dom["feature"]).alias("dominant_feature"),
                      F.when(has, dom["contribution"]).alias("dominant_contribution"))
    d = d.withColumn("sign", F.when(F.col("dominant_contribution") >= 0, "+")
                     .when(F.col("dominant_contribution") < 0, "-"))
    sentences = (rc.latest_templates(tables.advice_texts(spark, data_dir), lang)
                 .where(F.col("kind") == "diagnosis")
                 .select(F.col("feature").alias("dominant_feature"), "sign",
                         F.col("body").alias("sentence")))
    return (d.join(F.broadcast(sentences), ["dominant_feature", "sign"], "left")
            .select(*ENTITY, "year", "depth", "state", "dominant_feature",
                    "dominant_contribution", "sign", "sentence"))


_ORDER_CASE = "CASE feature " + " ".join(
    f"WHEN '{f}' THEN {i}" for i, f in enumerate(NUMERIC_PREDICTORS)) + " END"


def _diag_sql() -> str:
    nx = " UNION ALL ".join(
        f"SELECT institution_id, programme_id, '{c}' AS feature, {c}::DOUBLE AS x FROM lat"
        for c in NUMERIC_PREDICTORS)
    return with_ctes(*ALL_CTES) + f""",
lat AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (
  PARTITION BY institution_id, programme_id ORDER BY year DESC) AS rn_ FROM feat_all) WHERE rn_ = 1),
bt AS (SELECT term, first(coefficient) AS coefficient, first(center) AS center, first(scale) AS scale
  FROM model_terms WHERE bundle_id = 'bundle_2025_a' AND kind = 'numeric' GROUP BY term),
nx AS ({nx}),
c AS (
  SELECT n.institution_id, n.programme_id, n.feature,
    CASE WHEN n.x IS NULL OR isnan(n.x) OR t.scale IS NULL OR t.scale = 0 THEN 0
         ELSE t.coefficient * (n.x - t.center) / t.scale END AS contribution
  FROM nx n JOIN bt t ON t.term = n.feature WHERE t.coefficient <> 0
),
dom AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY institution_id, programme_id
  ORDER BY abs(contribution) DESC, {_ORDER_CASE}) AS rk FROM c) WHERE rk = 1),
tpl AS (SELECT feature, sign, trim(arg_max(body, text_id)) AS body FROM advice_texts
  WHERE lang = 'es' AND kind = 'diagnosis' GROUP BY ALL),
d AS (
  SELECT l.institution_id, l.programme_id, l.year, l.depth,
    CASE WHEN l.depth = 0 THEN 'zero' WHEN l.depth = 1 THEN 'low' ELSE 'normal' END AS state,
    CASE WHEN l.depth > 0 THEN dom.feature END AS dominant_feature,
    CASE WHEN l.depth > 0 THEN dom.contribution END AS dominant_contribution
  FROM lat l LEFT JOIN dom USING (institution_id, programme_id)
)
SELECT d.*, CASE WHEN dominant_contribution >= 0 THEN '+' WHEN dominant_contribution < 0 THEN '-' END AS sign,
  tpl.body AS sentence
FROM d LEFT JOIN tpl ON tpl.feature = d.dominant_feature
  AND tpl.sign = CASE WHEN dominant_contribution >= 0 THEN '+' WHEN dominant_contribution < 0 THEN '-' END"""


DIAGNOSE_ENTITIES_SQL = _diag_sql()
