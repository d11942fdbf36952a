"""Jobs that score the modelling rows with stored linear bundles and analyse the errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import score_band as _band
from panelcast.functions.frames import with_scalars
from panelcast.operators import audits
from panelcast.operators import bundles as bd
from panelcast.operators import evaluation as ev
from panelcast.operators.modeling import with_split
from panelcast.operators.profiling import grouped_distribution
from panelcast.plans import panel_jobs
from panelcast.plans.sql_parts import CHAIN_MODELING, CHAIN_SCORED, split_metrics_sql
from panelcast.sources import tables
from panelcast.spec import DEFAULT_BUNDLE, ENTITY

KEYS = (*ENTITY, "year")


def scored_rows(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Modelling rows with split, bundle_id and the bundle's prediction."""
    rows = with_split(panel_jobs.modeling_rows(spark, data_dir))
    b = bd.load_bundle(tables.model_terms(spark, data_dir), bundle_id)
    return rows.withColumn("bundle_id", F.lit(bundle_id)).withColumn("prediction",
                                                                     bd.score_expr(b))


def bundle_scores(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Every modelling row scored by a stored linear bundle."""
    return scored_rows(spark, data_dir, bundle_id).select(*KEYS, "split", "bundle_id",
                                                          "prediction")


BUNDLE_SCORES_SQL = CHAIN_SCORED + """
SELECT institution_id, programme_id, year, split, bundle_id, prediction FROM scored"""


def bundle_metrics(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """n, MAE, RMSE and R^2 of a bundle per split."""
    m = ev.split_metrics(scored_rows(spark, data_dir, bundle_id))
    return m.select(F.lit(bundle_id).alias("bundle_id"), "*")


BUNDLE_METRICS_SQL = CHAIN_SCORED + """, met AS (""" + split_metrics_sql("scored") + """)
SELECT 'bundle_2025_a' AS bundle_id, * FROM met"""


def bundle_benchmark(spark: SparkSession, data_dir: str, chunk: int = 32) -> DataFrame:
    """Every stored bundle on the same rows; rank by validation MAE (test never ranks).

    Bundles are applied as prediction columns of one scan, `chunk` bundles per pass,
    then stacked; the ranking is a window over one row per bundle.
    """
    terms = tables.model_terms(spark, data_dir)
    rows = with_split(panel_jobs.modeling_rows(spark, data_dir)).where(
        F.col("split").isin("validation", "test"))
    ids = bd.bundle_ids(terms)
    parts = []
    for start in range(0, len(ids), chunk):
        group = [bd.load_bundle(terms, i) for i in ids[start:start + chunk]]
        wide = rows.select("split", "score", F.array(*[
            F.struct(F.lit(b.bundle_id).alias("bundle_id"), bd.score_expr(b).alias("prediction"))
            for b in group]).alias("p"))
        parts.append(wide.select("split", "score", F.explode("p").alias("q"))
                     .select("split", "score", "q.bundle_id", "q.prediction"))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    m = ev.split_metrics(long, splits=("validation", "test"), group=["bundle_id"])
    wide = (m.groupBy("bundle_id").pivot("split", ["validation", "test"])
            .agg(F.first("mae").alias("mae"), F.first("rmse").alias("rmse"),
                 F.first("r2").alias("r2")))
    from pyspark.sql import Window

    w = Window.orderBy(F.asc_nulls_last("valid_mae"), "bundle_id")
    out = wide.select("bundle_id", F.col("validation_mae").alias("valid_mae"),
                      F.col("validation_rmse").alias("valid_rmse"),
                      F.col("validation_r2").alias("valid_r2"), "test_mae", "test_rmse",
                      "test_r2")
    # Every bundle has a row, also where no modelling row falls into either split.
    out = spark.createDataFrame([(i,) for i in ids], "bundle_id string").join(out, "bundle_id", "left")
    return (out.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("winner", F.col("rank") == 1))


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant training-mean predictor on every split."""
    rows = with_split(panel_jobs.modeling_rows(spark, data_dir))
    mean = rows.where(F.col("split") == "train").agg(F.avg("score").alias("prediction"))
    m = ev.split_metrics(with_scalars(rows, mean))
    return with_scalars(m, mean).select("split", "prediction", "n", "mae", "rmse", "r2")


MEAN_BASELINE_METRICS_SQL = CHAIN_MODELING + """,
mb AS (SELECT avg(score) AS prediction FROM mrows WHERE split = 'train'),
x AS (SELECT m.split, m.score, b.prediction FROM mrows m CROSS JOIN mb b),
met AS (""" + split_metrics_sql("x") + """)
SELECT met.split, mb.prediction, n, mae, rmse, r2 FROM met CROSS JOIN mb"""


def residual_table(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Actual, predicted and error of validation and test rows, with a split tag."""
    s = scored_rows(spark, data_dir, bundle_id).where(F.col("split").isin("validation", "test"))
    r = ev.residual_columns(s)
    return r.select(*KEYS, "region_name", "department_name", "institution_name",
                    "programme_name", "split", F.col("bundle_id").alias("model"), "actual",
                    "prediction", "residual", "abs_error", "sq_error")


RESIDUAL_TABLE_SQL = CHAIN_SCORED + " SELECT * FROM resid"


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias, median residual, MAE and RMSE per split."""
    return ev.residual_summary(residual_table(spark, data_dir))


RESIDUAL_SUMMARY_SQL = CHAIN_SCORED + """
SELECT split, avg(residual) AS mean_residual, median(residual) AS median_residual,
  avg(abs_error) AS mae, sqrt(avg(sq_error)) AS rmse, count(*) AS n FROM resid GROUP BY split"""


def error_by_group(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Errors by region, department, institution and programme for validation and test."""
    return ev.error_by_group(residual_table(spark, data_dir), min_n=min_n)


_EBG = """,
st AS (
  SELECT 'region_name' AS dimension, split, region_name AS value, * FROM resid
  UNION ALL SELECT 'department_name', split, department_name, * FROM resid
  UNION ALL SELECT 'institution_name', split, institution_name, * FROM resid
  UNION ALL SELECT 'programme_name', split, programme_name, * FROM resid
),
ebg AS (
  SELECT dimension, split, value, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(sq_error)) AS rmse,
    avg(residual) AS bias, avg(actual) AS mean_actual, avg(prediction) AS mean_prediction,
    count(*) >= 5 AS reliable
  FROM st GROUP BY dimension, split, value
)"""
ERROR_BY_GROUP_SQL = CHAIN_SCORED + _EBG + " SELECT * FROM ebg"


def worst_reliable_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension and split, the reliable group with the highest MAE."""
    return ev.worst_reliable_group(error_by_group(spark, data_dir))


WORST_RELIABLE_GROUP_SQL = CHAIN_SCORED + _EBG + """
SELECT dimension, split, value, n, mae FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, split ORDER BY mae DESC, value ASC NULLS LAST) AS rn_
  FROM ebg WHERE reliable) WHERE rn_ = 1"""


def generalization_gaps(spark: SparkSession, data_dir: str,
                        bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Train/validation/test MAE of the bundle, their gaps, and the gain over the mean."""
    m = ev.split_metrics(scored_rows(spark, data_dir, bundle_id))
    base = mean_baseline_metrics(spark, data_dir)
    w = m.agg(*[F.max(F.when(F.col("split") == s, F.col("mae"))).alias(a)
                for s, a in (("train", "train_mae"), ("validation", "valid_mae"),
                             ("test", "test_mae"))])
    b = base.agg(F.max(F.when(F.col("split") == "test", F.col("mae"))).alias("base_test"))
    return with_scalars(w, b).select(
        F.lit(bundle_id).alias("bundle_id"), "train_mae", "valid_mae", "test_mae",
        (F.col("valid_mae") - F.col("train_mae")).alias("gap_valid_train"),
        (F.col("test_mae") - F.col("train_mae")).alias("gap_test_train"),
        (F.col("test_mae") - F.col("valid_mae")).alias("gap_test_valid"),
        (F.col("base_test") - F.col("test_mae")).alias("gain_over_baseline"))


GENERALIZATION_GAPS_SQL = CHAIN_SCORED + """,
mb AS (SELECT avg(score) AS p FROM mrows WHERE split = 'train'),
a AS (
  SELECT avg(abs(score - prediction)) FILTER (WHERE split = 'train') AS train_mae,
    avg(abs(score - prediction)) FILTER (WHERE split = 'validation') AS valid_mae,
    avg(abs(score - prediction)) FILTER (WHERE split = 'test') AS test_mae,
    avg(abs(score - (SELECT p FROM mb))) FILTER (WHERE split = 'test') AS base_test
  FROM scored)
SELECT 'bundle_2025_a' AS bundle_id, train_mae, valid_mae, test_mae,
  valid_mae - train_mae AS gap_valid_train, test_mae - train_mae AS gap_test_train,
  test_mae - valid_mae AS gap_test_valid, base_test - test_mae AS gain_over_baseline FROM a"""


def largest_errors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k test rows with the largest absolute error."""
    return ev.largest_errors(residual_table(spark, data_dir), k)


LARGEST_ERRORS_SQL = CHAIN_SCORED + """
SELECT (row_number() OVER (ORDER BY abs_error DESC, institution_id, programme_id, year))::INTEGER AS rank,
  institution_id, programme_id, year, actual, prediction, abs_error
FROM resid WHERE split = 'test' ORDER BY rank LIMIT 5"""


def representative_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test row whose prediction is nearest the median prediction."""
    return ev.representative_row(residual_table(spark, data_dir))


REPRESENTATIVE_ROW_SQL = CHAIN_SCORED + """,
pick AS (SELECT CASE WHEN count(*) FILTER (WHERE split = 'test') > 0 THEN 'test' ELSE 'validation' END AS s FROM resid),
r AS (SELECT * FROM resid WHERE split = (SELECT s FROM pick)),
m AS (SELECT median(prediction) AS median_prediction FROM r)
SELECT institution_id, programme_id, year, split, prediction, median_prediction
FROM r CROSS JOIN m ORDER BY abs(prediction - median_prediction), institution_id, programme_id, year
LIMIT 1"""


def score_band(spark: SparkSession, data_dir: str, low: float = 151.0,
               high: float = 172.0) -> DataFrame:
    """low / medium / high band of each bundle score."""
    s = bundle_scores(spark, data_dir)
    return s.select(*KEYS, "prediction", _band("prediction", low, high).alias("band"))


SCORE_BAND_SQL = CHAIN_SCORED + """
SELECT institution_id, programme_id, year, prediction,
  CASE WHEN prediction IS NULL THEN NULL WHEN prediction < 151 THEN 'low'
       WHEN prediction < 172 THEN 'medium' ELSE 'high' END AS band FROM scored"""


def linear_contributions(spark: SparkSession, data_dir: str,
                         bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Per modelling row and non-zero numeric term: raw, scaled and contribution,
    ranked by magnitude. Row-local arrays; no shuffle."""
    rows = panel_jobs.modeling_rows(spark, data_dir)
    b = bd.load_bundle(tables.model_terms(spark, data_dir), bundle_id)
    ex = rows.select(*KEYS, F.posexplode(bd.contributions(b)).alias("pos", "c"))
    return ex.select(*KEYS, "c.feature", "c.raw_value", "c.scaled", "c.coefficient",
                     "c.contribution", (F.col("pos") + 1).cast("int").alias("position"))


_ORDER_CASE = "CASE feature " + " ".join(
    f"WHEN '{f}' THEN {i}" for i, f in enumerate(
        ("year", "prev_score", "mean_2", "std_2", "depth", "mean_3", "std_3", "growth_rate",
         "prior_max", "prior_min", "gap_to_peak", "tenure", "dept_rank"))) + " END"

_LC = CHAIN_MODELING + f""",
bt AS (
  SELECT term, first(coefficient) AS coefficient, first(center) AS center, first(scale) AS scale
  FROM model_terms WHERE bundle_id = 'bundle_2025_a' AND kind = 'numeric' GROUP BY term
),
nx AS (
  {" UNION ALL ".join(f"SELECT institution_id, programme_id, year, '{c}' AS feature, {c}::DOUBLE AS raw_value FROM mrows" for c in ("year", "prev_score", "mean_2", "std_2", "depth", "mean_3", "std_3", "growth_rate", "prior_max", "prior_min", "gap_to_peak", "tenure", "dept_rank"))}
),
lc0 AS (
  SELECT n.institution_id, n.programme_id, n.year, n.feature,
    CASE WHEN isnan(n.raw_value) THEN NULL ELSE n.raw_value END AS raw_value,
    CASE WHEN n.raw_value IS NULL OR isnan(n.raw_value) OR t.scale IS NULL OR t.scale = 0 THEN NULL
         ELSE (n.raw_value - t.center) / t.scale END AS scaled,
    t.coefficient
  FROM nx n JOIN bt t ON t.term = n.feature WHERE t.coefficient <> 0
),
lc AS (
  SELECT *, coalesce(coefficient * scaled, 0) AS contribution FROM lc0
)"""
LINEAR_CONTRIBUTIONS_SQL = _LC + f"""
SELECT institution_id, programme_id, year, feature, raw_value, scaled, coefficient, contribution,
  (row_number() OVER (PARTITION BY institution_id, programme_id, year
     ORDER BY abs(contribution) DESC, {_ORDER_CASE}))::INTEGER AS position
FROM lc"""


def contribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per feature, its share and rank."""
    lc = linear_contributions(spark, data_dir)
    from pyspark.sql import Window

    order = F.array_position(F.array(*[F.lit(f) for f in bd.NUMERIC_PREDICTORS]), F.col("feature"))
    imp = lc.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    tot = imp.agg(F.sum("importance").alias("_t"))
    return (with_scalars(imp, tot)
            .withColumn("share", F.when(F.col("_t") != 0, F.col("importance") / F.col("_t")))
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("importance"), order)).cast("int"))
            .select("feature", "importance", "share", "rank"))


CONTRIBUTION_IMPORTANCE_SQL = _LC + f""",
imp AS (SELECT feature, avg(abs(contribution)) AS importance FROM lc GROUP BY feature)
SELECT feature, importance,
  CASE WHEN sum(importance) OVER () <> 0 THEN importance / sum(importance) OVER () END AS share,
  (row_number() OVER (ORDER BY importance DESC, {_ORDER_CASE}))::INTEGER AS rank
FROM imp"""


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One finite prediction and error per scored row."""
    rows = panel_jobs.modeling_rows(spark, data_dir)
    return audits.audit_predictions(rows, bundle_scores(spark, data_dir),
                                    residual_table(spark, data_dir))


AUDIT_PREDICTIONS_SQL = CHAIN_SCORED + """
SELECT 'one_per_row' AS rule, abs((SELECT count(*) FROM scored) - (SELECT count(*) FROM mrows))
  + (SELECT count(*) - count(DISTINCT (institution_id, programme_id, year)) FROM scored) AS violations
UNION ALL SELECT 'prediction_finite', count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction) OR isinf(prediction)) FROM scored
UNION ALL SELECT 'error_finite', count(*) FILTER (WHERE residual IS NULL OR isnan(residual) OR isinf(residual)) FROM resid"""


def residual_distribution(spark: SparkSession, data_dir: str, bundle_id: str = DEFAULT_BUNDLE,
                          by: str = "split", bins: int = 20) -> DataFrame:
    """How the bundle's errors are distributed per split or other group, for a chart."""
    return grouped_distribution(residual_table(spark, data_dir, bundle_id), by, "residual", bins)


RESIDUAL_DISTRIBUTION_SQL = CHAIN_SCORED + """,
r AS (SELECT split AS g, residual AS v FROM resid WHERE isfinite(residual)),
ends AS (
  SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
  FROM r
),
grid AS (
  SELECT g, n, CASE WHEN s > 0 THEN s * pow(n, -0.2) END AS h, bin, lo, (hi - lo) / 20 AS w
  FROM (SELECT g, count(*) AS n, stddev_samp(v) AS s FROM r GROUP BY g), ends,
    (SELECT unnest(range(1, 21)) AS bin)
)
SELECT grid.g AS group_value, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper,
  count(*) FILTER (WHERE least(floor((v - lo) / w) + 1, 20) = bin) AS count,
  avg(exp(-pow((lo + (bin - 0.5) * w - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
FROM grid JOIN r ON grid.g IS NOT DISTINCT FROM r.g GROUP BY grid.g, bin, lo, w, h"""
