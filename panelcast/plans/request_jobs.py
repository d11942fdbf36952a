"""Jobs over received scoring requests: cleaning, validation and batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import bundles as bd
from panelcast.operators import requests as rq
from panelcast.plans import panel_jobs
from panelcast.plans.sql_parts import COHORT_CTES, with_ctes
from panelcast.session import work_path
from panelcast.sources import tables
from panelcast.spec import DEFAULT_BUNDLE


def coerce_request_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with a clean integral year and finite numeric inputs."""
    return rq.coerce_numbers(tables.score_requests(spark, data_dir))


_HIST = ("prev_score", "mean_2", "std_2", "depth", "mean_3", "std_3", "growth_rate", "prior_max",
         "prior_min", "gap_to_peak", "tenure", "dept_rank")

COERCE_REQUEST_NUMBERS_SQL = """
SELECT request_id, received_at,
  CASE WHEN NOT isnan(year) AND NOT isinf(year) AND year = floor(year) AND year BETWEEN 2000 AND 2100
       THEN year::INTEGER END AS year_int, """ + ", ".join(
    f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in _HIST) + \
    " FROM score_requests"


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request id: valid flag, sorted reasons and unseen-category warnings."""
    domains = panel_jobs.category_domains(spark, data_dir)
    v = rq.validate(tables.score_requests(spark, data_dir), domains)
    return v.select("request_id", "received_at", "valid", "reasons", "warnings")


_NAMES = ("region_name", "department_name", "municipality_name", "institution_name",
          "programme_name")

_VALIDATE = with_ctes(*COHORT_CTES) + """,
dom AS (
  SELECT DISTINCT 'region_name' AS c, region_name AS v FROM feat
  UNION ALL SELECT DISTINCT 'department_name', department_name FROM feat
  UNION ALL SELECT DISTINCT 'municipality_name', municipality_name FROM feat
  UNION ALL SELECT DISTINCT 'institution_name', institution_name FROM feat
  UNION ALL SELECT DISTINCT 'programme_name', programme_name FROM feat
),
req AS (
  SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY received_at, sent_at) AS rn_ FROM score_requests) WHERE rn_ = 1
),
rs AS (
  SELECT r.*, list_sort(list_filter([
    CASE WHEN year IS NULL OR isnan(year) THEN 'missing_year' END,
    CASE WHEN NOT (year IS NULL OR isnan(year)) AND (isinf(year) OR year <> floor(year) OR year < 2000 OR year > 2100) THEN 'bad_year' END,
""" + ",\n".join(f"    CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'missing_{c}' END" for c in _NAMES) + """,
    CASE WHEN depth IS NOT NULL AND NOT isnan(depth) AND depth < 0 THEN 'negative_depth' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM req r
),
pairs AS (
""" + "\n  UNION ALL ".join(
    f"SELECT request_id, '{c}' AS c, upper(trim({c})) AS v FROM req WHERE {c} IS NOT NULL AND trim({c}) <> ''"
    for c in _NAMES) + """
),
uns AS (
  SELECT request_id, list_sort(list(DISTINCT 'unseen_' || p.c)) AS warnings
  FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM dom d WHERE d.c = p.c AND d.v = p.v)
  GROUP BY request_id
),
val AS (
  SELECT rs.*, len(reasons) = 0 AS valid, coalesce(uns.warnings, []::VARCHAR[]) AS warnings
  FROM rs LEFT JOIN uns USING (request_id)
)"""

VALIDATE_REQUESTS_SQL = _VALIDATE + """
SELECT request_id, received_at, valid, reasons, warnings FROM val"""


def score_requests_batch(spark: SparkSession, data_dir: str,
                         bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Validate and score requests once per request id; scored and rejected requests
    are written to the shared work folder."""
    domains = panel_jobs.category_domains(spark, data_dir)
    v = rq.validate(tables.score_requests(spark, data_dir), domains)
    b = bd.load_bundle(tables.model_terms(spark, data_dir), bundle_id)
    out = rq.score(v, b).select(*rq.RESULT_COLUMNS)
    base = work_path(spark, "scored_requests", data_dir, bundle_id, fresh=True)
    out.write.mode("overwrite").parquet(f"{base}/all")
    written = spark.read.parquet(f"{base}/all")
    written.where("valid").write.mode("overwrite").parquet(f"{base}/scored")
    written.where(~F.col("valid")).select("request_id", "received_at", "reasons") \
        .write.mode("overwrite").parquet(f"{base}/rejected")
    return written


def _bundle_sql(rows: str) -> str:
    from panelcast.plans.sql_parts import bundle_score_cte

    return bundle_score_cte(rows, ("request_id",), "rb").strip("\n")


SCORE_REQUESTS_BATCH_SQL = _VALIDATE + """,
rin AS (
  SELECT request_id, year, """ + ", ".join(_HIST) + ", " + ", ".join(
    f"upper(trim({c})) AS {c}" for c in _NAMES) + """ FROM val
),""" + _bundle_sql("rin") + """
SELECT v.request_id, v.received_at, v.valid, v.reasons, v.warnings,
  CASE WHEN v.valid THEN rb.prediction END AS prediction, 'score' AS target, 'bundle_2025_a' AS bundle_id
FROM val v JOIN rb USING (request_id)"""
