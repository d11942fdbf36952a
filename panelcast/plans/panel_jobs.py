"""Jobs over the programme-year panel and its feature table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import confidence_state, is_cohort
from panelcast.operators import ingest as ing
from panelcast.operators import panel as pn
from panelcast.operators.features import (FEATURE_TABLE_COLUMNS, department_rank as
                                          _department_rank, entity_features)
from panelcast.operators.modeling import modeling_rows as _modeling_rows
from panelcast.operators.modeling import temporal_split as _temporal_split
from panelcast.plans import common
from panelcast.plans.sql_parts import (CHAIN_ALL, CHAIN_COHORT, CHAIN_MODELING,
                                       CURRENT_RESULTS_CTE, panel_cte, with_ctes)
from panelcast.session import work_path
from panelcast.sources import published_csv, tables
from panelcast.sources.schemas import EXAM_COLUMNS, EXAM_RESULTS
from panelcast.spec import DEFAULT_SPEC, ENTITY

# ---------------------------------------------------------------- ingest


def ingest_exam_results(spark: SparkSession, data_dir: str,
                        publish_to: str | None = None) -> DataFrame:
    """Load raw results under the declared schema, quarantine bad rows with reason
    codes, keep the latest publication per natural key and write the current table
    partitioned by year. Each run writes a new folder; a rerun yields the same table.
    With `publish_to` (e.g. `<data_dir>/current_results.parquet`, a path that must not
    exist yet) the current table is written there, and later jobs reading that data
    folder use it instead of recomputing the current rows."""
    base = work_path(spark, "current_results", data_dir, fresh=True)
    good, bad = ing.split_valid(tables.exam_results(spark, data_dir))
    bad.write.parquet(f"{base}/quarantine")
    return _publish(good, publish_to or f"{base}/current")


def _publish(good: DataFrame, target: str) -> DataFrame:
    """Write the current rows by year and continue from the written table."""
    (ing.keep_latest(good).write.mode("errorifexists").partitionBy("year").parquet(target))
    return (good.sparkSession.read.schema(EXAM_RESULTS).parquet(target).select(*EXAM_COLUMNS))


def ingest_results_csv(spark: SparkSession, paths: list[str],
                       publish_to: str | None = None) -> DataFrame:
    """Load raw results from the first of `paths` that exists, a CSV file or a folder of them.

    The result is that of `ingest_exam_results` over the same rows. Lines that do not parse
    go to quarantine with the reason `malformed_line` and their text, and stop nothing.
    """
    source = published_csv.first_existing(spark, paths)
    base = work_path(spark, "current_results", source, fresh=True)
    lines = published_csv.read_published_csv(spark, source, EXAM_RESULTS)
    parsed = F.col(published_csv.BAD_LINE).isNull()
    good, bad = ing.split_valid(lines.where(parsed))
    malformed = lines.where(~parsed).withColumn("reasons", F.array(F.lit("malformed_line")))
    bad.unionByName(malformed).write.parquet(f"{base}/quarantine")
    return _publish(good, publish_to or f"{base}/current")


INGEST_EXAM_RESULTS_SQL = with_ctes(CURRENT_RESULTS_CTE) + " SELECT * FROM cur"


def incremental_results_upsert(spark: SparkSession, data_dir: str,
                               cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Store the rows published before `cutoff` as the current table, then merge the
    later rows as one batch: a batch row replaces its key's stored row only if it
    wins the keep-latest rule. The entities whose rows changed are written for a
    feature refresh."""
    from panelcast.streaming.results_store import ResultsStore

    raw = tables.exam_results(spark, data_dir)
    ts = F.to_timestamp(F.lit(cutoff))
    store = ResultsStore(spark, work_path(spark, "results_upsert", data_dir, cutoff, fresh=True))
    store.apply_batch(raw.where(F.col("published_at") < ts), 0)
    store.apply_batch(raw.where(~(F.col("published_at") < ts)), 1)
    return store.current()


INCREMENTAL_RESULTS_UPSERT_SQL = INGEST_EXAM_RESULTS_SQL


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme-years whose score was changed by later corrections, and by how much."""
    good, _ = ing.split_valid(tables.exam_results(spark, data_dir))
    return ing.score_revisions(good)


SCORE_REVISIONS_SQL = with_ctes(CURRENT_RESULTS_CTE) + """,
firsts AS (
  SELECT year, institution_id, programme_id, module_name, global_score AS first_value
  FROM good QUALIFY row_number() OVER (
    PARTITION BY year, institution_id, programme_id, module_name
    ORDER BY published_at, global_score DESC NULLS LAST) = 1
),
versions AS (
  SELECT *, first_value IS DISTINCT FROM global_score AS revised
  FROM cur JOIN firsts USING (year, institution_id, programme_id, module_name)
)
SELECT institution_id, programme_id, year, avg(first_value) AS first_score,
  avg(global_score) AS score, avg(global_score) - avg(first_value) AS revision,
  count(*) FILTER (WHERE revised) AS revised_rows,
  max(published_at) FILTER (WHERE revised) AS revised_at
FROM versions GROUP BY ALL HAVING count(*) FILTER (WHERE revised) > 0"""


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical cohort: field equals MEDICINA and programme name contains it, case-blind,
    without trimming."""
    return common.current(spark, data_dir).where(is_cohort())


COHORT_FILTER_SQL = with_ctes(CURRENT_RESULTS_CTE) + " SELECT * FROM cohort"

# ---------------------------------------------------------------- panel


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per programme and year with the yearly score and headcount measures."""
    return common.panel(spark, data_dir, cohort=False)


BUILD_PANEL_SQL = with_ctes(CURRENT_RESULTS_CTE, panel_cte("cur", "panel")) + \
    " SELECT * FROM panel"


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-safe history features on every panel row (all fields)."""
    f = common.features(spark, data_dir, cohort=False)
    return f.select(*ENTITY, "year", "score", "prev_score", "change", "change_pct",
                    "rise_flag", "fall_flag", "mean_2", "std_2", "mean_3", "std_3",
                    "growth_since_start", "depth", "growth_rate", "prior_max", "prior_min",
                    "gap_to_peak", "tenure", "dept_rank")


FEATURE_HISTORY_SQL = CHAIN_ALL + """
SELECT institution_id, programme_id, year, score, prev_score, change, change_pct, rise_flag,
  fall_flag, mean_2, std_2, mean_3, std_3, growth_since_start, depth, growth_rate, prior_max,
  prior_min, gap_to_peak, tenure, dept_rank FROM feat_all"""


def department_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each programme-year within its department and year by previous score."""
    ef = entity_features(common.panel(spark, data_dir, cohort=False))
    return _department_rank(ef).select(*ENTITY, "year", "department_name", "prev_score",
                                       "dept_rank")


DEPARTMENT_RANK_SQL = CHAIN_ALL + """
SELECT institution_id, programme_id, year, department_name, prev_score, dept_rank FROM feat_all"""


def build_feature_table(spark: SparkSession, data_dir: str, cohort: bool = True) -> DataFrame:
    """Raw results -> current rows -> (cohort) -> panel -> history features, written
    partitioned by year with its feature audit and the feature contract."""
    from panelcast.operators.audits import audit_features as _audit

    feats = common.features(spark, data_dir, cohort=cohort)
    base = work_path(spark, "feature_table", data_dir, str(cohort), fresh=True)
    feats.write.mode("overwrite").partitionBy("year").parquet(f"{base}/features")
    written = spark.read.parquet(f"{base}/features").select(*FEATURE_TABLE_COLUMNS)
    panel = common.panel(spark, data_dir, cohort=cohort)
    _audit(written, panel).write.mode("overwrite").parquet(f"{base}/audit")
    contract = dict(DEFAULT_SPEC.as_dict(), cohort=cohort)
    (spark.createDataFrame([(json.dumps(contract),)], "contract string")
     .coalesce(1).write.mode("overwrite").text(f"{base}/contract"))
    return written


BUILD_FEATURE_TABLE_SQL = CHAIN_COHORT + " SELECT * FROM feat"


def latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each programme's most recent feature row (all fields)."""
    return pn.latest_per_entity(common.features(spark, data_dir, cohort=False)) \
        .select(*FEATURE_TABLE_COLUMNS)


LATEST_PER_ENTITY_SQL = CHAIN_ALL + """
SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (
  PARTITION BY institution_id, programme_id ORDER BY year DESC) AS rn_ FROM feat_all)
WHERE rn_ = 1"""


def canonical_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical programme key per institution-place label."""
    return pn.canonical_entity(common.panel(spark, data_dir, cohort=False))


CANONICAL_ENTITY_SQL = with_ctes(CURRENT_RESULTS_CTE, panel_cte("cur", "panel")) + """,
lab AS (
  SELECT institution_name || ' — ' || municipality_name || ', ' || department_name AS label,
    institution_id, programme_id, count(*) AS rows
  FROM panel WHERE institution_name IS NOT NULL AND municipality_name IS NOT NULL
    AND department_name IS NOT NULL GROUP BY ALL
)
SELECT label, institution_id, programme_id, rows, entities FROM (
  SELECT *, count(*) OVER (PARTITION BY label) AS entities,
    row_number() OVER (PARTITION BY label ORDER BY rows DESC, institution_id, programme_id) AS rn_
  FROM lab) WHERE rn_ = 1"""


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full yearly history of every programme named in the forecast asks."""
    asks = tables.forecast_asks(spark, data_dir)
    return pn.entity_history(common.panel(spark, data_dir, cohort=False), asks)


ENTITY_HISTORY_SQL = with_ctes(CURRENT_RESULTS_CTE, panel_cte("cur", "panel")) + """
SELECT * FROM panel WHERE (institution_id, programme_id) IN (
  SELECT (institution_id, programme_id) FROM forecast_asks)"""


def facet_filter(spark: SparkSession, data_dir: str, regions=("ALTIPLANO", "ISLAS"),
                 departments=(), fields=("MEDICINA",)) -> DataFrame:
    """Panel rows in the chosen regions, departments and fields."""
    return pn.facet_filter(common.panel(spark, data_dir, cohort=False), regions, departments,
                           fields)


FACET_FILTER_SQL = with_ctes(CURRENT_RESULTS_CTE, panel_cte("cur", "panel")) + """
SELECT * FROM panel WHERE region_name IN ('ALTIPLANO', 'ISLAS') AND field_name IN ('MEDICINA')"""

# ---------------------------------------------------------------- modelling rows


def modeling_rows(spark: SparkSession, data_dir: str, min_history: int = 1) -> DataFrame:
    """Predictors and target of the cohort feature table; rows with a target and history."""
    return _modeling_rows(common.features(spark, data_dir, cohort=True), DEFAULT_SPEC,
                          min_history)


MODELING_ROWS_SQL = CHAIN_MODELING + \
    " SELECT * EXCLUDE (split) FROM mrows"


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and year ranges of the train, validation and test splits."""
    return _temporal_split(modeling_rows(spark, data_dir))


TEMPORAL_SPLIT_SQL = CHAIN_MODELING + """,
s AS (SELECT 'train' AS split UNION ALL SELECT 'validation' UNION ALL SELECT 'test')
SELECT s.split, count(m.year) AS rows, min(m.year)::INTEGER AS first_year,
  max(m.year)::INTEGER AS last_year
FROM s LEFT JOIN mrows m ON m.split = s.split GROUP BY s.split"""


def audit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per invariant of the cohort feature table."""
    from panelcast.operators.audits import audit_features as _audit

    return _audit(common.features(spark, data_dir, cohort=True),
                  common.panel(spark, data_dir, cohort=True))


AUDIT_FEATURES_SQL = CHAIN_COHORT + """
SELECT 'non_empty' AS rule, (CASE WHEN (SELECT count(*) FROM feat) = 0 THEN 1 ELSE 0 END)::BIGINT AS violations
UNION ALL SELECT 'row_count', abs((SELECT count(*) FROM feat) - (SELECT count(*) FROM cpanel))::BIGINT
UNION ALL SELECT 'duplicate_entity_year', (SELECT count(*) - count(DISTINCT (institution_id, programme_id, year)) FROM feat)::BIGINT
UNION ALL SELECT 'first_row_nulls', (SELECT count(*) FROM feat WHERE depth = 0 AND (prev_score IS NOT NULL
  OR change IS NOT NULL OR change_pct IS NOT NULL OR mean_2 IS NOT NULL OR std_2 IS NOT NULL
  OR mean_3 IS NOT NULL OR std_3 IS NOT NULL OR growth_rate IS NOT NULL OR prior_max IS NOT NULL
  OR prior_min IS NOT NULL OR gap_to_peak IS NOT NULL))::BIGINT
UNION ALL SELECT 'first_row_zeros', (SELECT count(*) FROM feat WHERE depth = 0 AND (rise_flag <> 0
  OR fall_flag <> 0 OR depth <> 0 OR tenure <> 0 OR coalesce(growth_since_start <> 0, false)))::BIGINT"""


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of each categorical predictor in the cohort panel."""
    from panelcast.operators.modeling import category_domains as _domains

    return _domains(common.features(spark, data_dir, cohort=True))


CATEGORY_DOMAINS_SQL = CHAIN_COHORT + """,
v AS (
  SELECT DISTINCT 'region_name' AS column_name, region_name AS value FROM feat WHERE region_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'department_name', department_name FROM feat WHERE department_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'municipality_name', municipality_name FROM feat WHERE municipality_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'institution_name', institution_name FROM feat WHERE institution_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'programme_name', programme_name FROM feat WHERE programme_name IS NOT NULL
)
SELECT column_name, value,
  (row_number() OVER (PARTITION BY column_name ORDER BY value))::INTEGER AS position FROM v"""


def history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence label of each programme-year from its history depth."""
    f = common.features(spark, data_dir, cohort=False)
    return f.select(*ENTITY, "year", "depth", confidence_state("depth").alias("state"))


HISTORY_STATE_SQL = CHAIN_ALL + """
SELECT institution_id, programme_id, year, depth,
  CASE WHEN depth = 0 THEN 'zero' WHEN depth = 1 THEN 'low' ELSE 'normal' END AS state
FROM feat_all"""


# ---------------------------------------------------------------- exports


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort feature table as UTF-8 CSV with a header (RFC 4180 quoting,
    null as an empty field, empty string as ""), read it back under the declared
    schema and check row count and columns."""
    from panelcast.sources.export import write_csv_checked

    feats = common.features(spark, data_dir, cohort=True)
    path = work_path(spark, "export_csv", data_dir, fresh=True)
    return write_csv_checked(feats, path)


EXPORT_CSV_SQL = BUILD_FEATURE_TABLE_SQL


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort feature table as JSON lines with every field present (nulls
    written, NaN and infinities as null), read it back and check the row count."""
    from panelcast.sources.export import write_json_checked

    feats = common.features(spark, data_dir, cohort=True)
    path = work_path(spark, "export_json", data_dir, fresh=True)
    return write_json_checked(feats, path)


EXPORT_JSON_SQL = BUILD_FEATURE_TABLE_SQL
