"""Profiling jobs over raw and current result rows and the medical cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.operators import profiling as pf
from panelcast.plans import common
from panelcast.plans.sql_parts import CURRENT_RESULTS_CTE, with_ctes
from panelcast.sources import tables
from panelcast.sources.schemas import EXAM_COLUMNS
from panelcast.spec import NATURAL_KEY

# Role of each raw column in the profile.
COLUMN_ROLES = {
    "year": "temporal", "published_at": "temporal",
    "country_id": "geography", "region_id": "geography", "region_name": "geography",
    "department_id": "geography", "department_name": "geography",
    "municipality_id": "geography", "municipality_name": "geography",
    "institution_id": "institution", "institution_name": "institution",
    "field_id": "programme", "field_name": "programme", "programme_id": "programme",
    "programme_name": "programme",
    "module_name": "test", "module_category": "test",
    "headcount": "result", "global_score": "result", "module_score": "result",
    "score_std": "result", "level1_pct": "result", "level2_pct": "result",
    "level3_pct": "result", "level4_pct": "result",
}

_TYPES = {"year": "int", "published_at": "timestamp"}


def _type_name(c: str) -> str:
    if c in _TYPES:
        return _TYPES[c]
    if c.endswith("_id") or c == "headcount":
        return "bigint"
    if c in ("global_score", "module_score", "score_std") or c.endswith("_pct"):
        return "double"
    return "string"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column with its role and declared type."""
    return pf.null_profile(tables.exam_results(spark, data_dir), COLUMN_ROLES)


NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{COLUMN_ROLES[c]}' AS role, '{_type_name(c)}' AS type, "
    f"count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if _type_name(c) == "double" else "")
    + f") AS missing, 100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if _type_name(c) == "double" else "")
    + ") / count(*) AS pct FROM exam_results" for c in EXAM_COLUMNS) + ")"


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated raw rows and repeated natural keys."""
    return pf.duplicate_count(tables.exam_results(spark, data_dir), list(NATURAL_KEY))


DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_results)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_results)) AS duplicates,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT year, institution_id, programme_id, module_name FROM exam_results)) AS key_repeats
FROM exam_results"""


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per raw column (null counts as one) and distinct programmes."""
    return pf.cardinality_profile(tables.exam_results(spark, data_dir),
                                  ["institution_id", "programme_id"])


def _card(c: str) -> str:
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if _type_name(c) == "double" else c
    return (f"SELECT '{c}' AS column_name, (count(DISTINCT {v}) + max(CASE WHEN {v} IS NULL "
            f"THEN 1 ELSE 0 END))::BIGINT AS distinct FROM exam_results")


CARDINALITY_PROFILE_SQL = " UNION ALL ".join([_card(c) for c in EXAM_COLUMNS] + [
    "SELECT 'entity', count(*)::BIGINT FROM (SELECT DISTINCT institution_id, programme_id "
    "FROM exam_results)"])

DESCRIBED = ("year", "headcount", "global_score", "module_score", "score_std", "level1_pct",
             "level2_pct", "level3_pct", "level4_pct")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, extremes and quartiles of cohort numeric columns."""
    return pf.describe_numeric(common.cohort_rows(spark, data_dir), list(DESCRIBED))


def _desc(c: str) -> str:
    v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
    return (f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, "
            f"max({v}) AS max FROM cohort")


DESCRIBE_NUMERIC_SQL = with_ctes(CURRENT_RESULTS_CTE) + " " + " UNION ALL ".join(
    _desc(c) for c in DESCRIBED)

_GS = "CASE WHEN isnan(global_score) THEN NULL ELSE global_score END"


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort global score per year: mean, median, rows."""
    return pf.period_trend(common.cohort_rows(spark, data_dir))


PERIOD_TREND_SQL = with_ctes(CURRENT_RESULTS_CTE) + f"""
SELECT year, avg({_GS}) AS mean, median({_GS}) AS median, count(*) AS rows
FROM cohort WHERE year IS NOT NULL GROUP BY year"""


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort global score by region: mean, median, sample std, n."""
    return pf.group_stats(common.cohort_rows(spark, data_dir), "region_name")


REGION_STATS_SQL = with_ctes(CURRENT_RESULTS_CTE) + f"""
SELECT region_name, avg({_GS}) AS mean, median({_GS}) AS median, stddev_samp({_GS}) AS std,
  count({_GS}) AS n FROM cohort WHERE region_name IS NOT NULL GROUP BY region_name"""


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort global score by department: mean, median, n."""
    return pf.group_stats(common.cohort_rows(spark, data_dir), "department_name", with_std=False)


DEPARTMENT_STATS_SQL = with_ctes(CURRENT_RESULTS_CTE) + f"""
SELECT department_name, avg({_GS}) AS mean, median({_GS}) AS median, count({_GS}) AS n
FROM cohort WHERE department_name IS NOT NULL GROUP BY department_name"""


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Equal-width bins of the cohort's global scores."""
    return pf.histogram(common.cohort_rows(spark, data_dir), bins=bins)


SCORE_HISTOGRAM_SQL = with_ctes(CURRENT_RESULTS_CTE) + f""",
v AS (SELECT {_GS} AS v FROM cohort WHERE {_GS} IS NOT NULL),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
b AS (SELECT least(floor((v - lo) / ((hi - lo) / 25))::INTEGER + 1, 25) AS bin, count(*) AS c
      FROM v CROSS JOIN r GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / 25 AS lower, lo + g.bin * (hi - lo) / 25 AS upper,
  coalesce(b.c, 0)::BIGINT AS count
FROM r CROSS JOIN range(1, 26) g(bin) LEFT JOIN b ON b.bin = g.bin"""


def score_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the cohort's global scores on a 200-point grid."""
    return pf.density_curve(common.cohort_rows(spark, data_dir), points=points)


SCORE_DENSITY_SQL = with_ctes(CURRENT_RESULTS_CTE) + f""",
v AS (SELECT {_GS} AS v FROM cohort WHERE {_GS} IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT p.point::INTEGER AS point, lo - 3 * h + p.point * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x, n, h
      FROM h CROSS JOIN range(0, 200) p(point))
SELECT point, x, sum(exp(-pow((x - v) / h, 2) / 2)) / n / (h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v GROUP BY point, x, n, h"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the cohort's global score per region."""
    return pf.box_stats(common.cohort_rows(spark, data_dir))


BOX_STATS_SQL = with_ctes(CURRENT_RESULTS_CTE) + f""",
v AS (SELECT region_name, {_GS} AS v FROM cohort WHERE region_name IS NOT NULL AND {_GS} IS NOT NULL),
q AS (SELECT region_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, count(*) AS n FROM v GROUP BY region_name),
w AS (SELECT q.region_name,
        min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
        max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
        count(*) FILTER (WHERE NOT (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1))) AS outliers
      FROM v JOIN q USING (region_name) GROUP BY q.region_name)
SELECT region_name, q1, median, q3, lower_whisker, upper_whisker, outliers, n FROM q JOIN w USING (region_name)"""


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Cohort rows strictly outside the interquartile fences."""
    return pf.iqr_outliers(common.cohort_rows(spark, data_dir), k=k)


IQR_OUTLIERS_SQL = with_ctes(CURRENT_RESULTS_CTE) + f""",
f AS (SELECT quantile_cont({_GS}, 0.25) AS q1, quantile_cont({_GS}, 0.75) AS q3, count(*) AS total FROM cohort),
o AS (SELECT c.year, c.institution_id, c.programme_id, c.module_name, {_GS} AS global_score,
        CASE WHEN {_GS} < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN {_GS} > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, total
      FROM cohort c CROSS JOIN f)
SELECT year, institution_id, programme_id, module_name, global_score, side, lower_fence, upper_fence,
  count(*) OVER () / total AS share FROM o WHERE side IS NOT NULL"""


def headcount_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and least-squares line of global score on headcount."""
    return pf.correlation(common.cohort_rows(spark, data_dir))


HEADCOUNT_SCORE_CORRELATION_SQL = with_ctes(CURRENT_RESULTS_CTE) + f""",
p AS (SELECT headcount::DOUBLE AS x, {_GS} AS y FROM cohort WHERE headcount IS NOT NULL AND {_GS} IS NOT NULL),
a AS (SELECT count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
        avg(x) AS mx, avg(y) AS my FROM p)
SELECT n, CASE WHEN n >= 2 AND vx <> 0 AND vy <> 0 THEN cxy / sqrt(vx * vy) END AS r,
  CASE WHEN n >= 2 AND vx <> 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx <> 0 THEN my - cxy / vx * mx END AS intercept FROM a"""


def top_institutions(spark: SparkSession, data_dir: str, min_rows: int = 20,
                     k: int = 10) -> DataFrame:
    """Best cohort institutions by mean global score among those with enough rows."""
    return pf.top_groups(common.cohort_rows(spark, data_dir), min_rows=min_rows, k=k)


TOP_INSTITUTIONS_SQL = with_ctes(CURRENT_RESULTS_CTE) + f""",
nm AS (SELECT institution_id, first(v ORDER BY n DESC, v) AS name FROM (
  SELECT institution_id, upper(trim(institution_name)) AS v, count(*) AS n FROM cohort
  WHERE institution_name IS NOT NULL GROUP BY ALL) GROUP BY institution_id),
g AS (SELECT institution_id, avg({_GS}) AS mean, median({_GS}) AS median, count(*) AS rows,
        sum(headcount) AS total_headcount FROM cohort GROUP BY institution_id)
SELECT (row_number() OVER (ORDER BY mean DESC, institution_id))::INTEGER AS rank, g.institution_id,
  nm.name, mean, median, rows, total_headcount::BIGINT AS total_headcount
FROM g LEFT JOIN nm USING (institution_id) WHERE rows >= 20 AND mean IS NOT NULL
ORDER BY rank LIMIT 10"""


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct programmes per year from fixed-size HyperLogLog++ sketches (about 1%
    relative standard error), so the estimate needs no per-year set of keys."""
    cur = common.current(spark, data_dir).where(F.col("year").isNotNull())
    return (cur.groupBy("year")
            .agg(F.approx_count_distinct(F.struct("institution_id", "programme_id"), 0.01)
                 .alias("entities")))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the global score per year from bounded quantile sketches."""
    cur = common.current(spark, data_dir).where(F.col("year").isNotNull())
    v = nan_to_null("global_score")
    rows = cur.select("year", v.alias("v")).where(F.col("v").isNotNull())
    q = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("year", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))


def module_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test modules in which each medical programme lags behind or leads the others."""
    return pf.module_gaps(common.cohort_rows(spark, data_dir))


MODULE_GAPS_SQL = with_ctes(CURRENT_RESULTS_CTE) + """,
scores AS (
  SELECT institution_id, programme_id, year, upper(trim(module_name)) AS module,
    avg(module_score) FILTER (WHERE NOT isnan(module_score)) AS module_score
  FROM cohort GROUP BY ALL
),
gaps AS (
  SELECT s.*, m.cohort_mean, m.entities, s.module_score - m.cohort_mean AS gap
  FROM scores s
  JOIN (SELECT institution_id, programme_id, max(year) AS year FROM cohort GROUP BY ALL) l
    USING (institution_id, programme_id, year)
  JOIN (SELECT year, module, avg(module_score) AS cohort_mean, count(module_score) AS entities
        FROM scores GROUP BY ALL) m USING (year, module)
  WHERE s.module_score IS NOT NULL
)
SELECT institution_id, programme_id, module, year, module_score, cohort_mean, entities, gap,
  row_number() OVER (PARTITION BY institution_id, programme_id
                     ORDER BY round(gap, 9), module) AS weakness
FROM gaps"""
