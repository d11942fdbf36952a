"""Declared schemas of the input tables. Files are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

EXAM_RESULTS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("department_name", T.StringType()),
    T.StructField("municipality_id", T.LongType()),
    T.StructField("municipality_name", T.StringType()),
    T.StructField("institution_id", T.LongType()),
    T.StructField("institution_name", T.StringType()),
    T.StructField("programme_id", T.LongType()),
    T.StructField("programme_name", T.StringType()),
    T.StructField("field_id", T.LongType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("module_name", T.StringType()),
    T.StructField("module_category", T.StringType()),
    T.StructField("headcount", T.LongType()),
    T.StructField("global_score", T.DoubleType()),
    T.StructField("module_score", T.DoubleType()),
    T.StructField("score_std", T.DoubleType()),
    T.StructField("level1_pct", T.DoubleType()),
    T.StructField("level2_pct", T.DoubleType()),
    T.StructField("level3_pct", T.DoubleType()),
    T.StructField("level4_pct", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

EXAM_COLUMNS = tuple(f.name for f in EXAM_RESULTS.fields)

_HISTORY = ("prev_score", "mean_2", "std_2", "depth", "mean_3", "std_3", "growth_rate",
            "prior_max", "prior_min", "gap_to_peak", "tenure", "dept_rank")

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("year", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in _HISTORY]
    + [T.StructField(c, T.StringType()) for c in (
        "region_name", "department_name", "municipality_name", "institution_name",
        "programme_name")]
)

FORECAST_ASKS = T.StructType([
    T.StructField("ask_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("institution_id", T.LongType()),
    T.StructField("programme_id", T.LongType()),
    T.StructField("target_year", T.IntegerType()),
])

_METRIC = T.StructType([
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

RUN_METRICS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("model_results", T.ArrayType(T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("validation", _METRIC),
        T.StructField("test", _METRIC),
    ]))),
    T.StructField("notes", T.StringType()),
])

MODEL_TERMS = T.StructType([
    T.StructField("bundle_id", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

ADVICE_TEXTS = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("sign", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "exam_results": EXAM_RESULTS,
    "score_requests": SCORE_REQUESTS,
    "forecast_asks": FORECAST_ASKS,
    "run_metrics": RUN_METRICS,
    "model_terms": MODEL_TERMS,
    "advice_texts": ADVICE_TEXTS,
}
