"""Streaming jobs registered as queries: each drains the available input and returns
the resulting table. Their work folders are stable per input, so a rerun resumes
from the checkpoint instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import bundles as bd
from panelcast.plans import panel_jobs
from panelcast.session import work_path
from panelcast.sources import tables
from panelcast.spec import DEFAULT_BUNDLE
from panelcast.streaming import jobs


def _as_stream_path(data_dir: str, table: str) -> str:
    """The table's files as a stream source. The file source watches a folder or a
    glob; the glob below matches the table whether it is one file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def ingest_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream published result rows into the current results table."""
    root = work_path(spark, "results_stream", data_dir)
    store = jobs.ingest_results(spark, _as_stream_path(data_dir, "exam_results"), root)
    return store.current()


INGEST_RESULTS_STREAM_SQL = panel_jobs.INGEST_EXAM_RESULTS_SQL


def feature_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream result rows and keep the cohort feature table refreshed per batch."""
    root = work_path(spark, "feature_stream", data_dir)
    feats = jobs.refresh_features(spark, _as_stream_path(data_dir, "exam_results"), root)
    return feats.version(feats.latest())


FEATURE_STREAM_REFRESH_SQL = panel_jobs.BUILD_FEATURE_TABLE_SQL


def score_requests_stream(spark: SparkSession, data_dir: str,
                          bundle_id: str = DEFAULT_BUNDLE) -> DataFrame:
    """Score requests as they arrive, once per request id."""
    root = work_path(spark, "requests_stream", data_dir, bundle_id)
    domains = panel_jobs.category_domains(spark, data_dir)
    bundle = bd.load_bundle(tables.model_terms(spark, data_dir), bundle_id)
    return jobs.score_requests(spark, _as_stream_path(data_dir, "score_requests"), root,
                               domains, bundle)


def _score_sql() -> str:
    from panelcast.plans.request_jobs import SCORE_REQUESTS_BATCH_SQL

    return SCORE_REQUESTS_BATCH_SQL


SCORE_REQUESTS_STREAM_SQL = _score_sql()
