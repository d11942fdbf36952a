"""Structured Streaming jobs: results ingestion, feature refresh and request scoring.

All three read files as a stream, process each micro-batch in `foreachBatch`
with the batch jobs' logic, and write idempotently by batch id, so a restart
from the checkpoint neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import is_cohort
from panelcast.operators import requests as rq
from panelcast.operators.features import FEATURE_TABLE_COLUMNS, entity_features, rank_desc_within
from panelcast.operators.panel import build_panel
from panelcast.sources import schemas
from panelcast.spec import ENTITY
from panelcast.streaming.results_store import ResultsStore


def _source(spark: SparkSession, path: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).queryName(name).start())
    q.awaitTermination()


def ingest_results(spark: SparkSession, source: str, root: str,
                   max_files: int | None = None) -> ResultsStore:
    """Stream result files into the current results table (see ResultsStore)."""
    store = ResultsStore(spark, f"{root}/store")
    stream = _source(spark, source, schemas.EXAM_RESULTS, max_files)
    _run(stream, lambda df, bid: store.apply_batch(df, bid), f"{root}/checkpoint",
         "ingest_results")
    return store


class FeatureStore:
    """Versioned cohort feature table, refreshed per results batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={batch_id}").select(*FEATURE_TABLE_COLUMNS)

    def latest(self) -> int | None:
        try:
            df = self.spark.read.json(f"{self.root}/_commits")
        except AnalysisException:
            return None
        r = df.agg(F.max("batch")).first()[0] if "batch" in df.columns else None
        return None if r is None else int(r)

    def refresh(self, current: DataFrame, changed: DataFrame, batch_id: int) -> None:
        """Recompute the panel and history of the changed entities over their whole
        history; recompute department ranks only in (department, year) groups that
        contain a changed entity's row; keep every other row as it was."""
        last = self.latest()
        if last is not None and batch_id <= last:
            return
        cohort = current.where(is_cohort())
        if last is None:
            touched_rows = entity_features(build_panel(cohort))
            kept = None
        else:
            prev = self.version(last)
            touched_rows = entity_features(build_panel(
                cohort.join(changed, list(ENTITY), "left_semi")))
            kept = prev.join(changed, list(ENTITY), "left_anti")
        base_cols = [c for c in FEATURE_TABLE_COLUMNS if c != "dept_rank"]
        fresh = touched_rows.select(*base_cols)
        if kept is None:
            allrows = fresh
            groups = None
        else:
            old_touched = self.version(last).join(changed, list(ENTITY), "left_semi")
            groups = (fresh.select("department_name", "year")
                      .unionByName(old_touched.select("department_name", "year")).distinct())
            allrows = kept.select(*base_cols).unionByName(fresh)
        if groups is None:
            ranked = rank_desc_within(allrows, ["department_name", "year"], "prev_score",
                                      "dept_rank")
        else:
            # Rows without a department form a group of their own.
            def in_groups(rows: DataFrame, how: str) -> DataFrame:
                return rows.join(groups, rows["department_name"].eqNullSafe(groups["department_name"])
                                 & rows["year"].eqNullSafe(groups["year"]), how)

            in_g, out_g = in_groups(allrows, "left_semi"), in_groups(kept, "left_anti")
            ranked = rank_desc_within(in_g, ["department_name", "year"], "prev_score",
                                      "dept_rank").select(*FEATURE_TABLE_COLUMNS) \
                .unionByName(out_g.select(*FEATURE_TABLE_COLUMNS))
        (ranked.select(*FEATURE_TABLE_COLUMNS).write.mode("overwrite")
         .parquet(f"{self.root}/v={batch_id}"))
        (self.spark.createDataFrame([(batch_id,)], "committed long")
         .write.mode("overwrite").json(f"{self.root}/_commits/batch={batch_id}"))


def refresh_features(spark: SparkSession, source: str, root: str,
                     max_files: int | None = None) -> FeatureStore:
    """Stream result files; after each batch's upsert, refresh the features of the
    entities whose current rows changed."""
    store = ResultsStore(spark, f"{root}/store")
    feats = FeatureStore(spark, f"{root}/features")

    def handle(df: DataFrame, bid: int) -> None:
        store.apply_batch(df, bid)
        if feats.latest() is None or bid > feats.latest():
            feats.refresh(store.current(), store.changed_entities(bid), bid)

    _run(_source(spark, source, schemas.EXAM_RESULTS, max_files), handle,
         f"{root}/checkpoint", "refresh_features")
    return feats


def score_requests(spark: SparkSession, source: str, root: str, domains: DataFrame, bundle,
                   max_files: int | None = None) -> DataFrame:
    """Validate and score each micro-batch of requests; a request id already written by
    an earlier batch is dropped; within a batch its first receipt wins. Output folders
    are per batch id, so a replayed batch overwrites only itself."""
    out = f"{root}/scored"
    known = domains.select("column_name", "value").distinct().checkpoint(eager=True)

    def handle(df: DataFrame, bid: int) -> None:
        firsts = rq.first_receipt(df)
        try:
            seen = (spark.read.parquet(out).where(F.col("batch") < bid)
                    .select("request_id"))
            firsts = firsts.join(seen, "request_id", "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # the first batch finds no output yet
                raise
        v = rq.validate(firsts, known)
        scored = rq.score(v, bundle).select(*rq.RESULT_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{out}/batch={bid}")

    _run(_source(spark, source, schemas.SCORE_REQUESTS, max_files), handle,
         f"{root}/checkpoint", "score_requests")
    return spark.read.parquet(out).select(*rq.RESULT_COLUMNS)
