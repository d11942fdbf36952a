"""Laws of the jobs on the given tables: as-of equals training features at observed
years, exact k-NN equals brute force, upserts and streams equal a full ingest."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators import asof
from panelcast.operators.ingest import current_results
from panelcast.plans import common, model_jobs, panel_jobs
from panelcast.sources import tables
from panelcast.sources.schemas import EXAM_COLUMNS
from panelcast.streaming.jobs import ingest_results
from panelcast.streaming.results_store import ResultsStore

NUMS = ["prev_score", "mean_2", "std_2", "depth", "mean_3", "std_3", "growth_rate",
        "prior_max", "prior_min", "gap_to_peak", "tenure"]


def test_as_of_at_observed_year_equals_training_features(spark, small_dir):
    panel = common.panel(spark, small_dir, cohort=False)
    feats = common.features(spark, small_dir, cohort=False)
    asks = (panel.select("institution_id", "programme_id", F.col("year").alias("target_year"))
            .withColumn("ask_id", F.monotonically_increasing_id())
            .withColumn("asked_at", F.current_timestamp()))
    got = asof.features_as_of(panel, asks).withColumnRenamed("target_year", "year")
    # First rows: as-of inputs without history are null, while the table's tenure is 0.
    a = got.where("depth > 0").select("institution_id", "programme_id", "year",
                                      *[F.round(c, 6).alias(c) for c in NUMS])
    b = feats.where("depth > 0").select("institution_id", "programme_id", "year",
                                        *[F.round(c, 6).alias(c) for c in NUMS])
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_knn_equals_brute_force(spark, small_dir):
    d = model_jobs.design(spark, small_dir)
    rows = d.rows.select("institution_id", "programme_id", "year", "split", "score",
                         "features").toPandas()
    x = np.array([v.toArray() for v in rows.features])
    train = rows.split.values == "train"
    xt, yt = x[train], rows.score.values[train]
    keys_t = rows[train][["institution_id", "programme_id", "year"]].values
    got = {tuple(r[:3]): r for r in model_jobs.knn_regress(spark, small_dir).collect()}
    q_idx = np.where(rows.split.isin(["validation", "test"]).values)[0]
    assert len(got) == len(q_idx)
    for i in q_idx:
        dist = np.round(np.sqrt(((xt - x[i]) ** 2).sum(1)), 9)
        order = sorted(range(len(dist)), key=lambda j: (dist[j], *keys_t[j]))[:5]
        key = (int(rows.institution_id[i]), int(rows.programme_id[i]), int(rows.year[i]))
        assert np.isclose(got[key]["prediction"], yt[order].mean()), key
        assert np.isclose(got[key]["kth_distance"], dist[order[-1]])


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_equals_full_ingest_for_any_cutoff(spark, small_dir):
    raw = tables.exam_results(spark, small_dir)
    full = current_results(raw)
    for cutoff in ("2019-06-01 00:00:00", "2024-01-01 00:00:00"):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        store = ResultsStore(spark, root)
        ts = F.to_timestamp(F.lit(cutoff))
        store.apply_batch(raw.where(F.col("published_at") >= ts), 0)
        store.apply_batch(raw.where(F.col("published_at") < ts), 1)
        # re-applying a committed batch changes nothing
        assert store.apply_batch(raw, 1) is False
        assert _same(store.current().select(*EXAM_COLUMNS), full.select(*EXAM_COLUMNS))


def test_stream_restart_gives_full_ingest(spark, small_dir):
    """Files arrive in two waves; the second run resumes from the checkpoint."""
    raw = tables.exam_results(spark, small_dir)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    years = raw.select(F.year("published_at").alias("y")).distinct().orderBy("y").collect()
    waves = [[r["y"] for r in years[: len(years) // 2]], [r["y"] for r in years[len(years) // 2:]]]
    for w, ys in enumerate(waves):
        part = raw.where(F.year("published_at").isin(ys) | (F.lit(w == 1)
                                                             & F.col("published_at").isNull()))
        part.write.parquet(os.path.join(src, f"wave{w}"))
        ingest_results(spark, f"{src}/wave*", root, max_files=1)
    store = ResultsStore(spark, f"{root}/store")
    assert _same(store.current().select(*EXAM_COLUMNS),
                 current_results(raw).select(*EXAM_COLUMNS))


def test_csv_export_round_trip(spark, small_dir):
    back = panel_jobs.export_csv(spark, small_dir)
    feats = common.features(spark, small_dir, cohort=True)
    assert _same(back, feats)


def test_feature_refresh_over_waves_equals_full_build(spark, small_dir):
    """Result rows arrive in three waves; the refreshed feature table after the last
    wave equals the feature table built from all rows at once."""
    from panelcast.streaming.jobs import refresh_features

    raw = tables.exam_results(spark, small_dir)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cuts = ["2019-06-01", "2023-06-01"]
    ts = [F.to_timestamp(F.lit(c)) for c in cuts]
    waves = [raw.where(F.col("published_at") < ts[0]),
             raw.where((F.col("published_at") >= ts[0]) & (F.col("published_at") < ts[1])),
             raw.where(F.col("published_at") >= ts[1])]
    feats = None
    for i, w in enumerate(waves):
        w.write.parquet(os.path.join(src, f"wave{i}"))
        feats = refresh_features(spark, f"{src}/wave*", root, max_files=1)
    got = feats.version(feats.latest())
    want = common.features(spark, small_dir, cohort=True)
    cols = want.columns
    r6 = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
    assert _same(got.select(*cols).select(*r6), want.select(*r6))


def test_a_published_current_table_is_read_only_when_named(spark, small_dir):
    """The published table holds the derived rows, and a job on it scans only its columns."""
    from panelcast.plans.common import current

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.exam_results(spark, small_dir).write.parquet(f"{folder}/exam_results.parquet")
    published = f"{folder}/current_results.parquet"
    panel_jobs.ingest_exam_results(spark, folder, publish_to=published)
    assert _same(current(spark, folder), current(spark, folder, published))
    scan = lambda df: df.select("year", "global_score").inputFiles()
    assert all("current_results" in f for f in scan(current(spark, folder, published)))
    assert not any("current_results" in f for f in scan(current(spark, folder)))


def test_appending_a_later_year_leaves_earlier_rows_unchanged(spark, small_dir):
    from panelcast.functions.columns import is_cohort
    from panelcast.operators.features import feature_history
    from panelcast.operators.panel import build_panel

    cur = current_results(tables.exam_results(spark, small_dir)).where(is_cohort())
    full = feature_history(build_panel(cur)).where(F.col("year") <= 2024)
    cut = feature_history(build_panel(cur.where(F.col("year") <= 2024)))
    assert _same(full, cut)
