"""Request validation on hand-built requests, and the approximate peer search's laws."""

import datetime

from pyspark.sql import functions as F

from panelcast.operators import requests as rq
from panelcast.sources.schemas import SCORE_REQUESTS


def _request(rid, received, year, depth=1.0, region="ISLAS", dept="DEPT A", mun="MUN A",
             inst="INST A", prog="PROG A", mean_2=150.0):
    t0 = datetime.datetime(2026, 3, 1)
    vals = {"request_id": rid, "sent_at": t0, "received_at": t0 + datetime.timedelta(hours=received),
            "client": "c", "year": year, "depth": depth, "mean_2": mean_2,
            "region_name": region, "department_name": dept, "municipality_name": mun,
            "institution_name": inst, "programme_name": prog}
    return tuple(vals.get(f.name) for f in SCORE_REQUESTS.fields)


def test_validation_reasons_and_warnings(spark):
    # Made-up requests with the faults seen in received traffic.
    rows = [
        _request(1, 0, 2026.0),
        _request(1, 5, 1999.0),                       # a later retry: ignored
        _request(2, 0, float("nan")),
        _request(3, 0, 2026.5, depth=-1.0),
        _request(4, 0, 2026.0, region="  ", inst=None),
        _request(5, 0, 2026.0, region=" islas ", prog="NEW PROGRAMME"),
        _request(6, 0, 2026.0, mean_2=float("nan")),
    ]
    df = spark.createDataFrame(rows, SCORE_REQUESTS)
    domains = spark.createDataFrame(
        [("region_name", "ISLAS"), ("department_name", "DEPT A"), ("municipality_name", "MUN A"),
         ("institution_name", "INST A"), ("programme_name", "PROG A")],
        "column_name string, value string")
    got = {r["request_id"]: r for r in rq.validate(df, domains).collect()}
    assert len(got) == 6
    assert got[1]["valid"] and got[1]["reasons"] == [] and got[1]["warnings"] == []
    assert got[2]["reasons"] == ["missing_year"]
    assert got[3]["reasons"] == ["bad_year", "negative_depth"]
    assert got[4]["reasons"] == ["missing_institution_name", "missing_region_name"]
    assert got[5]["valid"] and got[5]["warnings"] == ["unseen_programme_name"]
    assert got[6]["valid"]


def test_request_stream_over_waves_has_one_row_per_request(spark, small_dir):
    """Requests arrive in two waves, the second repeating some ids of the first as later
    retries; the stream writes each id once and equals the batch job."""
    import os
    import tempfile

    from panelcast.operators import bundles as bd
    from panelcast.plans import panel_jobs, request_jobs
    from panelcast.sources import tables
    from panelcast.streaming.jobs import score_requests

    reqs = tables.score_requests(spark, small_dir)
    firsts = rq.first_receipt(reqs).select(*reqs.columns)
    ids = [r[0] for r in firsts.select("request_id").orderBy("request_id").collect()]
    half = ids[len(ids) // 2]
    wave1 = firsts.where(F.col("request_id") < half)
    retries = (firsts.where(F.col("request_id") < half).limit(10)
               .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOURS")))
    wave2 = firsts.where(F.col("request_id") >= half).unionByName(retries)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    domains = panel_jobs.category_domains(spark, small_dir)
    bundle = bd.load_bundle(tables.model_terms(spark, small_dir), "bundle_2025_a")
    out = None
    for i, w in enumerate((wave1, wave2)):
        w.write.parquet(os.path.join(src, f"wave{i}"))
        out = score_requests(spark, f"{src}/wave*", root, domains, bundle, max_files=1)
    assert out.count() == out.select("request_id").distinct().count() == len(ids)
    batch = request_jobs.score_requests_batch(spark, small_dir)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
