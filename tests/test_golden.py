"""Hand-computed cases for contributions, profiles, labels, states and rules."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import confidence_state, score_band, trend_label
from panelcast.operators import bundles as bd
from panelcast.operators import runs as rn


def test_linear_contributions_order(spark):
    b = bd.Bundle("t", 0.0, [("prev_score", 5.0, 165.0, 15.0), ("mean_2", 0.1, 166.0, 15.0),
                             ("mean_3", 1.5, 166.0, 15.0), ("prior_max", 6.0, 170.0, 15.0)])
    row = spark.createDataFrame([(150.0, 181.0, 166.0, 185.0)],
                                "prev_score double, mean_2 double, mean_3 double, prior_max double")
    got = row.select(F.posexplode(bd.contributions(b))).collect()
    assert [(r["col"]["feature"], round(r["col"]["contribution"], 9)) for r in got] == [
        ("prior_max", 6.0), ("prev_score", -5.0), ("mean_2", 0.1), ("mean_3", 0.0)]


def test_bundle_score_ignores_missing_and_zero_scale(spark):
    b = bd.Bundle("t", 100.0, [("prev_score", 2.0, 150.0, 10.0), ("mean_2", 3.0, 1.0, 0.0)],
                  {"region_name": {"ISLAS": 4.0}})
    rows = spark.createDataFrame(
        [(160.0, 5.0, "ISLAS"), (None, 5.0, "ISLAS"), (float("nan"), 5.0, None)],
        "prev_score double, mean_2 double, region_name string")
    got = [r[0] for r in rows.select(bd.score_expr(b)).collect()]
    assert got == [106.0, 104.0, 100.0]


def test_trend_labels_and_bands(spark):
    df = spark.createDataFrame([(0.51,), (-0.51,), (0.5,), (-0.5,), (0.0,)], "trend double")
    assert [r[0] for r in df.select(trend_label("trend")).collect()] == [
        "rising", "falling", "stable", "stable", "stable"]
    p = spark.createDataFrame([(150.99,), (151.0,), (171.99,), (172.0,), (None,)], "p double")
    assert [r[0] for r in p.select(score_band("p")).collect()] == [
        "low", "medium", "medium", "high", None]


def test_confidence_states(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (5,)], "depth int")
    assert [r[0] for r in df.select(confidence_state("depth")).collect()] == [
        "zero", "low", "normal", "normal"]
    with pytest.raises(Exception):
        spark.createDataFrame([(-1,)], "depth int").select(confidence_state("depth")).collect()


def _run(spark, rid, winner, entries):
    metric = "struct<mae:double,rmse:double,r2:double>"
    schema = (f"run_id long, created_at timestamp, feature_set string, target string, "
              f"winner string, model_results array<struct<model:string,validation:{metric},"
              f"test:{metric}>>, notes string")
    import datetime

    res = [(m, (v, 1.0, 0.5), (t, 1.0, 0.5)) for m, v, t in entries]
    return spark.createDataFrame([(rid, datetime.datetime(2025, 1, 1), "v2", "score", winner,
                                   res, None)], schema)


@pytest.mark.parametrize("chal,material,reason", [
    ((3.90, 3.80), True, None), ((3.90, 4.20), False, "test_worse"),
    ((3.98, 3.70), False, "gain_too_small")])
def test_materiality_truth_table(spark, chal, material, reason):
    runs = _run(spark, 1, "lasso", [("lasso", 4.011104118746772, 3.8486189543610996),
                                    ("elastic_net", chal[0], chal[1])])
    r = rn.materiality(runs).first()
    assert r["material"] is material and r["reason"] == reason
    if material:
        assert math.isclose(r["gain"], 0.111104118746772)


def test_population_stability(spark):
    from panelcast.operators.drift import population_stability

    # Made-up rows: validation repeats the training values, test is shifted upwards.
    train = [("train", float(v)) for v in range(100)]
    same = [("validation", float(v)) for v in range(100)]
    shifted = [("test", float(v) + 50.0) for v in range(100)] + [("test", None)]
    rows = spark.createDataFrame(train + same + shifted, "split string, x double")
    got = {r["split"]: r for r in population_stability(rows, ("x",)).collect()}
    assert abs(got["validation"]["psi"]) < 1e-12
    assert got["test"]["psi"] > 1.0
    assert abs(got["test"]["missing_share"] - 1 / 101) < 1e-12


def test_temporal_split_fallback(spark):
    from panelcast.operators.modeling import temporal_split

    normal = spark.createDataFrame([(y,) for y in (2020, 2021, 2023, 2024, 2025)], "year int")
    got = {r["split"]: r for r in temporal_split(normal).collect()}
    assert (got["train"]["rows"], got["train"]["first_year"], got["train"]["last_year"]) == (
        3, 2020, 2023)
    assert got["validation"]["rows"] == 1 and got["test"]["rows"] == 1
    # No validation year: train <= 2024, validation = 2025, no test split.
    gap = spark.createDataFrame([(y,) for y in (2020, 2021, 2025)], "year int")
    got = {r["split"]: r for r in temporal_split(gap).collect()}
    assert set(got) == {"train", "validation"}
    assert got["train"]["rows"] == 2 and got["validation"]["last_year"] == 2025


def test_histogram_edges(spark):
    from panelcast.operators.profiling import histogram

    vals = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,), (float("nan"),)],
                                 "global_score double")
    rows = histogram(vals, bins=2).orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [
        (1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    one = spark.createDataFrame([(7.0,), (7.0,)], "global_score double")
    rows = histogram(one, bins=4).orderBy("bin").collect()
    assert rows[0]["lower"] == 6.5 and rows[-1]["upper"] == 7.5
    assert sum(r["count"] for r in rows) == 2


def test_quarantine_reasons(spark):
    import datetime

    from panelcast.operators.ingest import split_valid
    from panelcast.sources.schemas import EXAM_RESULTS

    def row(year, module, gs, ms, hc):
        vals = {"year": year, "institution_id": 1, "programme_id": 2, "module_name": module,
                "global_score": gs, "module_score": ms, "headcount": hc,
                "published_at": datetime.datetime(2025, 2, 1), "field_name": "MEDICINA",
                "programme_name": "MEDICINA", "institution_name": "X"}
        return tuple(vals.get(f.name) for f in EXAM_RESULTS.fields)

    # Made-up published rows, one per fault.
    df = spark.createDataFrame([
        row(2024, "M", 150.0, 150.0, 10), row(None, "M", 150.0, 150.0, 10),
        row(1990, "M", 150.0, 150.0, 10), row(2024, None, float("nan"), 999.0, -1),
        row(2024, "M", None, None, None)], EXAM_RESULTS)
    good, bad = split_valid(df)
    assert good.count() == 2
    reasons = sorted(tuple(r["reasons"]) for r in bad.collect())
    assert reasons == [("missing_module_name", "bad_global_score", "bad_module_score",
                        "negative_headcount"), ("missing_year",), ("year_out_of_range",)]
