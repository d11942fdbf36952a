"""History features on a hand-built panel with a regular series, a gap, a zero, a
null score and a single row (all in one department)."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators.features import feature_history
from panelcast.operators.panel import PANEL_COLUMNS

SERIES = {
    "A": [(2020, 150.0), (2021, 152.0), (2022, 148.0), (2023, 156.0)],
    "B": [(2020, 150.0), (2021, 160.0), (2023, 170.0)],
    "C": [(2020, 0.0), (2021, 10.0), (2022, None), (2023, 20.0)],
    "D": [(2023, 160.0)],
}
N = None
# entity, year: prev, mean_2, std_2, mean_3, std_3, growth_rate, prior_max, depth, tenure, dept_rank
EXPECTED = {
    ("A", 2020): (N, N, N, N, N, N, N, 0, 0, N),
    ("A", 2021): (150, 150, N, 150, N, N, 150, 1, 1, 1),
    ("A", 2022): (152, 151, 1.4142, 151, N, 1.3333, 152, 2, 2, 1),
    ("A", 2023): (148, 150, 2.8284, 150, 2, -2.6316, 152, 3, 3, 2),
    ("B", 2020): (N, N, N, N, N, N, N, 0, 0, N),
    ("B", 2021): (150, 150, N, 150, N, N, 150, 1, 1, 1),
    ("B", 2023): (160, 155, 7.0711, 155, N, 6.6667, 160, 2, 3, 1),
    ("C", 2020): (N, N, N, N, N, N, N, 0, 0, N),
    ("C", 2021): (0, 0, N, 0, N, N, 0, 1, 1, 3),
    ("C", 2022): (10, 5, 7.0711, 5, N, N, 10, 2, 2, 2),
    ("C", 2023): (N, 10, N, 5, N, N, 10, 3, 3, N),
    ("D", 2023): (N, N, N, N, N, N, N, 0, 0, N),
}
FIELDS = ("prev_score", "mean_2", "std_2", "mean_3", "std_3", "growth_rate", "prior_max",
          "depth", "tenure", "dept_rank")


def panel_frame(spark, series):
    rows = []
    for i, (name, pts) in enumerate(sorted(series.items())):
        for year, score in pts:
            rows.append((1, i, year, "R", "DEPT", "MUN", f"INST {name}", "PROG", "MEDICINA",
                         score, score, 10.0, 10, 3, 3))
    schema = ("institution_id long, programme_id long, year int, region_name string, "
              "department_name string, municipality_name string, institution_name string, "
              "programme_name string, field_name string, score double, module_score_mean double, "
              "headcount_mean double, headcount_max long, modules long, rows long")
    df = spark.createDataFrame(rows, schema)
    assert tuple(df.columns) == PANEL_COLUMNS
    return df


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), abs_tol=1e-4)


def test_edge_case_panel(spark):
    out = feature_history(panel_frame(spark, SERIES)).collect()
    names = {i: n for i, n in enumerate(sorted(SERIES))}
    assert len(out) == len(EXPECTED)
    for r in out:
        exp = EXPECTED[(names[r["programme_id"]], r["year"])]
        for f, e in zip(FIELDS, exp):
            assert _close(r[f], e), (names[r["programme_id"]], r["year"], f, r[f], e)


def test_first_rows_and_flags(spark):
    out = feature_history(panel_frame(spark, SERIES))
    first = out.where("depth = 0")
    assert first.where("rise_flag != 0 or fall_flag != 0 or tenure != 0").count() == 0
    c23 = out.where((F.col("programme_id") == 2) & (F.col("year") == 2023)).first()
    assert c23["rise_flag"] == 0 and c23["fall_flag"] == 0 and c23["change"] is None


@pytest.mark.parametrize("changed_year", [2021, 2022])
def test_no_leakage(spark, changed_year):
    """Changing the score at year t changes no predictor at years <= t."""
    base = feature_history(panel_frame(spark, SERIES))
    bumped = {k: [(y, (s + 7.0 if (y == changed_year and s is not None) else s)) for y, s in v]
              for k, v in SERIES.items()}
    other = feature_history(panel_frame(spark, bumped))
    cols = ["prev_score", "mean_2", "std_2", "mean_3", "std_3", "depth", "growth_rate",
            "prior_max", "prior_min", "gap_to_peak", "tenure", "dept_rank"]
    a = base.where(F.col("year") <= changed_year).select("programme_id", "year", *cols)
    b = other.where(F.col("year") <= changed_year).select("programme_id", "year", *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
