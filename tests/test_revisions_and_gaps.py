"""Hand-computed cases of score corrections, module gaps, error charts and importances."""

import pytest

from panelcast.operators.evaluation import attribution_importance
from panelcast.operators.ingest import score_revisions
from panelcast.operators.profiling import grouped_distribution, module_gaps


def test_only_changed_scores_are_revisions(spark):
    rows = spark.createDataFrame(
        [(2020, 1, 1, "a", "2021-01-01", 100.0), (2020, 1, 1, "a", "2021-01-01", 100.0),
         (2020, 1, 1, "a", "2021-03-01", 110.0), (2020, 1, 1, "b", "2021-02-01", 120.0),
         (2020, 2, 1, "a", "2021-01-01", None), (2020, 2, 1, "a", "2021-02-01", 90.0),
         (2020, 3, 1, "a", "2021-01-01", 80.0), (2020, 3, 1, "a", "2021-02-01", 80.0)],
        "year int, institution_id long, programme_id long, module_name string, at string, "
        "global_score double").selectExpr("*", "cast(at as timestamp) as published_at")
    found = score_revisions(rows).sort("institution_id").collect()
    assert [(r.institution_id, r.first_score, r.score, r.revision, r.revised_rows) for r in found] == [
        (1, 110.0, 115.0, 5.0, 1), (2, None, 90.0, None, 1)]


def test_module_gaps_count_each_programme_once(spark):
    rows = spark.createDataFrame(
        [(1, 1, 2021, " read", 100.0), (1, 1, 2021, "READ", 110.0), (1, 1, 2021, "math", 90.0),
         (2, 1, 2021, "Read", 125.0), (2, 1, 2022, "read", float("nan")), (3, 1, 2021, "math", 100.0)],
        "institution_id long, programme_id long, year int, module_name string, module_score double")
    found = module_gaps(rows).sort("institution_id", "weakness").collect()
    assert [(r.institution_id, r.module, r.cohort_mean, r.entities, r.gap) for r in found] == [
        (1, "READ", 115.0, 2, -10.0), (1, "MATH", 95.0, 2, -5.0), (3, "MATH", 95.0, 2, 5.0)]


def test_groups_share_their_bins(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 4.0), (None, 2.0), (None, None)],
                                 "g string, v double")
    found = grouped_distribution(rows, "g", "v", bins=4).sort("group_value", "bin").collect()
    assert [(r.group_value, r.lower, r["count"]) for r in found] == [
        (None, 0.0, 0), (None, 1.0, 0), (None, 2.0, 1), (None, 3.0, 0),
        ("a", 0.0, 1), ("a", 1.0, 1), ("a", 2.0, 0), ("a", 3.0, 1)]
    assert found[0].density is None and found[4].density > found[7].density > 0


def test_importance_averages_before_it_sums(spark):
    rows = spark.createDataFrame(
        [("x", 1.0), ("x", -3.0), ("c=A", 2.0), ("c=A", 0.0), ("c=B=1", -4.0), ("c=B=1", 0.0)],
        "slot string, attribution double")
    found = attribution_importance(rows, ["x", "c", "z", "y"]).sort("rank").collect()
    assert [(r.column_name, r.importance) for r in found] == [
        ("c", pytest.approx(3.0)), ("x", 2.0), ("y", 0.0), ("z", 0.0)]
    assert attribution_importance(rows.limit(0), ["x"]).count() == 0
