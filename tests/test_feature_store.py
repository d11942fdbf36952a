"""Refreshed features keep programmes without a department."""

from panelcast.operators.features import FEATURE_TABLE_COLUMNS, feature_history
from panelcast.operators.panel import build_panel
from panelcast.sources.schemas import EXAM_RESULTS
from panelcast.streaming.jobs import FeatureStore


def test_refresh_keeps_null_departments(spark, tmp_path):
    def results(*rows):
        return spark.createDataFrame(
            [{"institution_id": i, "programme_id": 1, "year": year, "department_name": department,
              "global_score": score, "module_name": "m", "field_name": "MEDICINA",
              "programme_name": "MEDICINA"} for i, year, department, score in rows],
            EXAM_RESULTS).coalesce(1)

    first = [(1, 2020, None, 100.0), (2, 2020, None, 110.0), (3, 2020, "A", 120.0),
             (2, 2021, None, 115.0)]
    both = results(*first, (1, 2021, None, 105.0))
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(results(*first), None, 0)
    store.refresh(both, both.where("institution_id = 1").select("institution_id", "programme_id")
                  .distinct(), 1)
    full = feature_history(build_panel(both)).select(*FEATURE_TABLE_COLUMNS)
    rows = lambda table: sorted(map(repr, table.collect()))
    assert len(rows(full)) == 5
    assert rows(store.version(1)) == rows(full)
