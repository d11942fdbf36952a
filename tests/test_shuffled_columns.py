"""Current rows are dealt out once, by programme, with the columns that are read and no others."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from panelcast.operators.ingest import keep_latest
from panelcast.operators.panel import PANEL_COLUMNS, build_panel, result_columns
from panelcast.plans import common
from panelcast.sources.schemas import EXAM_COLUMNS, EXAM_RESULTS
from panelcast.spec import ENTITY


def _row(**given):
    row = dict.fromkeys(EXAM_COLUMNS) | {"year": 2020, "institution_id": 1, "programme_id": 2, "module_name": "M",
                                         "published_at": datetime(2021, 1, 1), "global_score": 150.0}
    return tuple((row | given)[c] for c in EXAM_COLUMNS)


def test_fewer_columns_pick_the_same_row(spark):
    """Publications that tie on time and scores are told apart by columns that are not asked for."""
    rows = spark.createDataFrame([
        _row(country_id=2, region_name="A", field_name="X", level4_pct=1.0),
        _row(country_id=1, region_name="B", field_name="Y", level4_pct=9.0),
        _row(module_name="N", field_name="X", score_std=float("nan")), _row(module_name="N", score_std=3.0),
        _row(module_name="O", published_at=datetime(2022, 1, 1), global_score=None), _row(module_name="O"),
    ], EXAM_RESULTS)
    whole = keep_latest(rows)
    assert whole.count() == 3
    for columns in (("module_name", "region_name"), ("module_name", "field_name", "global_score"), ("module_name",)):
        assert sorted(keep_latest(rows, columns).collect(), key=str) == sorted(whole.select(*columns).collect(), key=str)


def test_panel_of_fewer_columns_is_part_of_the_whole(spark, small_dir):
    some = (*ENTITY, "year", "score", "programme_name")
    whole = common.panel(spark, small_dir)
    assert whole.columns == list(PANEL_COLUMNS)
    assert whole.select(*some).exceptAll(common.panel(spark, small_dir, columns=some)).isEmpty()
    repeated = common.current(spark, small_dir, columns=result_columns()).withColumn("n", F.explode(F.array(F.lit(1), F.lit(2))))
    assert whole.select(*some, "modules").exceptAll(build_panel(repeated).select(*some, "modules")).isEmpty()


def test_panel_needs_one_shuffle_without_unread_columns(spark, small_dir):
    plan = common.panel(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "level1_pct" not in plan
