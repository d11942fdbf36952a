"""Shared building blocks of the jobs: each reads the tables it needs from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import is_cohort
from panelcast.operators.features import feature_history
from panelcast.operators.ingest import current_results
from panelcast.operators.panel import PANEL_COLUMNS, build_panel, result_columns
from panelcast.sources import schemas, tables
from panelcast.spec import TEST_YEAR, TRAIN_END, VALID_YEAR




def current(spark: SparkSession, data_dir: str, published: str | None = None,
            columns: tuple[str, ...] = schemas.EXAM_COLUMNS) -> DataFrame:
    """`columns` of the current result rows (validated, latest publication per natural key).

    They are derived from the raw table, unless `published` names the current table that
    `ingest_exam_results` wrote; that one is partitioned by year, so a job scans only its
    columns and years.
    """
    if published:
        return spark.read.schema(schemas.EXAM_RESULTS).parquet(published).select(*columns)
    return current_results(tables.exam_results(spark, data_dir), columns)


def cohort_rows(spark: SparkSession, data_dir: str,
                columns: tuple[str, ...] = schemas.EXAM_COLUMNS) -> DataFrame:
    return current(spark, data_dir, columns=columns).where(is_cohort())


def panel(spark: SparkSession, data_dir: str, cohort: bool = False,
          columns: tuple[str, ...] = PANEL_COLUMNS) -> DataFrame:
    """`columns` of the panel. The fewer there are, the less of every result row is shuffled."""
    if not cohort:
        return build_panel(current(spark, data_dir, columns=result_columns(columns)), columns)
    read = dict.fromkeys([*result_columns(columns), "field_name", "programme_name"])
    return build_panel(cohort_rows(spark, data_dir, tuple(read)), columns)


def features(spark: SparkSession, data_dir: str, cohort: bool = True) -> DataFrame:
    return feature_history(panel(spark, data_dir, cohort))


def split_of(year_col="year", train_end: int = TRAIN_END, valid: int = VALID_YEAR,
             test: int = TEST_YEAR):
    y = F.col(year_col) if isinstance(year_col, str) else year_col
    return (F.when(y <= train_end, "train").when(y == valid, "validation")
            .when(y == test, "test").otherwise("none"))
