"""Readers for the project tables, always under their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with the declared schema of `name`."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def forecast_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_asks")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms")


def advice_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "advice_texts")
