"""Published result files in CSV, read by column name; lines that do not parse stay apart."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.export import CSV_OPTIONS, READ_OPTIONS

BAD_LINE = "bad_line"


def first_existing(spark: SparkSession, paths: list[str]) -> str:
    """The first path that exists, in any store that Spark reads."""
    for path in paths:
        try:
            spark.read.text(path)
            return path
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"none of these paths exists: {paths}")


def _files_by_header(spark: SparkSession, path: str, columns: list[str]) -> list:
    """Files grouped by the order of their columns. Raises if a file lacks a column.

    Lines are searched for headers in one distributed pass; only file names come back.
    """
    lines = spark.read.text(path)
    names = F.transform(F.split(F.rtrim("value"), ","), lambda name: F.trim(F.btrim(name, F.lit('"'))))
    found = (lines.select(names.alias("names"), F.col("_metadata.file_path").alias("file"))
             .where(F.size(F.array_except(F.array(*map(F.lit, columns)), "names")) == 0)
             .groupBy("names").agg(F.collect_set("file").alias("files")).collect())
    without = len(lines.inputFiles()) - len({file for row in found for file in row.files})
    if without:
        raise ValueError(f"{without} files under {path} lack a header with the columns {columns}")
    return found


def _files_with_breaks(spark: SparkSession, path: str) -> set[str]:
    """Files in which a text may hold a line break: some line has a quote too many, or a carriage return."""
    value = F.col("value")
    quotes = F.length(value) - F.length(F.translate(value, '"', ""))
    found = spark.read.text(path, lineSep="\n").where((quotes % 2 == 1) | value.contains("\r"))
    return {row.file for row in found.select(F.col("_metadata.file_path").alias("file")).distinct().collect()}


def read_published_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all files under `path` with the columns of `schema` and `bad_line`.

    `bad_line` holds the text of a line with too few or too many fields or with a value that
    is not of its column's type, and is null for all others. Columns may stand in any order,
    and further ones are ignored. Files are read in parts by many tasks; only a file with line
    breaks in its texts is read whole by one.
    """
    whole = _files_with_breaks(spark, path)
    options = CSV_OPTIONS | READ_OPTIONS | {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_LINE,
        "columnPruning": "false"}  # else lines with too many fields pass where few columns are read

    def read(header, breaks: bool) -> DataFrame:
        fields = [schema[name] if name in schema.names else T.StructField(name, T.StringType())
                  for name in header.names]
        in_file = T.StructType([*fields, T.StructField(BAD_LINE, T.StringType())])
        files = [file for file in header.files if (file in whole) == breaks]
        return (spark.read.schema(in_file).options(**options | {"multiLine": str(breaks).lower()}).csv(files)
                .select(*schema.names, BAD_LINE))

    return reduce(DataFrame.unionByName, [
        read(header, breaks) for header in _files_by_header(spark, path, schema.names)
        for breaks in sorted({file in whole for file in header.files})])
