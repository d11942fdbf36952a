"""CSV files of published results: columns by name, exact values, bad lines kept apart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.plans.panel_jobs import ingest_results_csv
from panelcast.sources import published_csv
from panelcast.sources.schemas import EXAM_RESULTS

TEXTS = ["", None, " a ", 'say "x"', "back\\slash", "two\nlines", "a,b", "é"]


def _line(values: dict, order: list[str]) -> str:
    def field(value):
        if value is None:
            return ""
        return '"' + value.replace('"', '""') + '"' if isinstance(value, str) else repr(value)
    return ",".join(field(values.get(name)) for name in order) + "\n"


def _write(path, order, rows, more=""):
    path.write_text(",".join(order) + "\n" + "".join(_line(r, order) for r in rows) + more)


@pytest.fixture
def folder(tmp_path):
    """Made-up results in two files with different column orders, and two broken lines."""
    rows = [{"year": 2020, "institution_id": i, "programme_id": 1, "module_name": "m",
             "global_score": 0.1 + i, "region_name": text,
             "published_at": "2021-02-03T04:05:06.123456Z"} for i, text in enumerate(TEXTS)]
    names = EXAM_RESULTS.names
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in/a.csv", names, rows[:4], "2020,1\n" + "x" + "," * (len(names) - 1) + "\n")
    _write(tmp_path / "in/b.csv", ["extra", *reversed(names)], rows[4:])
    return tmp_path / "in"


def test_results_from_csv_are_exact(spark, folder):
    found = ingest_results_csv(spark, [f"{folder}-missing", str(folder)])
    rows = found.sort("institution_id").collect()
    assert [r.region_name for r in rows] == TEXTS
    assert [r.global_score for r in rows] == [0.1 + i for i in range(len(TEXTS))]
    assert {r.published_at.astimezone(dt.UTC).isoformat() for r in rows} == {
        "2021-02-03T04:05:06.123456+00:00"}


def test_broken_lines_are_kept_apart(spark, folder):
    lines = published_csv.read_published_csv(spark, str(folder), EXAM_RESULTS).collect()
    bad = sorted(r.bad_line for r in lines if r.bad_line is not None)
    assert len(lines) == len(TEXTS) + 2
    assert [b[:6] for b in bad] == ["2020,1", "x,,,,,"]


def test_a_missing_column_is_an_error(spark, tmp_path):
    _write(tmp_path / "c.csv", EXAM_RESULTS.names[1:], [])
    with pytest.raises(ValueError, match="lack a header"):
        ingest_results_csv(spark, [str(tmp_path / "c.csv")])
    with pytest.raises(FileNotFoundError):
        ingest_results_csv(spark, [str(tmp_path / "none.csv")])


def test_a_file_without_line_breaks_is_read_in_parts(spark, tmp_path):
    """Texts and the broken line are made up."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    plain = [f'{i},"a ""{i}"", b"' for i in range(4000)]
    (tmp_path / "plain.csv").write_text("\n".join(["id,name", *plain, "5000,x,y"]) + "\n")
    (tmp_path / "breaks.csv").write_text('id,name\n6000,"two\nlines"\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = published_csv.read_published_csv(spark, str(tmp_path), schema)
        parts = rows.where("id < 4000").select(F.spark_partition_id()).distinct().count()
        found = {r.id: r.name for r in rows.where("bad_line IS NULL").collect()}
        bad = [r.bad_line.strip() for r in rows.where("bad_line IS NOT NULL").select("bad_line", "id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts > 1
    assert found == {i: f'a "{i}", b' for i in range(4000)} | {6000: "two\nlines"}
    assert bad == ["5000,x,y"]
