"""Helpers to compare a Spark job's output with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import pandas as pd

TABLE_NAMES = ("exam_results", "score_requests", "forecast_asks", "run_metrics", "model_terms",
               "advice_texts")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def compare(spark_df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """Same columns, same rows (order-insensitive, doubles rounded)."""
    a = spark_df.toPandas()
    b = duckdb_frame(sql, data_dir)
    if list(a.columns) != list(b.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = normalised_rows(a, digits), normalised_rows(b, digits)
    if len(ra) != len(rb):
        return False, f"row counts differ: spark {len(ra)} vs sql {len(rb)}"
    diffs = [(x, y) for x, y in zip(ra, rb) if x != y]
    if diffs:
        return False, f"{len(diffs)} rows differ, e.g. {diffs[0][0]} vs {diffs[0][1]}"
    return True, f"{len(ra)} rows equal"
