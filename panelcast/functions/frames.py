"""DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of one-row aggregates (fitted statistics, thresholds,
    totals) to every row of `df`.

    Each right side is a global aggregate, so it has exactly one row: the join
    neither multiplies rows nor moves `df`; the one-row side is broadcast.
    """
    out = df
    for r in one_row:
        out = out.crossJoin(F.broadcast(r))
    return out
