"""Leakage-safe history features of the programme-year panel.

Every feature of a row reads only the entity's *earlier* panel rows (ROWS frames,
so "previous" is the previous observed row even across a missing year). All
entity features share one window specification, so Spark plans a single
shuffle on the entity key, a single sort and a single Window operator.

The department rank avoids one sort per (department, year): rows are first
counted per (department, year, prev_score) with a partial aggregate, ranks are
computed on those few distinct values, and the result is joined back. A hot
department therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import PANEL_COLUMNS
from panelcast.spec import ENTITY

FEATURE_COLUMNS = (
    "prev_score", "change", "change_pct", "rise_flag", "fall_flag", "mean_2", "std_2",
    "mean_3", "std_3", "growth_since_start", "depth", "growth_rate", "prior_max",
    "prior_min", "gap_to_peak", "tenure", "dept_rank",
)
FEATURE_TABLE_COLUMNS = PANEL_COLUMNS + FEATURE_COLUMNS


def _trailing_std(y, w, n: int):
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(y).over(frame) == n, F.stddev_samp(y).over(frame))


def entity_features(panel: DataFrame) -> DataFrame:
    """All history features except the department rank, from one entity window."""
    w = Window.partitionBy(*ENTITY).orderBy("year")
    y = F.col("score")
    prev = F.lag(y, 1).over(w)
    two_back = F.lag(y, 2).over(w)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = panel.select(
        *panel.columns,
        prev.alias("prev_score"),
        two_back.alias("_s2"),
        F.avg(y).over(w.rowsBetween(-2, -1)).alias("mean_2"),
        _trailing_std(y, w, 2).alias("std_2"),
        F.avg(y).over(w.rowsBetween(-3, -1)).alias("mean_3"),
        _trailing_std(y, w, 3).alias("std_3"),
        (y - F.first(y, ignorenulls=True).over(so_far)).alias("growth_since_start"),
        (F.row_number().over(w) - 1).cast("int").alias("depth"),
        F.max(y).over(before).alias("prior_max"),
        F.min(y).over(before).alias("prior_min"),
        (F.col("year") - F.min("year").over(so_far)).cast("int").alias("tenure"),
    )
    p = F.col("prev_score")
    s2 = F.col("_s2")
    change = y - p
    return (out
            .withColumn("change", change)
            .withColumn("change_pct", F.when(p != 0, (y - p) / p * 100.0))
            .withColumn("rise_flag", F.when(y > p, 1).otherwise(0))
            .withColumn("fall_flag", F.when(y < p, 1).otherwise(0))
            .withColumn("growth_rate", F.when(s2 != 0, (p - s2) / s2 * 100.0))
            .withColumn("gap_to_peak", p - F.col("prior_max"))
            .drop("_s2"))


def rank_desc_within(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Adds `out` = 1 + number of rows of the same group with a strictly greater
    `value` (equal values share a rank); rows with a null value or a null group
    key get null and are not counted.

    Counts per distinct (group, value) are pre-aggregated, ranked over those
    distinct values only, and joined back on (group, value). The distinct-value
    table is small (scores take few values), so Spark's adaptive planner can
    broadcast it after measuring it; a hot group is never sorted in one task.
    """
    valid = F.col(value).isNotNull()
    for g in group:
        valid = valid & F.col(g).isNotNull()
    counts = (df.where(valid).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")))
    wg = Window.partitionBy(*group).orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(*group, value,
                          (F.coalesce(F.sum("_n").over(wg), F.lit(0)) + 1).cast("int").alias(out))
    keys = [*group, value]
    return df.join(ranks, keys, "left")


def department_rank(features: DataFrame) -> DataFrame:
    """dept_rank within (department_name, year) by the previous year's score."""
    return rank_desc_within(features, ["department_name", "year"], "prev_score", "dept_rank")


def feature_history(panel: DataFrame) -> DataFrame:
    """Panel + all history features (one row per panel row).

    The entity features feed both sides of the rank join; they are persisted so the
    scan, the keep-latest aggregate and the entity window run once (column pruning
    would otherwise give the two sides different plans and no exchange reuse).
    """
    feats = entity_features(panel).persist(StorageLevel.MEMORY_AND_DISK)
    return department_rank(feats).select(*FEATURE_TABLE_COLUMNS)
