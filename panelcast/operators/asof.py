"""As-of features: an entity's model inputs for a target year, from its panel rows
strictly before that year, computed with the training definitions.

Plan shape:
  * asks are reduced to distinct (entity, t) pairs first, so an entity asked about
    many times is computed once per target year;
  * the pair's history is an equi-join on the entity key filtered on year < t,
    numbered newest-first by a window that shares the (entity, t) partitioning
    with the aggregate that follows (one shuffle);
  * the department rank needs every entity's state (its last row before t). A
    panel row is the last row before t exactly for t in (year, next_year], so each
    row is expanded over that bounded year range and equi-joined to the asked years:
    no range join and no cross product. Counting "strictly greater" then works on
    pre-aggregated (t, department, score) counts as in the training features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import ENTITY

NAMES = ("region_name", "department_name", "municipality_name", "institution_name",
         "programme_name")

ASOF_COLUMNS = ("ask_id", "institution_id", "programme_id", "target_year", "prev_score",
                "mean_2", "std_2", "depth", "mean_3", "std_3", "growth_rate", "prior_max",
                "prior_min", "gap_to_peak", "tenure", "dept_rank", *NAMES)


def resolve_targets(panel: DataFrame, asks: DataFrame) -> DataFrame:
    """asks + known flag + t (target_year, or the entity's last year + 1)."""
    last = panel.groupBy(*ENTITY).agg(F.max("year").alias("_last"))
    j = asks.join(last, list(ENTITY), "left")
    return j.select("ask_id", *ENTITY, F.col("_last").isNotNull().alias("known"),
                    F.coalesce(F.col("target_year"), F.col("_last") + 1).cast("int").alias("t"))


def _history_aggregates(pairs: DataFrame, panel: DataFrame) -> DataFrame:
    hist = (pairs.join(panel.select(*ENTITY, "year", "score", *NAMES), list(ENTITY))
            .where(F.col("year") < F.col("t")))
    w = Window.partitionBy(*ENTITY, "t").orderBy(F.desc("year"))
    hist = hist.withColumn("_rn", F.row_number().over(w))
    s, rn = F.col("score"), F.col("_rn")

    def last_n(n):
        return F.when(rn <= n, s)

    agg = hist.groupBy(*ENTITY, "t").agg(
        F.count(F.lit(1)).cast("int").alias("depth"),
        F.max(F.when(rn == 1, s)).alias("prev_score"),
        F.max(F.when(rn == 2, s)).alias("_s2"),
        F.avg(last_n(2)).alias("mean_2"),
        F.when(F.count(last_n(2)) == 2, F.stddev_samp(last_n(2))).alias("std_2"),
        F.avg(last_n(3)).alias("mean_3"),
        F.when(F.count(last_n(3)) == 3, F.stddev_samp(last_n(3))).alias("std_3"),
        F.max(s).alias("prior_max"), F.min(s).alias("prior_min"),
        F.min("year").alias("_first"),
        *[F.max(F.when(rn == 1, F.col(c))).alias(c) for c in NAMES])
    p, s2 = F.col("prev_score"), F.col("_s2")
    return (agg.withColumn("growth_rate", F.when(s2 != 0, (p - s2) / s2 * 100.0))
            .withColumn("gap_to_peak", p - F.col("prior_max"))
            .withColumn("tenure", (F.col("t") - F.col("_first")).cast("int"))
            .drop("_s2", "_first"))


def _states(panel: DataFrame, targets: DataFrame) -> DataFrame:
    """(t, entity, department_name, score, has_row_at_t): each entity's last row before
    each asked year t, for t clamped to the panel's years (beyond the last year the
    states no longer change)."""
    bounds = panel.agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    w = Window.partitionBy(*ENTITY).orderBy("year")
    rows = panel.select(*ENTITY, "year", "department_name", "score",
                        F.lead("year").over(w).alias("_next"))
    from panelcast.functions.frames import with_scalars

    rows = with_scalars(rows, bounds)
    upper = F.coalesce(F.col("_next"), F.col("_hi") + 1)
    expanded = rows.select(*ENTITY, "department_name", "score", "_next",
                           F.explode(F.sequence(F.col("year") + 1, upper)).alias("t"))
    expanded = expanded.join(targets, "t", "left_semi")
    return expanded.select("t", *ENTITY, "department_name", "score",
                           F.coalesce(F.col("_next") == F.col("t"), F.lit(False))
                           .alias("has_row_at_t"))


def _asof_rank(pairs_feats: DataFrame, panel: DataFrame) -> DataFrame:
    bounds = panel.agg(F.max("year").alias("_hi"))
    from panelcast.functions.frames import with_scalars

    q = (with_scalars(pairs_feats.select(*ENTITY, "t", "department_name", "prev_score"), bounds)
         .withColumn("t_eff", F.least(F.col("t"), F.col("_hi") + 1)).drop("_hi"))
    targets = q.select(F.col("t_eff").alias("t")).distinct()
    st = _states(panel, targets)
    years_present = panel.select(F.col("year").alias("t")).distinct() \
        .withColumn("_present", F.lit(True))
    st = st.join(years_present, "t", "left")
    eligible = st.where(F.col("has_row_at_t") | F.col("_present").isNull())
    votes = (eligible.where(F.col("score").isNotNull() & F.col("department_name").isNotNull())
             .select("t", "department_name", F.col("score").alias("v"), F.lit(1).alias("w")))
    probes = (q.where(F.col("prev_score").isNotNull() & F.col("department_name").isNotNull())
              .select(F.col("t_eff").alias("t"), "department_name",
                      F.col("prev_score").alias("v"), F.lit(0).alias("w")))
    counts = votes.unionByName(probes).groupBy("t", "department_name", "v") \
        .agg(F.sum("w").alias("_n"))
    wg = (Window.partitionBy("t", "department_name").orderBy(F.desc("v"))
          .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(F.col("t").alias("t_eff"), "department_name",
                          F.col("v").alias("prev_score"),
                          (F.coalesce(F.sum("_n").over(wg), F.lit(0)) + 1).cast("int")
                          .alias("dept_rank"))
    return q.join(ranks, ["t_eff", "department_name", "prev_score"], "left") \
        .select(*ENTITY, "t", "dept_rank")


def features_as_of(panel: DataFrame, asks: DataFrame) -> DataFrame:
    """One row per ask of a known entity with its as-of inputs (see module docstring)."""
    targets = resolve_targets(panel, asks)
    known = targets.where("known")
    pairs = known.select(*ENTITY, "t").distinct()
    feats = _history_aggregates(pairs, panel)
    ranks = _asof_rank(feats, panel)
    feats = feats.join(ranks, [*ENTITY, "t"], "left")
    out = known.join(feats, [*ENTITY, "t"], "left")
    return out.select("ask_id", *ENTITY, F.col("t").alias("target_year"), "prev_score",
                      "mean_2", "std_2", F.coalesce(F.col("depth"), F.lit(0)).alias("depth"),
                      "mean_3", "std_3", "growth_rate", "prior_max", "prior_min",
                      "gap_to_peak", "tenure", "dept_rank", *NAMES)
