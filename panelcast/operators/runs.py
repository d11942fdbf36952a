"""Recorded model-comparison runs: flattening and selection checks.

Each run document carries an array of model entries. Checks that concern one run
(recorded winner, materiality) are array expressions on that row, so they need no
shuffle; cross-run selection (best per model family) is a two-level partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null


def flatten(runs: DataFrame) -> DataFrame:
    """One row per run, entry and split with a non-null metric struct."""
    e = runs.select("run_id", "created_at", "feature_set",
                    F.posexplode("model_results").alias("pos", "e"))
    stacked = e.select("run_id", "created_at", "feature_set",
                       (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("e.model").alias("model"),
                       F.explode(F.array(
                           F.struct(F.lit("validation").alias("split"), F.col("e.validation").alias("m")),
                           F.struct(F.lit("test").alias("split"), F.col("e.test").alias("m")),
                       )).alias("s"))
    return (stacked.where(F.col("s.m").isNotNull())
            .select("run_id", "created_at", "feature_set", "position", "model",
                    F.col("s.split").alias("split"),
                    nan_to_null(F.col("s.m.mae")).alias("mae"),
                    nan_to_null(F.col("s.m.rmse")).alias("rmse"),
                    nan_to_null(F.col("s.m.r2")).alias("r2")))


def _entries(runs: DataFrame) -> F.Column:
    """Entries as (vmae, position, model, tmae) structs, NaN as null."""
    return F.transform(F.col("model_results"), lambda e, i: F.struct(
        nan_to_null(e["validation"]["mae"]).alias("vmae"), (i + 1).alias("position"),
        e["model"].alias("model"), nan_to_null(e["test"]["mae"]).alias("tmae")))


def winner_check(runs: DataFrame) -> DataFrame:
    """Per run: lowest validation MAE entry (earlier position on a tie), its margin to
    the next entry, and whether the recorded winner agrees."""
    ok = F.array_sort(F.filter(_entries(runs), lambda s: s["vmae"].isNotNull()))
    r = runs.select("run_id", "winner", ok.alias("ok"))
    best = F.element_at(F.col("ok"), 1)
    second = F.element_at(F.col("ok"), 2)
    has = F.size("ok") > 0
    return r.select(
        "run_id",
        F.when(has, best["model"]).alias("best_model"),
        F.when(has, best["vmae"]).alias("best_mae"),
        F.when(F.size("ok") >= 2, second["vmae"] - best["vmae"])
        .when(has, F.lit(0.0)).alias("margin"),
        F.col("winner").alias("recorded"),
        F.coalesce(F.col("winner") == F.when(has, best["model"]), F.lit(False)).alias("agrees"))


def best_per_model(flat: DataFrame) -> DataFrame:
    """Per (feature_set, model): the lowest validation MAE entry (earliest created_at,
    then run_id, then position on ties) and how many other entries tie it exactly."""
    v = flat.where((F.col("split") == "validation") & F.col("mae").isNotNull())
    lvl1 = (v.groupBy("feature_set", "model", "mae")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.struct("created_at", "run_id", "position")).alias("first")))
    lvl2 = (lvl1.groupBy("feature_set", "model")
            .agg(F.min(F.struct("mae", "n", "first")).alias("b")))
    return lvl2.select("feature_set", "model", F.col("b.first.run_id").alias("run_id"),
                       F.col("b.first.position").alias("position"), F.col("b.mae").alias("mae"),
                       (F.col("b.n") - 1).alias("ties"))


def rank_models(best: DataFrame, feature_set: str = "v2") -> DataFrame:
    """Rank one feature set's model families by their best validation MAE (one row per
    family, so the single ordered window is over a handful of rows)."""
    rows = best.where(F.col("feature_set") == feature_set)
    w = Window.orderBy("mae", "model")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    top = ranked.agg(F.max(F.when(F.col("rank") == 1, F.col("model"))).alias("winner"),
                     F.max(F.when(F.col("rank") == 1, F.col("mae"))).alias("m1"),
                     F.max(F.when(F.col("rank") == 2, F.col("mae"))).alias("m2"))
    from panelcast.functions.frames import with_scalars

    return (with_scalars(ranked, top)
            .select("model", "mae", "rank", "winner",
                    F.coalesce(F.col("m2") - F.col("m1"), F.lit(0.0)).alias("margin")))


def materiality(runs: DataFrame, min_gain: float = 0.05) -> DataFrame:
    """Would the run's best challenger materially beat its recorded champion?

    A champion that is not among the run's entries has no metrics to beat: its gain is null
    and too small.
    """
    ents = runs.where(F.col("winner").isNotNull()).select("run_id", "winner",
                                                          _entries(runs).alias("es"))
    champ = F.try_element_at(F.filter("es", lambda s: s["model"] == F.col("winner")), F.lit(1))
    chall = F.try_element_at(F.array_sort(F.filter("es", lambda s: s["vmae"].isNotNull())), F.lit(1))
    x = ents.select("run_id", F.col("winner").alias("champion"),
                    chall["model"].alias("challenger"),
                    (champ["vmae"] - chall["vmae"]).alias("gain"),
                    champ["tmae"].alias("ct"), chall["tmae"].alias("ht")).where(
                        F.col("challenger").isNotNull())
    same = F.col("challenger") == F.col("champion")
    small = ~F.coalesce(F.col("gain") >= min_gain, F.lit(False))
    missing = F.col("ct").isNull() | F.col("ht").isNull()
    worse = F.col("ht") > F.col("ct")
    reason = (F.when(same, "same_model").when(small, "gain_too_small")
              .when(missing, "missing_test").when(worse, "test_worse"))
    return x.select("run_id", "champion", "challenger", "gain",
                    reason.isNull().alias("material"), reason.alias("reason"))
