"""Error metrics and error analysis of scored rows.

Metrics per split are conditional aggregates of one pass (no join against a list
of splits); an empty split still yields its row with n = 0 and null metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import r2_expr
from panelcast.functions.frames import with_scalars
from panelcast.spec import ENTITY

SPLITS = ("train", "validation", "test")


def split_metrics(scored: DataFrame, splits=SPLITS, group: list[str] | None = None,
                  label: str = "score", pred: str = "prediction") -> DataFrame:
    """(group..., split, n, mae, rmse, r2) for every requested split."""
    group = group or []
    y, p = F.col(label), F.col(pred)
    err = y - p
    aggs = []
    for i, s in enumerate(splits):
        m = F.col("split") == s
        aggs += [F.count_if(m).alias(f"n{i}"),
                 F.sum(F.when(m, F.abs(err))).alias(f"ae{i}"),
                 F.sum(F.when(m, err * err)).alias(f"se{i}"),
                 F.var_pop(F.when(m, y)).alias(f"v{i}")]
    a = scored.groupBy(*group).agg(*aggs) if group else scored.agg(*aggs)
    entries = []
    for i, s in enumerate(splits):
        n = F.col(f"n{i}")
        entries.append(F.struct(
            F.lit(s).alias("split"), n.alias("n"),
            F.when(n > 0, F.col(f"ae{i}") / n).alias("mae"),
            F.when(n > 0, F.sqrt(F.col(f"se{i}") / n)).alias("rmse"),
            r2_expr(F.col(f"se{i}"), n, F.col(f"v{i}")).alias("r2")))
    return a.select(*group, F.explode(F.array(*entries)).alias("m")).select(*group, "m.*")


def residual_columns(df: DataFrame, label: str = "score", pred: str = "prediction") -> DataFrame:
    r = F.col(label) - F.col(pred)
    return (df.withColumn("actual", F.col(label)).withColumn("residual", r)
            .withColumn("abs_error", F.abs(r)).withColumn("sq_error", r * r))


def residual_summary(residuals: DataFrame) -> DataFrame:
    return (residuals.groupBy("split")
            .agg(F.avg("residual").alias("mean_residual"),
                 F.median("residual").alias("median_residual"),
                 F.avg("abs_error").alias("mae"),
                 F.sqrt(F.avg("sq_error")).alias("rmse"),
                 F.count(F.lit(1)).alias("n")))


DIMENSIONS = ("region_name", "department_name", "institution_name", "programme_name")


def error_by_group(residuals: DataFrame, dimensions=DIMENSIONS, min_n: int = 5) -> DataFrame:
    """Errors per (dimension, split, value); a null value is its own group.

    All dimensions are stacked and aggregated in one shuffle; partial aggregation
    keeps a hot group (one large institution) from landing whole in one task.
    """
    stacked = residuals.select("split", "residual", "abs_error", "sq_error", "actual",
                               "prediction", F.explode(F.array(*[
                                   F.struct(F.lit(d).alias("dimension"),
                                            F.col(d).alias("value")) for d in dimensions
                               ])).alias("d"))
    stacked = stacked.select(F.col("d.dimension").alias("dimension"), "split",
                             F.col("d.value").alias("value"), "residual", "abs_error",
                             "sq_error", "actual", "prediction")
    return (stacked.groupBy("dimension", "split", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"),
                 F.sqrt(F.avg("sq_error")).alias("rmse"), F.avg("residual").alias("bias"),
                 F.avg("actual").alias("mean_actual"),
                 F.avg("prediction").alias("mean_prediction"))
            .withColumn("reliable", F.col("n") >= min_n))


def worst_reliable_group(groups: DataFrame) -> DataFrame:
    best = (groups.where("reliable")
            .groupBy("dimension", "split")
            .agg(F.min(F.struct((-F.col("mae")).alias("neg"), F.col("value").isNull().alias("vn"),
                                "value", "n", "mae")).alias("b")))
    return best.select("dimension", "split", "b.value", "b.n", "b.mae")


def largest_errors(residuals: DataFrame, k: int = 5) -> DataFrame:
    top = (residuals.where(F.col("split") == "test")
           .orderBy(F.desc("abs_error"), *ENTITY, "year").limit(k))
    w = Window.orderBy(F.desc("abs_error"), *ENTITY, "year")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *ENTITY, "year",
                      "actual", "prediction", "abs_error")


def representative_row(residuals: DataFrame) -> DataFrame:
    """Test row (validation if test is empty) nearest the median prediction."""
    n_test = residuals.agg(F.count_if(F.col("split") == "test").alias("_nt"))
    rows = (with_scalars(residuals, n_test)
            .where(F.col("split") == F.when(F.col("_nt") > 0, "test").otherwise("validation")))
    med = rows.agg(F.median("prediction").alias("median_prediction"))
    return (with_scalars(rows, med)
            .orderBy(F.abs(F.col("prediction") - F.col("median_prediction")), *ENTITY, "year")
            .limit(1)
            .select(*ENTITY, "year", "split", "prediction", "median_prediction"))


def attribution_importance(attributions: DataFrame, predictors: list[str]) -> DataFrame:
    """Predictors ranked by mean absolute attribution, summed over their encoded slots.

    A slot is named `column` or `column=category`. A predictor without slots has importance
    0; without attributions there are no rows.
    """
    slots = attributions.groupBy("slot").agg(F.avg(F.abs("attribution")).alias("mean"))
    found = (slots.groupBy(F.substring_index("slot", "=", 1).alias("column_name"))
             .agg(F.sum("mean").alias("importance")))
    names = attributions.sparkSession.createDataFrame([(p,) for p in predictors], "column_name string")
    value = F.coalesce("importance", F.lit(0.0))
    # These windows hold one row per predictor.
    return (names.join(found, "column_name", "left")
            .withColumn("explained", F.count("importance").over(Window.partitionBy()))
            .where(F.col("explained") > 0)
            .select("column_name", value.alias("importance"),
                    F.row_number().over(Window.orderBy(value.desc(), "column_name")).alias("rank")))
