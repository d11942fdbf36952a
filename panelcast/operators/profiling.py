"""Data profiling of result rows: missing values, repeats, cardinality, descriptive
statistics and chart data.

Every profile is one or two aggregate passes; per-column results are produced by
stacking columns (`explode` of an array of structs) rather than looping over
columns with separate jobs. Quantiles are exact `percentile` aggregates, whose
partial buffers hold value counts (scores take few distinct values).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import finite_or_null, nan_to_null, normalise_name
from panelcast.functions.frames import with_scalars
from panelcast.spec import ENTITY


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Per column: role, declared type, missing (null or NaN) and percent of all rows."""
    cols = df.columns
    a = df.agg(F.count(F.lit(1)).alias("_total"),
               *[F.count_if(_missing(df, c)).alias(f"m_{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(roles.get(c)).alias("role"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                        F.col(f"m_{i}").alias("missing")) for i, c in enumerate(cols)]
    return (a.select("_total", F.explode(F.array(*entries)).alias("e"))
            .select("e.*", F.when(F.col("_total") > 0,
                                  100.0 * F.col("e.missing") / F.col("_total")).alias("pct")))


def duplicate_count(df: DataFrame, key: list[str]) -> DataFrame:
    """rows, distinct_rows (null equals null, NaN equals NaN), duplicates, key_repeats."""
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    distinct_keys = df.select(*key).distinct().agg(F.count(F.lit(1)).alias("_keys"))
    return (with_scalars(total, distinct_rows, distinct_keys)
            .select("rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
                    (F.col("rows") - F.col("_keys")).alias("key_repeats")))


def cardinality_profile(df: DataFrame, entity: list[str], approximate: bool = False) -> DataFrame:
    """Distinct values per column, a null (or NaN) counting as one extra value, plus the
    number of distinct entities. The exact variant counts distinct values of all
    columns in one pass (Spark expands the distinct aggregates); the approximate one
    uses HyperLogLog sketches of fixed size."""
    cols = df.columns
    clean = df.select(*[nan_to_null(c).alias(c) if isinstance(df.schema[c].dataType,
                                                              (T.DoubleType, T.FloatType))
                        else F.col(c) for c in cols])
    counter = F.approx_count_distinct if approximate else F.count_distinct
    a = clean.agg(*[(counter(c) + F.max(F.col(c).isNull().cast("int"))).alias(f"d_{i}")
                    for i, c in enumerate(cols)])
    ent = df.select(*entity).distinct().agg(F.count(F.lit(1)).alias("_ent"))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").cast("long").alias(
        "distinct")) for i, c in enumerate(cols)]
    entries.append(F.struct(F.lit("entity").alias("column_name"),
                            F.col("_ent").cast("long").alias("distinct")))
    return with_scalars(a, ent).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation), max per column."""
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"min{i}"),
                 F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(v).alias(f"max{i}")]
    a = df.agg(*aggs)
    entries = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
        F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("std"),
        F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("q1"),
        F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q3"),
        F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)]
    return a.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def period_trend(df: DataFrame, period: str = "year", y: str = "global_score") -> DataFrame:
    v = nan_to_null(y)
    return (df.where(F.col(period).isNotNull()).groupBy(period)
            .agg(F.avg(v).alias("mean"), F.median(v).alias("median"),
                 F.count(F.lit(1)).alias("rows")))


def group_stats(df: DataFrame, by: str, y: str = "global_score", with_std: bool = True) -> DataFrame:
    v = nan_to_null(y)
    aggs = [F.avg(v).alias("mean"), F.median(v).alias("median")]
    if with_std:
        aggs.append(F.stddev_samp(v).alias("std"))
    aggs.append(F.count(v).alias("n"))
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)


def histogram(df: DataFrame, y: str = "global_score", bins: int = 25) -> DataFrame:
    """Equal-width bins over [min, max], the maximum in the last bin, empty bins kept.

    Bin edges come from a one-row aggregate; counting is a partial aggregate on the
    bin number; empty bins come from joining a bins-long sequence (bounded by the
    parameter, not the data)."""
    v = nan_to_null(y)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5)
                     .otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5)
                     .otherwise(F.col("hi0")).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    counted = (with_scalars(vals, rng)
               .select(F.least(F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1,
                               F.lit(bins)).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (frame.join(counted, "bin", "left")
            .select(F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                    (F.col("lo") + F.col("bin") * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def density_curve(df: DataFrame, y: str = "global_score", points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth s * n^(-1/5).

    Values are pre-counted per distinct value, then each distinct value adds its
    weighted kernel to the `points` grid positions (a parameter, not data-sized)
    through a partial sum per grid point.
    """
    v = nan_to_null(y)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)) \
        .where((F.col("n") >= 2) & (F.col("s") > 0))
    weights = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    k = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2)
    per_point = (with_scalars(weights, st)
                 .select("v", "w", "n", "h", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    per_point = per_point.withColumn("x", F.col("lo") - 3 * F.col("h") + F.col("point") * (
        (F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h"))) / (points - 1))
    dens = per_point.groupBy("point", "x", "n", "h").agg(F.sum(F.col("w") * k).alias("_s"))
    return dens.select(F.col("point").cast("int"), "x",
                       (F.col("_s") / F.col("n") / (F.col("h") * math.sqrt(2 * math.pi)))
                       .alias("density"))


def box_stats(df: DataFrame, by: str = "region_name", y: str = "global_score") -> DataFrame:
    """Quartiles, whiskers (furthest values inside 1.5 IQR) and outlier count per group.

    Quartiles per group are one partial aggregate; whiskers and outliers a second
    pass over the rows joined to the per-group fences (one row per group)."""
    v = nan_to_null(y)
    rows = df.where(F.col(by).isNotNull()).select(by, v.alias("v")).where(F.col("v").isNotNull())
    q = rows.groupBy(by).agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
                             .alias("q"), F.count(F.lit(1)).alias("n"))
    q = q.select(by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"), "n")
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    j = rows.join(fences, by)
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    wh = j.groupBy(by).agg(F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
                           F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
                           F.count_if(~inside).alias("outliers"))
    return q.join(wh, by).select(by, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                 "outliers", "n")


def iqr_outliers(df: DataFrame, y: str = "global_score", k: float = 1.5) -> DataFrame:
    v = nan_to_null(y)
    scored = df.withColumn("_v", v)
    f = scored.agg(F.percentile("_v", F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
                   F.count(F.lit(1)).alias("_all"))
    f = f.select((F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("lower_fence"),
                 (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"),
                 "_all")
    j = with_scalars(scored, f)
    side = (F.when(F.col("_v") < F.col("lower_fence"), "low")
            .when(F.col("_v") > F.col("upper_fence"), "high"))
    out = j.withColumn("side", side).where(F.col("side").isNotNull())
    cnt = out.agg(F.count(F.lit(1)).alias("_k"))
    return (with_scalars(out, cnt)
            .select("year", "institution_id", "programme_id", "module_name",
                    F.col("_v").alias("global_score"), "side", "lower_fence", "upper_fence",
                    (F.col("_k") / F.col("_all")).alias("share")))


def correlation(df: DataFrame, x: str = "headcount", y: str = "global_score") -> DataFrame:
    xv = F.col(x).cast("double")
    yv = nan_to_null(y)
    pairs = df.select(xv.alias("x"), yv.alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    a = pairs.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"),
                  F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"),
                  F.avg("x").alias("mx"), F.avg("y").alias("my"))
    ok = F.col("n") >= 2
    slope = F.when(ok & (F.col("vx") != 0), F.col("cxy") / F.col("vx"))
    return a.select(
        "n",
        F.when(ok & (F.col("vx") != 0) & (F.col("vy") != 0),
               F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("r"),
        slope.alias("slope"),
        F.when(ok & (F.col("vx") != 0), F.col("my") - slope * F.col("mx")).alias("intercept"))


def top_groups(df: DataFrame, by: str = "institution_id", name_col: str = "institution_name",
               y: str = "global_score", min_rows: int = 20, k: int = 10) -> DataFrame:
    v = nan_to_null(y)
    g = (df.groupBy(by)
         .agg(F.mode(normalise_name(name_col), True).alias("name"), F.avg(v).alias("mean"),
              F.median(v).alias("median"), F.count(F.lit(1)).alias("rows"),
              F.sum("headcount").alias("total_headcount"))
         .where((F.col("rows") >= min_rows) & F.col("mean").isNotNull()))
    order = [F.desc("mean"), F.col(by)]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      by, "name", "mean", "median", "rows", "total_headcount")


def grouped_distribution(df: DataFrame, by: str, y: str, bins: int = 20) -> DataFrame:
    """Histogram counts and kernel density of `y` per group, on bins that all groups share.

    Missing and infinite values are left out; a null group stays a group. Equal values are
    counted first, so what meets the bins is one row per group and distinct value.
    """
    vals = (df.select(F.col(by).cast("string").alias("group_value"), finite_or_null(y).alias("v"))
            .where(F.col("v").isNotNull()))
    ends = vals.agg(F.min("v").alias("least"), F.max("v").alias("greatest"))
    pad = F.when(F.col("least") == F.col("greatest"), 0.5).otherwise(0.0)
    ends = ends.select((F.col("least") - pad).alias("lo"), (F.col("greatest") + pad).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    groups = (vals.groupBy("group_value")
              .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
              .withColumn("h", F.when(F.col("s") > 0, F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))))
    grid = (with_scalars(groups, ends)
            .select(F.col("group_value").alias("g"), "n", "h", "lo", "hi",
                    F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .withColumn("lower", F.col("lo") + (F.col("bin") - 1) * width)
            .withColumn("upper", F.col("lo") + F.col("bin") * width))
    weights = vals.groupBy("group_value", "v").agg(F.count(F.lit(1)).alias("w"))
    inside = F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)) == F.col("bin")
    centre = (F.col("lower") + F.col("upper")) / 2
    kernel = F.exp(-F.pow((centre - F.col("v")) / F.col("h"), 2) / 2)
    return (grid.join(weights, F.col("g").eqNullSafe(F.col("group_value")))
            .groupBy("group_value", "bin", "lower", "upper", "n", "h")
            .agg(F.sum(F.when(inside, F.col("w")).otherwise(0)).alias("count"),
                 F.sum(F.col("w") * kernel).alias("k"))
            .select("group_value", "bin", "lower", "upper", "count",
                    (F.col("k") / F.col("n") / (F.col("h") * math.sqrt(2 * math.pi))).alias("density")))


def module_gaps(rows: DataFrame) -> DataFrame:
    """Each programme's module scores in its latest year against the mean of all programmes
    with that module in that year; weakness 1 is the module where it lags most.

    Every programme counts once in the mean, whatever its headcount or number of rows.
    """
    module = F.upper(F.trim("module_name")).alias("module")
    scores = (rows.groupBy(*ENTITY, "year", module)
              .agg(F.avg(nan_to_null("module_score")).alias("module_score")))
    means = (scores.where(F.col("module_score").isNotNull()).groupBy("year", "module")
             .agg(F.avg("module_score").alias("cohort_mean"),
                  F.count(F.lit(1)).alias("entities")))
    last = F.max("year").over(Window.partitionBy(*ENTITY))
    weakest = Window.partitionBy(*ENTITY).orderBy(F.round("gap", 9) + F.lit(0.0), "module")
    return (scores.withColumn("last", last)
            .where((F.col("year") == F.col("last")) & F.col("module_score").isNotNull())
            .join(means, ["year", "module"])
            .withColumn("gap", F.col("module_score") - F.col("cohort_mean"))
            .select(*ENTITY, "module", "year", "module_score", "cohort_mean", "entities", "gap",
                    F.row_number().over(weakest).alias("weakness")))
