"""Modelling rows, the time-ordered split, category domains and preprocessing.

Preprocessing statistics are learned from the training split only and become
literals of `SQLTransformer` stages, so the fitted preprocessing is an ordinary,
persistable `PipelineModel` made of built-in stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.frames import with_scalars
from panelcast.spec import (CATEGORICAL_PREDICTORS, DEFAULT_SPEC, ENTITY, NUMERIC_PREDICTORS,
                            TEST_YEAR, TRAIN_END, VALID_YEAR, FeatureSpec)

MODELING_COLUMNS = (*ENTITY, *NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS, "score")


def modeling_rows(features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                  min_history: int = 1) -> DataFrame:
    """Predictors + target; rows with a target and at least `min_history` prior rows.

    Refuses (raises) a predictor that is missing or that reads the current year.
    Filtering happens after the windows, so history is never cut short.
    """
    spec.check()
    missing = [c for c in spec.predictors if c not in features.columns]
    if missing:
        raise ValueError(f"predictors missing from the feature table: {missing}")
    cols = list(ENTITY) + [c for c in spec.numeric] + list(spec.categorical) + [spec.target]
    return (features.where(F.col(spec.target).isNotNull() & (F.col("depth") >= min_history))
            .select(*cols))


def split_column(train_end: int = TRAIN_END, valid: int = VALID_YEAR, test: int = TEST_YEAR):
    y = F.col("year")
    return (F.when(y <= train_end, "train").when(y == valid, "validation")
            .when(y == test, "test").otherwise("none"))


def with_split(rows: DataFrame, train_end: int = TRAIN_END, valid: int = VALID_YEAR,
               test: int = TEST_YEAR) -> DataFrame:
    return rows.withColumn("split", split_column(train_end, valid, test))


def temporal_split(rows: DataFrame, train_end: int = TRAIN_END, valid: int = VALID_YEAR,
                   test: int = TEST_YEAR) -> DataFrame:
    """Rows and year range per split, with the fallback when train or validation is
    empty (train <= valid, validation = test, no test). One aggregate pass; the
    fallback decision is an expression, not a driver-side branch."""
    y = F.col("year")
    ranges = {
        "tr": y <= train_end, "va": y == valid, "te": y == test,
        "ftr": y <= valid, "fva": y == test,
    }
    aggs = []
    for k, cond in ranges.items():
        aggs += [F.count_if(cond).alias(f"{k}_n"), F.min(F.when(cond, y)).alias(f"{k}_lo"),
                 F.max(F.when(cond, y)).alias(f"{k}_hi")]
    a = rows.agg(*aggs)
    fallback = (F.col("tr_n") == 0) | (F.col("va_n") == 0)

    def entry(name, k_normal, k_fallback):
        pick = (lambda f: F.when(fallback, F.col(f"{k_fallback}_{f}")).otherwise(
            F.col(f"{k_normal}_{f}"))) if k_fallback else (lambda f: F.col(f"{k_normal}_{f}"))
        return F.struct(F.lit(name).alias("split"), pick("n").alias("rows"),
                        pick("lo").cast("int").alias("first_year"),
                        pick("hi").cast("int").alias("last_year"),
                        (~fallback if name == "test" else F.lit(True)).alias("keep"))

    out = a.select(F.explode(F.array(entry("train", "tr", "ftr"), entry("validation", "va", "fva"),
                                     entry("test", "te", None))).alias("s"))
    return out.where("s.keep").select("s.split", "s.rows", "s.first_year", "s.last_year")


def category_domains(features: DataFrame,
                     columns: tuple[str, ...] = CATEGORICAL_PREDICTORS) -> DataFrame:
    """(column_name, value, position) for each distinct non-null normalised value."""
    stacked = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("s")).select("s.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return stacked.withColumn("position", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------------ preprocessing


@dataclass
class Preprocessing:
    """Statistics learned on the training split."""

    numeric: dict[str, tuple[float | None, float | None, float]]  # name -> (median, mean, scale)
    modes: dict[str, str | None]
    categories: dict[str, list[str]]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.categories.values())

    def slot_names(self) -> list[str]:
        names = list(self.numeric)
        for c, cats in self.categories.items():
            names += [f"{c}={v}" for v in cats]
        return names


def preprocess_stats_frame(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per predictor: kind, median, mean, scale (numerics), mode and sorted
    categories (categoricals). All statistics come from the rows given (the train split).

    Medians are exact (`median` interpolates between the two middle values), means and
    population standard deviations are taken after filling nulls with the median.
    """
    med = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in spec.numeric])
    filled = with_scalars(train, med.select(*[F.col(c).alias(f"m_{c}") for c in spec.numeric]))
    moments = filled.agg(*(
        [F.avg(F.coalesce(F.col(c).cast("double"), F.col(f"m_{c}"))).alias(f"avg_{c}")
         for c in spec.numeric]
        + [F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.col(f"m_{c}"))).alias(f"sd_{c}")
           for c in spec.numeric]))
    num = with_scalars(med, moments).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit("numeric").alias("kind"),
                 F.col(c).alias("median"), F.col(f"avg_{c}").alias("mean"),
                 F.when(F.col(f"sd_{c}") == 0, 1.0).otherwise(F.col(f"sd_{c}")).alias("scale"),
                 F.lit(None).cast("string").alias("mode"),
                 F.lit(None).cast("array<string>").alias("categories"))
        for c in spec.numeric])).alias("s")).select("s.*")
    cat = train.agg(*(
        [F.mode(c, True).alias(f"mode_{c}") for c in spec.categorical]
        + [F.array_sort(F.collect_set(c)).alias(f"cats_{c}") for c in spec.categorical]
    )).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit("categorical").alias("kind"),
                 F.lit(None).cast("double").alias("median"),
                 F.lit(None).cast("double").alias("mean"),
                 F.lit(None).cast("double").alias("scale"),
                 F.col(f"mode_{c}").alias("mode"), F.col(f"cats_{c}").alias("categories"))
        for c in spec.categorical])).alias("s")).select("s.*")
    return num.unionByName(cat)


def fit_preprocessing(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> Preprocessing:
    """Learn the statistics (a handful of numbers and the category lists) and bring
    them to the driver: their size is bounded by the category catalogue, not the rows."""
    rows = preprocess_stats_frame(train, spec).collect()
    numeric, modes, cats = {}, {}, {}
    by_name = {r["column_name"]: r for r in rows}
    for c in spec.numeric:
        r = by_name[c]
        numeric[c] = (r["median"], r["mean"], r["scale"] if r["scale"] is not None else 1.0)
    for c in spec.categorical:
        r = by_name[c]
        modes[c] = r["mode"]
        cats[c] = list(r["categories"] or [])
    return Preprocessing(numeric, modes, cats)


def _lit_sql(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else repr(float(v))


def preprocessing_stages(prep: Preprocessing, spec: FeatureSpec = DEFAULT_SPEC,
                         output: str = "features") -> list:
    """Built-in, persistable stages: median fill + standardise (SQL with fitted
    literals), alphabetical string indexing, one-hot (unseen or null -> all zeros),
    and assembly with numerics first."""
    exprs = []
    for c in spec.numeric:
        med, mean, scale = prep.numeric[c]
        mean = 0.0 if mean is None else mean
        exprs.append(f"(coalesce(CAST(`{c}` AS DOUBLE), {_lit_sql(med)}) - {mean!r}) / {scale!r}"
                     f" AS `z_{c}`")
    sql = SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")
    stages = [sql]
    onehots = []
    for c in spec.categorical:
        if not prep.categories[c]:
            continue
        idx = StringIndexer(inputCol=c, outputCol=f"i_{c}", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
        stages.append(idx)
        onehots.append(c)
    if onehots:
        # The indexers' "unseen" label is their last index; dropping the last slot
        # encodes unseen and null values as all zeros.
        stages.append(OneHotEncoder(inputCols=[f"i_{c}" for c in onehots],
                                    outputCols=[f"o_{c}" for c in onehots], dropLast=True))
    stages.append(VectorAssembler(inputCols=[f"z_{c}" for c in spec.numeric]
                                  + [f"o_{c}" for c in onehots], outputCol=output,
                                  handleInvalid="keep"))
    return stages


def fit_design(train: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
               prep: Preprocessing | None = None) -> tuple[Preprocessing, PipelineModel]:
    """Fit the preprocessing on the training rows; returns stats and the fitted stages.

    String indexers fitted on the training rows order labels alphabetically, which
    is exactly the sorted category list of `Preprocessing`.
    """
    prep = prep or fit_preprocessing(train, spec)
    model = Pipeline(stages=preprocessing_stages(prep, spec)).fit(train)
    return prep, model
