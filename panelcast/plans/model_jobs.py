"""Model jobs: preprocessing learned on the training split, the design matrix, and
MLlib fits of the linear, tree and boosted families."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import models as md
from panelcast.operators import tree_growth
from panelcast.operators.evaluation import attribution_importance
from panelcast.operators.modeling import (Preprocessing, fit_design, preprocess_stats_frame,
                                          with_split)
from panelcast.plans import panel_jobs
from panelcast.plans.sql_parts import CHAIN_MODELING
from panelcast.spec import CATEGORICAL_PREDICTORS, ENTITY, NUMERIC_PREDICTORS

KEYS = (*ENTITY, "year")


@dataclass
class Design:
    """Modelling rows encoded once and persisted for every fit that follows."""

    rows: DataFrame  # modelling rows + split + features vector (persisted)
    prep: Preprocessing
    model: PipelineModel

    @property
    def width(self) -> int:
        return self.prep.width

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def raw(self) -> DataFrame:
        """The modelling rows and split, without the encoding's columns."""
        derived = [c for c in self.rows.columns
                   if c == "features" or c.startswith("z_") or c.startswith("i_")]
        return self.rows.drop(*derived)


ROWS_PER_PARTITION = 200_000


def design(spark: SparkSession, data_dir: str) -> Design:
    """Encode the modelling rows once. Iterative learners run one Spark job per
    iteration or tree level, so the encoded rows are held in partitions sized to the
    data (about ROWS_PER_PARTITION rows each) rather than the shuffle default."""
    rows = with_split(panel_jobs.modeling_rows(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    prep, model = fit_design(train)
    codes = [f"i_{c}" for c in CATEGORICAL_PREDICTORS if prep.categories[c]]
    enc = model.transform(rows).select(*rows.columns, *[f"z_{c}" for c in NUMERIC_PREDICTORS],
                                       *codes, "features") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    n = enc.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    if parts < enc.rdd.getNumPartitions():
        enc = enc.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    return Design(enc, prep, model)


def preprocess_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputation, scaling and one-hot statistics of the predictors, from train rows."""
    rows = with_split(panel_jobs.modeling_rows(spark, data_dir))
    return preprocess_stats_frame(rows.where(F.col("split") == "train"))


def _num_stats_sql() -> str:
    meds = ", ".join(f"median({c}::DOUBLE) AS med_{c}" for c in NUMERIC_PREDICTORS)
    moms = ", ".join(
        f"avg(coalesce({c}::DOUBLE, med_{c})) AS avg_{c}, stddev_pop(coalesce({c}::DOUBLE, med_{c})) AS sd_{c}"
        for c in NUMERIC_PREDICTORS)
    cats = ", ".join(
        f"(SELECT first(v ORDER BY n DESC, v) FROM (SELECT {c} AS v, count(*) AS n FROM tr WHERE {c} IS NOT NULL GROUP BY 1)) AS mode_{c}, "
        f"(SELECT list_sort(list(DISTINCT {c})) FROM tr WHERE {c} IS NOT NULL) AS cats_{c}"
        for c in CATEGORICAL_PREDICTORS)
    return f""",
tr AS (SELECT * FROM mrows WHERE split = 'train'),
med AS (SELECT {meds} FROM tr),
mom AS (SELECT {moms} FROM tr CROSS JOIN med),
cat AS (SELECT {cats}),
st AS (SELECT * FROM med CROSS JOIN mom CROSS JOIN cat)"""


PREPROCESS_STATS_SQL = CHAIN_MODELING + _num_stats_sql() + "\nSELECT * FROM (" + " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'numeric' AS kind, med_{c} AS median, avg_{c} AS mean, "
     f"CASE WHEN sd_{c} = 0 THEN 1.0 ELSE sd_{c} END AS scale, NULL::VARCHAR AS mode, "
     f"NULL::VARCHAR[] AS categories FROM st" for c in NUMERIC_PREDICTORS]
    + [f"SELECT '{c}', 'categorical', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, mode_{c}, "
       f"coalesce(cats_{c}, []::VARCHAR[]) FROM st" for c in CATEGORICAL_PREDICTORS]) + ")"


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row as its sparse encoded vector (non-zero slots only).

    The non-zero slots are known by construction: the 13 standardised numerics, then
    for each category column the slot of its indexed value (an unseen or null value,
    indexed past the training labels, has none). They are read from the pipeline's
    own columns instead of scanning every slot of the wide vector."""
    d = design(spark, data_dir)
    slots = [F.struct(F.lit(i).alias("i"), F.col(f"z_{c}").alias("v"))
             for i, c in enumerate(NUMERIC_PREDICTORS)]
    offset = len(NUMERIC_PREDICTORS)
    for c in CATEGORICAL_PREDICTORS:
        n = len(d.prep.categories[c])
        if n:
            code = F.col(f"i_{c}")
            slots.append(F.when(code < n, F.struct((F.lit(offset) + code.cast("int"))
                                                   .alias("i"), F.lit(1.0).alias("v"))))
        offset += n
    nz = F.filter(F.array_compact(F.array(*slots)), lambda x: x["v"] != 0)
    return d.rows.select(*KEYS, "split", F.lit(d.width).cast("int").alias("width"),
                         F.transform(nz, lambda x: x["i"]).cast("array<int>").alias("indices"),
                         F.transform(nz, lambda x: x["v"]).alias("values"))


def _design_sql() -> str:
    z = ", ".join(
        f"{{'i': {i}, 'v': (coalesce(m.{c}::DOUBLE, st.med_{c}) - st.avg_{c}) / "
        f"(CASE WHEN st.sd_{c} = 0 THEN 1.0 ELSE st.sd_{c} END)}}"
        for i, c in enumerate(NUMERIC_PREDICTORS))
    offset = str(len(NUMERIC_PREDICTORS))
    cats = []
    for c in CATEGORICAL_PREDICTORS:
        cats.append(
            f"CASE WHEN list_position(coalesce(st.cats_{c}, []::VARCHAR[]), m.{c}) IS NOT NULL THEN "
            f"[{{'i': {offset} + list_position(st.cats_{c}, m.{c}) - 1, 'v': 1.0}}] "
            f"ELSE [] END")
        offset = f"({offset} + len(coalesce(st.cats_{c}, []::VARCHAR[])))"
    allslots = "list_concat([" + z + "], " + ", ".join(cats[:1]) + ")"
    for c in cats[1:]:
        allslots = f"list_concat({allslots}, {c})"
    return CHAIN_MODELING + _num_stats_sql() + f""",
enc AS (
  SELECT m.institution_id, m.programme_id, m.year, m.split, ({offset})::INTEGER AS width,
    list_filter({allslots}, lambda s: s.v <> 0) AS slots
  FROM mrows m CROSS JOIN st
)
SELECT institution_id, programme_id, year, split, width,
  list_transform(slots, lambda s: s.i::INTEGER) AS indices, list_transform(slots, lambda s: s.v) AS values
FROM enc"""


DESIGN_MATRIX_SQL = _design_sql()

# ------------------------------------------------------------------ linear fits


def _coefficients(model, prep: Preprocessing) -> DataFrame:
    names = prep.slot_names()
    coefs = [float(x) for x in model.coefficients.toArray()]
    spark = SparkSession.getActiveSession()
    rows = [(n, c) for n, c in zip(names, coefs)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """L2-penalised regression (RSS + alpha |w|^2) on train rows; named coefficients."""
    d = design(spark, data_dir)
    m = md.fit_linear(d.train, md.LinearSpec("ridge", alpha), d.width)
    return _coefficients(m, d.prep)


def fit_elastic_net(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                    ratio: float = 0.5) -> DataFrame:
    """Elastic net (RSS/(2n) + alpha ratio |w|_1 + alpha (1 - ratio)/2 |w|^2); coefficients."""
    d = design(spark, data_dir)
    m = md.fit_linear(d.train, md.LinearSpec("elastic_net", alpha, ratio), d.width)
    return _coefficients(m, d.prep)


def fit_lasso(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """The served lasso (RSS/(2n) + alpha |w|_1) fitted on train rows; every modelling
    row scored, with the number of non-zero coefficients."""
    d = design(spark, data_dir)
    m = md.fit_linear(d.train, md.LinearSpec("lasso", alpha), d.width)
    nz = int(sum(1 for x in m.coefficients.toArray() if x != 0.0))
    return (m.transform(d.rows)
            .select(*KEYS, "split", "prediction", F.lit(nz).cast("int").alias("nonzero")))


def coefficient_table(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """The served lasso's named coefficients with training mean and scale."""
    d = design(spark, data_dir)
    m = md.fit_linear(d.train, md.LinearSpec("lasso", alpha), d.width)
    coefs = [float(x) for x in m.coefficients.toArray()]
    rows = []
    for name, c in zip(d.prep.slot_names(), coefs):
        if name in d.prep.numeric:
            _, mean, scale = d.prep.numeric[name]
            rows.append((name, "numeric", c, mean, scale, c != 0.0))
        else:
            rows.append((name, "onehot", c, None, None, c != 0.0))
    rows.append(("intercept", "intercept", float(m.intercept), None, None,
                 float(m.intercept) != 0.0))
    return spark.createDataFrame(
        rows, "term string, kind string, coefficient double, mean double, scale double, "
              "nonzero boolean")


EXPECTED_SUPPORT = ("prior_max", "prev_score", "mean_3", "mean_2")


def support_diff(spark: SparkSession, data_dir: str,
                 expected: tuple[str, ...] = EXPECTED_SUPPORT) -> DataFrame:
    """Numeric features kept, added or dropped by a lasso refit versus the expected
    support; non-zero one-hots are listed but never change the verdict."""
    ct = coefficient_table(spark, data_dir)
    exp = spark.createDataFrame([(e,) for e in expected], "feature string")
    nz = ct.where((F.col("kind") != "intercept") & F.col("nonzero"))
    num = nz.where(F.col("kind") == "numeric").select(F.col("term").alias("feature"))
    kept = num.join(exp, "feature").withColumn("change", F.lit("kept"))
    added = num.join(exp, "feature", "left_anti").withColumn("change", F.lit("added"))
    dropped = exp.join(num, "feature", "left_anti").withColumn("change", F.lit("dropped"))
    oh = (nz.where(F.col("kind") == "onehot").select(F.col("term").alias("feature"))
          .withColumn("change", F.lit("onehot")))
    allrows = kept.unionByName(added).unionByName(dropped).unionByName(oh)
    verdict = allrows.agg(F.when(F.count_if(F.col("change").isin("added", "dropped")) > 0,
                                 "CHANGED").otherwise("UNCHANGED").alias("verdict"))
    from panelcast.functions.frames import with_scalars

    return with_scalars(allrows, verdict).select("feature", "change", "verdict")


# ------------------------------------------------------------------ trees


def fit_trees(d: Design, *kinds: str) -> list:
    """Fitted MLlib models of the named tree presets, grown on the training rows."""
    codes, first = {}, len(NUMERIC_PREDICTORS)
    for c in CATEGORICAL_PREDICTORS:
        n = len(d.prep.categories[c])
        if n:
            codes[f"i_{c}"] = first, n
        first += n
    return tree_growth.fit_trees(d.train, [md.tree_estimator(k) for k in kinds],
                                 [f"z_{c}" for c in NUMERIC_PREDICTORS], codes, d.width, list(KEYS))


def _score_rows(model, d: Design) -> DataFrame:
    return model.transform(d.rows).select(*KEYS, "split", "prediction")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of depth <= 4 with >= 5 train rows per leaf; every row scored."""
    d = design(spark, data_dir)
    return _score_rows(fit_trees(d, "decision_tree")[0], d)


def fit_random_forest(spark: SparkSession, data_dir: str, preset: str = "v2") -> DataFrame:
    """Random forest (preset v2: 300 trees, depth 12; v1: 200 trees, depth 6)."""
    d = design(spark, data_dir)
    return _score_rows(fit_trees(d, f"random_forest_{preset}")[0], d)


def fit_boosted_trees(spark: SparkSession, data_dir: str,
                      presets: tuple[str, ...] = tuple(md.GBT_PRESETS)) -> DataFrame:
    """Gradient-boosted trees under each preset (300 rounds at rate 0.05); the presets
    grow side by side, one round of all of them after another."""
    d = design(spark, data_dir)
    out = None
    for p, m in zip(presets, fit_trees(d, *presets)):
        part = _score_rows(m, d).withColumn("preset", F.lit(p))
        out = part if out is None else out.unionByName(part)
    return out


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the v2 forest per encoded slot, summed per predictor."""
    d = design(spark, data_dir)
    rf = fit_trees(d, "random_forest_v2")[0]
    imp = [float(x) for x in rf.featureImportances.toArray()]
    names = d.prep.slot_names()
    per = {c: 0.0 for c in list(NUMERIC_PREDICTORS) + list(CATEGORICAL_PREDICTORS)}
    for n, v in zip(names, imp):
        col = n.split("=", 1)[0]
        per[col] = per.get(col, 0.0) + v
    return spark.createDataFrame(list(per.items()), "column_name string, importance double")




# ------------------------------------------------------------------ nearest neighbours


def _knn_frames(d: Design):
    """Numeric standardised slots as `vec` (the two most spread history features first,
    used for grid blocking) and the one-hot category code of each categorical column
    (1-based slot within its block, 0 for null or unseen)."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col("features"))
    order = [1, 8] + [i for i in range(len(NUMERIC_PREDICTORS)) if i not in (1, 8)]
    vec = F.array(*[arr[i] for i in order])
    codes, off = [], len(NUMERIC_PREDICTORS)
    for c in CATEGORICAL_PREDICTORS:
        n = len(d.prep.categories[c])
        code = (F.array_position(F.slice(arr, off + 1, n), 1.0).cast("int") if n
                else F.lit(0))
        codes.append(code.alias(c))
        off += n
    return vec, F.struct(*codes)


def _category_sq(q, p):
    total = F.lit(0.0)
    for c in CATEGORICAL_PREDICTORS:
        a, b = q[c], p[c]
        total = total + (F.when((a > 0) & (b > 0) & (a == b), 0.0)
                         .when((a > 0) & (b > 0), 2.0)
                         .when((a > 0) | (b > 0), 1.0).otherwise(0.0))
    return total


def knn_predictions(d: Design, queries: DataFrame, k: int = 5) -> DataFrame:
    """Mean score of the k nearest training rows (Euclidean over the full encoded
    vector; a category mismatch adds 2, a one-sided category 1), ties to smaller keys.

    Category mismatches dominate these distances, so no numeric grid can bound them:
    every query meets every training row in a blocked comparison (see blocked_knn)."""
    from panelcast.operators.neighbours import blocked_knn

    vec, codes = _knn_frames(d)
    codes_arr = F.array(*[codes[c] for c in CATEGORICAL_PREDICTORS])
    train = d.train.select(*KEYS, vec.alias("vec"), codes_arr.alias("codes"), "score") \
        .checkpoint(eager=True)
    q = queries.select(*KEYS, vec.alias("vec"), codes_arr.alias("codes")).checkpoint(eager=True)
    nn = blocked_knn(q, train, list(KEYS), list(KEYS), k, "score")
    agg = nn.groupBy(*KEYS).agg(F.avg("score").alias("prediction"),
                                F.max("distance").alias("kth_distance"))
    return queries.select(*KEYS, "split").join(agg, list(KEYS), "left")


def knn_regress(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each validation and test row's score as the mean of its k nearest training rows."""
    d = design(spark, data_dir)
    vt = d.rows.where(F.col("split").isin("validation", "test"))
    return knn_predictions(d, vt, k).select(*KEYS, "split", "prediction", "kth_distance")


# ------------------------------------------------------------------ explanations


def _explained(spark: SparkSession, data_dir: str, table, schema: str) -> DataFrame:
    """`table(rows, values, attributions, base, slots)` of all explained rows, in batches: every test
    row (validation rows when there is no test row) under the v2 forest."""
    from pyspark.ml.functions import vector_to_array

    from panelcast.operators import treeshap as ts
    from panelcast.session import work_path

    d = design(spark, data_dir)
    rf = fit_trees(d, "random_forest_v2")[0]
    path = work_path(spark, "tree_shap_model", data_dir, fresh=True)
    rf.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    if nodes.count() > ts.MAX_NODES:
        raise ValueError("forest too large to broadcast for explanation")
    pdf = nodes.select("treeID", "nodeData.id", "nodeData.prediction",
                       F.col("nodeData.impurityStats")[0].alias("cover"),
                       "nodeData.leftChild", "nodeData.rightChild",
                       "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
                       "nodeData.split.numCategories").toPandas()
    forest = spark.sparkContext.broadcast(ts.trees_from_nodes(pdf))
    names = spark.sparkContext.broadcast(np.array(d.prep.slot_names(), dtype=object))
    sizes = {r["split"]: r["count"] for r in d.rows.groupBy("split").count().collect()}
    which = "test" if sizes.get("test") else "validation"
    # A row takes long to explain, so few of them make a task.
    rows = (d.rows.where(F.col("split") == which).select(*KEYS, "features")
            .repartition(max(1, -(-sizes.get(which, 0) // ts.ROWS_AT_ONCE)), *KEYS)
            .select(*KEYS, vector_to_array("features").alias("x")))

    def explain(batches):
        for batch in batches:
            for first in range(0, len(batch), ts.ROWS_AT_ONCE):
                b = batch.iloc[first:first + ts.ROWS_AT_ONCE]
                x = np.stack(b["x"].to_numpy())
                yield table(b, x, *ts.forest_shap(forest.value, x), names.value)

    return rows.mapInPandas(explain, schema)


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent Shapley values of the v2 forest for every test row (validation
    rows when there is no test row) and encoded slot, with the base value."""
    def table(rows, x, phi, base, slots):
        n, m = x.shape
        return pd.DataFrame({
            "institution_id": np.repeat(rows["institution_id"].to_numpy(), m),
            "programme_id": np.repeat(rows["programme_id"].to_numpy(), m),
            "year": np.repeat(rows["year"].to_numpy(), m).astype("int32"),
            "slot": np.tile(slots, n),
            "raw_value": x.reshape(-1),
            "attribution": phi.reshape(-1),
            "base": np.full(n * m, base),
        })

    return _explained(spark, data_dir, table, "institution_id long, programme_id long, year int, slot string, "
                                              "raw_value double, attribution double, base double")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors ranked by how much they move the forest's predictions.

    The attributions of `tree_shap` are summed per slot where they arise, as there is one for
    every row and slot."""
    def table(rows, x, phi, base, slots):
        return pd.DataFrame({"slot": slots, "total": np.abs(phi).sum(axis=0), "n": len(x)})

    sums = _explained(spark, data_dir, table, "slot string, total double, n long")
    means = sums.groupBy("slot").agg((F.sum("total") / F.sum("n")).alias("attribution"))
    return attribution_importance(means, [*NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS])


# ------------------------------------------------------------------ input drift


def feature_drift(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Population stability index of each numeric predictor in the validation and
    test years against the training years (deciles of the training values)."""
    from panelcast.operators.drift import population_stability

    rows = with_split(panel_jobs.modeling_rows(spark, data_dir)).where(
        F.col("split").isin("train", "validation", "test"))
    moving = [c for c in NUMERIC_PREDICTORS if c != "year"]  # the split itself moves the year
    return population_stability(rows, moving, bins)
