"""Stored linear model bundles: scoring and per-feature contributions.

A bundle is a handful of (term, kind, coefficient, center, scale) rows: one
intercept, numeric terms over the contract's numeric predictors, and one-hot
terms 'column=VALUE'. The numeric part is bounded by the contract (13 terms), so
it becomes literal arithmetic inside whole-stage codegen. One-hot terms become a
literal map per column while the bundle stays under `MAX_LITERAL_TERMS`; beyond
that they are applied with an equi-join on (column, value) instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.spec import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

MAX_LITERAL_TERMS = 50_000


@dataclass
class Bundle:
    bundle_id: str
    intercept: float
    numeric: list[tuple[str, float, float | None, float | None]]  # (feature, coef, center, scale)
    onehot: dict[str, dict[str, float]] = field(default_factory=dict)  # column -> value -> coef

    @property
    def n_onehot(self) -> int:
        return sum(len(v) for v in self.onehot.values())


def bundle_terms(terms: DataFrame, bundle_id: str) -> DataFrame:
    """The bundle's distinct term rows (copies of a (bundle_id, term) row collapse)."""
    return (terms.where(F.col("bundle_id") == bundle_id)
            .groupBy("bundle_id", "term")
            .agg(F.first("kind").alias("kind"), F.first("coefficient").alias("coefficient"),
                 F.first("center").alias("center"), F.first("scale").alias("scale")))


def load_bundle(terms: DataFrame, bundle_id: str) -> Bundle:
    """Bring one bundle's terms to the driver after checking their number."""
    t = bundle_terms(terms, bundle_id)
    n = t.count()
    if n == 0:
        raise ValueError(f"unknown bundle {bundle_id!r}")
    if n > MAX_LITERAL_TERMS:
        raise ValueError(f"bundle {bundle_id!r} has {n} terms; use score_with_join")
    intercept = 0.0
    numeric, onehot = [], {}
    for r in t.collect():
        if r["kind"] == "intercept":
            intercept = float(r["coefficient"])
        elif r["kind"] == "numeric":
            numeric.append((r["term"], float(r["coefficient"]), r["center"], r["scale"]))
        elif r["kind"] == "onehot":
            col, _, value = r["term"].partition("=")
            onehot.setdefault(col, {})[value] = float(r["coefficient"])
    order = {c: i for i, c in enumerate(NUMERIC_PREDICTORS)}
    numeric.sort(key=lambda x: order.get(x[0], len(order)))
    return Bundle(bundle_id, intercept, numeric, onehot)


def bundle_ids(terms: DataFrame) -> list[str]:
    return [r[0] for r in terms.select("bundle_id").distinct().orderBy("bundle_id").collect()]


def _num(x) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    return F.when(~F.isnan(x), x)


def numeric_contribution(feature_col, coef: float, center, scale) -> Column:
    """coef * (x - center) / scale; null/NaN x or null/zero scale adds 0."""
    if scale is None or scale == 0 or center is None or _isnan(center) or _isnan(scale):
        return F.lit(0.0)
    x = _num(feature_col)
    return F.coalesce(F.lit(coef) * (x - F.lit(center)) / F.lit(scale), F.lit(0.0))


def _isnan(v) -> bool:
    return isinstance(v, float) and v != v


def scaled_value(feature_col, center, scale) -> Column:
    if scale is None or scale == 0 or center is None or _isnan(center) or _isnan(scale):
        return F.lit(None).cast("double")
    return (_num(feature_col) - F.lit(center)) / F.lit(scale)


def onehot_contribution(bundle: Bundle, columns: dict[str, Column] | None = None) -> Column:
    total = F.lit(0.0)
    for col_name, values in bundle.onehot.items():
        src = (columns or {}).get(col_name, F.col(col_name))
        m = F.create_map(*[x for v, c in sorted(values.items()) for x in (F.lit(v), F.lit(c))])
        total = total + F.coalesce(F.try_element_at(m, src), F.lit(0.0))
    return total


def score_expr(bundle: Bundle, numeric_cols: dict[str, Column] | None = None,
               category_cols: dict[str, Column] | None = None) -> Column:
    """The bundle's prediction as a column expression.

    `numeric_cols` / `category_cols` override where a feature is read from
    (e.g. a request's year, or names that still need normalising).
    """
    expr = F.lit(bundle.intercept)
    for feat, coef, center, scale in bundle.numeric:
        src = (numeric_cols or {}).get(feat, F.col(feat))
        expr = expr + numeric_contribution(src, coef, center, scale)
    return expr + onehot_contribution(bundle, category_cols)


def contributions(bundle: Bundle, keep_zero: bool = False) -> Column:
    """Array of (feature, raw_value, scaled, coefficient, contribution, position)
    over the bundle's numeric terms with non-zero coefficient, largest absolute
    contribution first, ties in contract order."""
    items = []
    for i, (feat, coef, center, scale) in enumerate(bundle.numeric):
        if coef == 0 and not keep_zero:
            continue
        raw = _num(feat)
        items.append(F.struct(
            F.lit(-1.0).alias("neg_abs"), F.lit(i).alias("ord"), F.lit(feat).alias("feature"),
            raw.alias("raw_value"), scaled_value(feat, center, scale).alias("scaled"),
            F.lit(coef).alias("coefficient"),
            numeric_contribution(feat, coef, center, scale).alias("contribution")))
    if not items:
        return F.array().cast("array<struct<feature:string,raw_value:double,scaled:double,"
                              "coefficient:double,contribution:double>>")
    arr = F.array(*items)
    arr = F.transform(arr, lambda s: s.withField("neg_abs", -F.abs(s["contribution"])))
    arr = F.array_sort(arr)
    return F.transform(arr, lambda s: F.struct(
        s["feature"].alias("feature"), s["raw_value"].alias("raw_value"),
        s["scaled"].alias("scaled"), s["coefficient"].alias("coefficient"),
        s["contribution"].alias("contribution")))


def score_with_join(rows: DataFrame, terms: DataFrame, bundle_id: str, keys: list[str],
                    categorical=CATEGORICAL_PREDICTORS) -> DataFrame:
    """Scoring for bundles too large for literals: numeric terms as literals, one-hot
    terms through an equi-join on (column, value) and a per-row sum."""
    t = bundle_terms(terms, bundle_id)
    small = Bundle(bundle_id, 0.0, [], {})
    for r in t.where(F.col("kind") != "onehot").collect():
        if r["kind"] == "intercept":
            small.intercept = float(r["coefficient"])
        else:
            small.numeric.append((r["term"], float(r["coefficient"]), r["center"], r["scale"]))
    oh = (t.where(F.col("kind") == "onehot")
          .select(F.split_part(F.col("term"), F.lit("="), F.lit(1)).alias("column"),
                  F.expr("substring(term, instr(term, '=') + 1)").alias("value"),
                  F.col("coefficient")))
    pairs = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in categorical
    ])).alias("p")).select(*keys, "p.column", "p.value")
    add = (pairs.join(oh, ["column", "value"]).groupBy(*keys)
           .agg(F.sum("coefficient").alias("_oh")))
    return (rows.join(add, keys, "left")
            .withColumn("prediction", score_expr(small) + F.coalesce(F.col("_oh"), F.lit(0.0)))
            .drop("_oh"))
