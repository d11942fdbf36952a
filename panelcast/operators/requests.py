"""Scoring requests: cleaning, validation against the feature contract, scoring.

Every request is handled set-at-a-time: retries collapse with a partial
aggregate on request_id, unseen categories are found with an anti-join against
the category domains, and the bundle score is a column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import blank, finite_or_null, normalise_name
from panelcast.operators import bundles as bd
from panelcast.spec import CATEGORICAL_PREDICTORS, HISTORY_INPUTS

YEAR_MIN, YEAR_MAX = 2000, 2100


def coerce_numbers(requests: DataFrame) -> DataFrame:
    """Integral in-range years and finite numerics; everything else becomes null."""
    y = F.col("year")
    ok_year = (~F.isnan(y)) & (F.abs(y) != F.lit(float("inf"))) & (y == F.floor(y)) \
        & (y >= YEAR_MIN) & (y <= YEAR_MAX)
    return requests.select(
        "request_id", "received_at", F.when(ok_year, y.cast("int")).alias("year_int"),
        *[finite_or_null(c).alias(c) for c in HISTORY_INPUTS])


def first_receipt(requests: DataFrame) -> DataFrame:
    """One row per request_id: earliest received_at, then smallest sent_at (retries
    repeat the body). A partial min over a struct, so retries of a hot client are
    pre-reduced on each mapper."""
    rest = [c for c in requests.columns if c not in ("request_id", "received_at", "sent_at")]
    w = (requests.groupBy("request_id")
         .agg(F.min(F.struct("received_at", "sent_at", *rest)).alias("r")))
    return w.select("request_id", "r.received_at", "r.sent_at",
                    *[F.col(f"r.{c}").alias(c) for c in rest])


def reasons_expr() -> F.Column:
    y = F.col("year")
    missing_year = y.isNull() | F.isnan(y)
    bad_year = ~missing_year & ((y != F.floor(y)) | (y < YEAR_MIN) | (y > YEAR_MAX)
                                | (F.abs(y) == F.lit(float("inf"))))
    checks = [(missing_year, "missing_year"), (bad_year, "bad_year")]
    checks += [(blank(c), f"missing_{c}") for c in CATEGORICAL_PREDICTORS]
    d = F.col("depth")
    checks.append((d.isNotNull() & ~F.isnan(d) & (d < 0), "negative_depth"))
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code))
                                                  for cond, code in checks])))


def validate(requests: DataFrame, domains: DataFrame) -> DataFrame:
    """(request_id, received_at, valid, reasons, warnings, + the request's fields)."""
    reqs = first_receipt(requests).withColumn("reasons", reasons_expr())
    pairs = (reqs.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), normalise_name(c).alias("value"))
        for c in CATEGORICAL_PREDICTORS])).alias("p"))
        .select("request_id", "p.column_name", "p.value")
        .where(F.col("value").isNotNull() & (F.col("value") != "")))
    known = domains.select("column_name", "value").distinct()
    unseen = (pairs.join(known, ["column_name", "value"], "left_anti")
              .groupBy("request_id")
              .agg(F.array_sort(F.collect_set(F.concat(F.lit("unseen_"), F.col("column_name"))))
                   .alias("warnings")))
    out = reqs.join(unseen, "request_id", "left")
    return (out.withColumn("warnings", F.coalesce(F.col("warnings"),
                                                  F.array().cast("array<string>")))
            .withColumn("valid", F.size("reasons") == 0))


def score(validated: DataFrame, bundle: bd.Bundle, target: str = "score") -> DataFrame:
    """Bundle score of valid requests from their 13 numeric inputs and normalised names;
    null inputs add nothing. Invalid requests get a null prediction."""
    names = {c: normalise_name(c) for c in CATEGORICAL_PREDICTORS}
    pred = bd.score_expr(bundle, numeric_cols={"year": F.col("year")}, category_cols=names)
    return (validated
            .withColumn("prediction", F.when(F.col("valid"), pred))
            .withColumn("target", F.lit(target))
            .withColumn("bundle_id", F.lit(bundle.bundle_id)))


RESULT_COLUMNS = ("request_id", "received_at", "valid", "reasons", "warnings", "prediction",
                  "target", "bundle_id")
