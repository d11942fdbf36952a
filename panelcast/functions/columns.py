"""Column expressions shared by the jobs. All stay inside the JVM (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a missing value here; Spark would otherwise rank it above every number."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c) -> Column:
    """Keep finite doubles; NaN and +-infinity become null."""
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def normalise_name(c) -> Column:
    """Trim surrounding spaces and upper-case (full Unicode case mapping)."""
    return F.upper(F.trim(col_(c)))


def blank(c) -> Column:
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def is_cohort(field_name="field_name", programme_name="programme_name",
              field_value: str = "MEDICINA", name_word: str = "MEDICINA") -> Column:
    """Upper-cased field equals the value AND upper-cased programme name contains the word.

    No trimming: a trailing blank fails the equality; a null in either column fails.
    """
    f = F.upper(col_(field_name))
    p = F.upper(col_(programme_name))
    return F.coalesce((f == F.lit(field_value)) & p.contains(F.lit(name_word)), F.lit(False))


def score_band(prediction, low: float = 151.0, high: float = 172.0) -> Column:
    p = col_(prediction)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < low, "low").when(p < high, "medium").otherwise("high"))


def trend_label(trend, threshold: float = 0.5) -> Column:
    t = col_(trend)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t > threshold, "rising").when(t < -threshold, "falling").otherwise("stable"))


def confidence_state(depth) -> Column:
    """History depth 0 -> zero, 1 -> low, 2+ -> normal; a negative depth fails the job."""
    d = col_(depth)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d < 0, F.raise_error(F.concat(F.lit("negative history depth: "),
                                                d.cast("string"))).cast("string"))
            .when(d == 0, "zero").when(d == 1, "low").otherwise("normal"))


def r2_expr(sq_err_sum, n, var_pop) -> Column:
    """R^2 = 1 - mse / population variance; a constant target gives 1 if perfect, else 0."""
    mse = col_(sq_err_sum) / col_(n)
    v = col_(var_pop)
    return (F.when(col_(n) == 0, F.lit(None).cast("double"))
            .when(v == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - mse / v))


def fmt2(c) -> Column:
    """Round half to even at 2 decimals and show exactly two decimals."""
    return F.format_string("%.2f", F.bround(col_(c), 2))
