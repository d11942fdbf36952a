"""Validation, quarantine and keep-latest of published result rows.

A published row is *bad* when its natural key is incomplete, its year is out of
range, a score is NaN, negative or above the scale, or its headcount is negative.
Bad rows go to quarantine with reason codes and never compete for a key. Among
good rows, each natural key keeps its latest publication.

The keep-latest rule is a `groupBy(natural key)` with `max(struct(...))`. Few rows share
a key, so reducing them before the shuffle would sort every row for nothing. Rows are dealt
out by programme instead, once and with only the columns that the caller reads. The panel and
the history features group by programme too, so they need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null
from panelcast.sources.schemas import EXAM_COLUMNS
from panelcast.spec import ENTITY, NATURAL_KEY

YEAR_MIN, YEAR_MAX = 2000, 2100
SCORE_MAX = 300.0

# Order in which ties between publications of one key are broken (greatest wins,
# nulls lowest); the remaining columns only make the choice deterministic.
WINNER_ORDER = ("published_at", "global_score", "headcount", "module_score")


def _bad_score(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & (F.isnan(v) | (v < 0) | (v > SCORE_MAX))


def rejection_reasons(df: DataFrame) -> Column:
    """Array of reason codes for a result row; empty when the row is good."""
    checks = [
        (F.col("year").isNull(), "missing_year"),
        (F.col("institution_id").isNull(), "missing_institution_id"),
        (F.col("programme_id").isNull(), "missing_programme_id"),
        (F.col("module_name").isNull(), "missing_module_name"),
        ((F.col("year") < YEAR_MIN) | (F.col("year") > YEAR_MAX), "year_out_of_range"),
        (_bad_score("global_score"), "bad_global_score"),
        (_bad_score("module_score"), "bad_module_score"),
        (F.col("headcount") < 0, "negative_headcount"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with a `reasons` array)."""
    tagged = raw.withColumn("reasons", rejection_reasons(raw))
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return good, bad


def keep_latest(good: DataFrame, columns: tuple[str, ...] = EXAM_COLUMNS) -> DataFrame:
    """`columns` of one row per natural key: the latest publication, ties broken by WINNER_ORDER.

    The greatest value of the first columns of an order does not depend on the later ones, so
    columns behind the last wanted one are not read.
    """
    order = [*WINNER_ORDER, *[c for c in EXAM_COLUMNS if c not in NATURAL_KEY and c not in WINNER_ORDER]]
    compared = order[:1 + max((order.index(c) for c in columns if c in order), default=0)]
    winner = (good
              .withColumn("score_std", nan_to_null("score_std"))
              .select(*NATURAL_KEY, *compared)
              .repartition(*ENTITY)
              .groupBy(*NATURAL_KEY)
              .agg(F.max(F.struct(*compared)).alias("w")))
    return winner.select(*[F.col(c) if c in NATURAL_KEY else F.col(f"w.{c}").alias(c)
                           for c in columns])


def current_results(raw: DataFrame, columns: tuple[str, ...] = EXAM_COLUMNS) -> DataFrame:
    """Current result rows: validated, quarantined, latest publication per natural key."""
    good, _ = split_valid(raw)
    return keep_latest(good, columns)


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a stored current table: a batch row replaces the stored
    row of its key only if it wins the keep-latest rule; new keys are inserted and
    nothing is deleted. Because the rule is a max over a total order, merging is
    associative and idempotent: any cut into batches gives the same table."""
    good, _ = split_valid(batch)
    return keep_latest(stored.select(*EXAM_COLUMNS).unionByName(good.select(*EXAM_COLUMNS)))


def score_revisions(good: DataFrame) -> DataFrame:
    """Per programme and year with a corrected result row: the mean score as first published
    and as it stands now, their difference, the corrected rows and the latest correction.

    First and current version of a key come from one partial aggregate over three columns.
    A score that appears or disappears is a correction too.
    """
    at = F.unix_micros("published_at")
    versions = (good.groupBy(*NATURAL_KEY)
                .agg(F.max(F.struct((-at).alias("at"), "global_score"))["global_score"].alias("first"),
                     F.max(F.struct("published_at", "global_score")).alias("now"))
                .select(*NATURAL_KEY, "first", "now.*"))
    revised = ~F.col("first").eqNullSafe(F.col("global_score"))
    return (versions.groupBy("institution_id", "programme_id", "year")
            .agg(F.avg("first").alias("first_score"), F.avg("global_score").alias("score"),
                 (F.avg("global_score") - F.avg("first")).alias("revision"),
                 F.count_if(revised).alias("revised_rows"),
                 F.max(F.when(revised, F.col("published_at"))).alias("revised_at"))
            .where(F.col("revised_rows") > 0))
