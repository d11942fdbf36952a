"""Roll result rows up to the programme-year panel, and panel lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null, normalise_name
from panelcast.spec import ENTITY, NAME_COLUMNS, NATURAL_KEY

PANEL_COLUMNS = (
    "institution_id", "programme_id", "year", *NAME_COLUMNS,
    "score", "module_score_mean", "headcount_mean", "headcount_max", "modules", "rows",
)

# The column of the result rows that each panel column is made of, where that is not the key.
MADE_OF = {c: c for c in NAME_COLUMNS} | {
    "score": "global_score", "module_score_mean": "module_score", "headcount_mean": "headcount",
    "headcount_max": "headcount"}


def result_columns(columns: tuple[str, ...] = PANEL_COLUMNS) -> tuple[str, ...]:
    """What a panel of `columns` reads of the result rows."""
    return tuple(dict.fromkeys([*NATURAL_KEY, *[MADE_OF[c] for c in columns if c in MADE_OF]]))


def build_panel(current: DataFrame, columns: tuple[str, ...] = PANEL_COLUMNS) -> DataFrame:
    """`columns` of one row per (institution_id, programme_id, year).

    Names are normalised and the most frequent normalised value wins (smallest on a
    tie). Headcount repeats across a programme-year's module rows, so it is averaged
    and maxed, never summed. The few module names of a programme-year are counted as a
    set, since a distinct count would group all rows by module once more.
    """
    measures = {c: F.mode(normalise_name(c), True) for c in NAME_COLUMNS} | {
        "score": F.avg(nan_to_null("global_score")),
        "module_score_mean": F.avg(nan_to_null("module_score")),
        "headcount_mean": F.avg("headcount").cast("double"),
        "headcount_max": F.max("headcount"),
        "modules": F.size(F.collect_set("module_name")).cast("long"),
        "rows": F.count(F.lit(1))}
    return (current.where(F.col("year").isNotNull()).groupBy(*ENTITY, "year")
            .agg(*[value.alias(name) for name, value in measures.items() if name in columns])
            .select(*columns))


def latest_per_entity(table: DataFrame) -> DataFrame:
    """Each entity's row with the greatest year, all columns unchanged.

    A partial `max_by` per entity instead of a sorted window: only one candidate
    row per entity and mapper crosses the shuffle.
    """
    cols = [c for c in table.columns if c not in ENTITY]
    return (table.groupBy(*ENTITY)
            .agg(F.max_by(F.struct(*cols), "year").alias("r"))
            .select(*ENTITY, *[F.col(f"r.{c}").alias(c) for c in cols]))


def entity_history(panel: DataFrame, entities: DataFrame) -> DataFrame:
    """All panel rows of the named entities; each row once however often it is named."""
    keys = entities.select(*ENTITY).where(
        F.col("institution_id").isNotNull() & F.col("programme_id").isNotNull()).distinct()
    return panel.join(keys, list(ENTITY), "left_semi")


def place_label() -> F.Column:
    return F.concat(F.col("institution_name"), F.lit(" — "), F.col("municipality_name"),
                    F.lit(", "), F.col("department_name"))


def canonical_entity(panel: DataFrame) -> DataFrame:
    """Per institution-place label, the entity with the most panel rows under it.

    Ties go to the smaller (institution_id, programme_id). Counting happens per
    (label, entity) first, so the per-label choice works on pre-aggregated rows.
    """
    per = (panel.withColumn("label", place_label())
           .where(F.col("label").isNotNull())
           .groupBy("label", *ENTITY).agg(F.count(F.lit(1)).alias("rows")))
    best = (per.groupBy("label")
            .agg(F.min(F.struct((-F.col("rows")).alias("neg"), "institution_id",
                                "programme_id")).alias("b"),
                 F.count(F.lit(1)).alias("entities")))
    return best.select("label", F.col("b.institution_id").alias("institution_id"),
                       F.col("b.programme_id").alias("programme_id"),
                       (-F.col("b.neg")).alias("rows"), "entities")


def facet_filter(panel: DataFrame, regions=("ALTIPLANO", "ISLAS"), departments=(),
                 fields=("MEDICINA",)) -> DataFrame:
    """AND of IN-lists on region, department and field; an empty list does not restrict."""
    cond = F.lit(True)
    for column, values in (("region_name", regions), ("department_name", departments),
                           ("field_name", fields)):
        vals = sorted({v.strip().upper() for v in values if v is not None})
        if vals:
            cond = cond & F.coalesce(F.col(column).isin(vals), F.lit(False))
    return panel.where(cond)


def entity_window():
    return Window.partitionBy(*ENTITY).orderBy("year")
