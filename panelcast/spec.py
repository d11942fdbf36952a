"""Column roles of the exam-results panel and the model's feature contract."""

from __future__ import annotations

from dataclasses import dataclass, field

# Natural key of a published result row.
NATURAL_KEY = ("year", "institution_id", "programme_id", "module_name")

# The entity whose yearly series is modelled, and its period column.
ENTITY = ("institution_id", "programme_id")
PERIOD = "year"
TARGET = "score"

# Panel name columns, normalised (trimmed, upper-cased) when the panel is built.
NAME_COLUMNS = (
    "region_name",
    "department_name",
    "municipality_name",
    "institution_name",
    "programme_name",
    "field_name",
)

# Numeric predictors in contract order: the period plus twelve history features.
NUMERIC_PREDICTORS = (
    "year",
    "prev_score",
    "mean_2",
    "std_2",
    "depth",
    "mean_3",
    "std_3",
    "growth_rate",
    "prior_max",
    "prior_min",
    "gap_to_peak",
    "tenure",
    "dept_rank",
)

# History inputs of a scoring request: the numeric predictors without the period.
HISTORY_INPUTS = NUMERIC_PREDICTORS[1:]

# Categorical predictors in contract order.
CATEGORICAL_PREDICTORS = (
    "region_name",
    "department_name",
    "municipality_name",
    "institution_name",
    "programme_name",
)

# Columns that read the current year's outcome; using them as predictors leaks the target.
EXCLUDED_PREDICTORS = (
    "score",
    "module_score_mean",
    "headcount_mean",
    "headcount_max",
    "modules",
    "rows",
    "change",
    "change_pct",
    "growth_since_start",
    "rise_flag",
    "fall_flag",
)

ID_COLUMNS = ("institution_id", "programme_id", "country_id", "region_id", "department_id",
              "municipality_id", "field_id")

# Time-ordered split of the served model generation.
TRAIN_END = 2023
VALID_YEAR = 2024
TEST_YEAR = 2025

# Cohort: field of study and the word every cohort programme name carries.
COHORT_FIELD = "MEDICINA"
COHORT_NAME_WORD = "MEDICINA"

DEFAULT_BUNDLE = "bundle_2025_a"

# Recommendation categories, in rule order.
CATEGORIES = (
    "priority_risk",
    "low_performance",
    "model_uncertain",
    "strength",
    "declining",
    "volatile",
    "stable",
    "routine",
)


@dataclass(frozen=True)
class FeatureSpec:
    """The model contract: target, ordered predictors and the deny-list."""

    target: str = TARGET
    numeric: tuple[str, ...] = NUMERIC_PREDICTORS
    categorical: tuple[str, ...] = CATEGORICAL_PREDICTORS
    excluded: tuple[str, ...] = field(default=EXCLUDED_PREDICTORS)

    @property
    def predictors(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def as_dict(self) -> dict:
        return {
            "target": self.target,
            "numeric": list(self.numeric),
            "categorical": list(self.categorical),
            "excluded": list(self.excluded),
        }

    def check(self) -> None:
        """Refuse predictors that leak the current year's outcome or are ids."""
        bad = [c for c in self.predictors if c in self.excluded or c in ID_COLUMNS
               or c == self.target]
        if bad:
            raise ValueError(f"predictors not allowed (leak the target or are ids): {bad}")


DEFAULT_SPEC = FeatureSpec()
