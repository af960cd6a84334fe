"""Outlier detection for the numeric features of unioned cohorts.

Measurements with clinical limits use only a range check; all other features use a z-score. Statistics are
computed over all rows of a cohort, including outliers, and are not refitted after removal.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from staycast.clinical import PLAUSIBLE_RANGES
from staycast.functions.sql import case_when, derive_columns, exprs, literal
from staycast.operators.metrics import stddev_pop_sql
from staycast.sources.small import collect_bounded, materialize_bounded, create_local_df

Z_LIMIT = 3.0

# Prevents floating-point error in the statistics from flagging a value exactly at the threshold.
_Z_TOLERANCE = 1e-12

MAX_COHORT_FEATURES = 10_000

OutlierRules = Mapping[str, tuple[float, float] | None]

# Maps each screened feature to its inclusive valid range, or to None for the z-score rule.
OUTLIER_RULES: OutlierRules = {
    "procedure_count": None,
    "diagnoses_count": None,
    "medications_ordered": None,
    "medications_given": None,
    "age": None,
    "duration_hours": None,
    "medication_delays_hours": None,
    "medication_duration_hours": None,
    "max_bmi": PLAUSIBLE_RANGES["bmi"],
    "min_bmi": PLAUSIBLE_RANGES["bmi"],
    "height": PLAUSIBLE_RANGES["height"],
    "weight": PLAUSIBLE_RANGES["weight"],
    "sbp": PLAUSIBLE_RANGES["sbp"],
    "dbp": PLAUSIBLE_RANGES["dbp"],
    "map": None,
}


class Moments(NamedTuple):
    """A feature's mean and population standard deviation in one cohort."""

    cohort: str
    feature: str
    mean: float
    std: float


@dataclass(frozen=True)
class OutlierScreen:
    """Outlier rules and their fitted moments. Filtering rows requires no join or shuffle."""

    rules: OutlierRules
    moments: Sequence[Moments]
    z_limit: float = Z_LIMIT

    @classmethod
    def fit(
        cls,
        cohorts: DataFrame,
        rules: OutlierRules = OUTLIER_RULES,
        z_limit: float = Z_LIMIT,
    ) -> "OutlierScreen":
        """Compute the moments of the features present in ``cohorts`` in a single pass."""
        rules = {
            name: bounds for name, bounds in rules.items() if name in cohorts.columns
        }
        moment_aggs = exprs("avg(feature_value)", stddev_pop_sql("feature_value"))
        statistics = (
            _unpivot_features(cohorts, rules)
            .groupBy("cohort", "feature")
            .agg(*moment_aggs)
        )
        rows = collect_bounded(
            statistics, MAX_COHORT_FEATURES, "features in all cohorts"
        )
        return cls(rules, sorted(Moments(*row) for row in rows), z_limit)

    @classmethod
    def from_statistics(
        cls,
        statistics: DataFrame,
        rules: OutlierRules = OUTLIER_RULES,
        z_limit: float = Z_LIMIT,
    ) -> "OutlierScreen":
        """Restore a fitted screen from its saved ``statistics``."""
        rows = collect_bounded(
            statistics, MAX_COHORT_FEATURES, "features in all cohorts"
        )
        return cls(rules, sorted(Moments(*row) for row in rows), z_limit)

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted moments as a DataFrame."""
        return create_local_df(
            spark,
            self.moments,
            "cohort string, feature string, mean double, std double",
        )

    def flag_rows(self, cohorts: DataFrame) -> DataFrame:
        """Add a flag per rule type, ``z_flagged`` and ``range_flagged``, and the combined ``is_outlier``."""
        conditions = {"z_flagged": ["false"], "range_flagged": ["false"]}
        for name, bounds in self.rules.items():
            violation = self._breaks_rule(name, name, self._z_score(name))
            conditions["range_flagged" if bounds else "z_flagged"].append(violation)
        flagged = derive_columns(
            cohorts,
            **{
                flag: " OR ".join(violations) for flag, violations in conditions.items()
            },
        )
        return derive_columns(flagged, is_outlier="z_flagged OR range_flagged")

    def remove_outliers(self, cohorts: DataFrame) -> DataFrame:
        """Drop rows that violate any rule."""
        return (
            self.flag_rows(cohorts)
            .filter("NOT is_outlier")
            .drop("z_flagged", "range_flagged", "is_outlier")
        )

    def flag_features(self, cohorts: DataFrame) -> DataFrame:
        """Return ``feature_value``, ``z_score`` and ``is_outlier`` for each stay and non-null feature.

        The z-score is null for constant features.
        """
        branches = (
            (
                f"feature = {literal(name)}",
                self._breaks_rule(name, "feature_value", "z_score"),
            )
            for name in self.rules
        )
        return (
            _unpivot_features(cohorts, self.rules)
            .join(
                broadcast(self.statistics(cohorts.sparkSession)),
                ["cohort", "feature"],
                "left",
            )
            .selectExpr("*", "try_divide(feature_value - mean, std) AS z_score")
            .selectExpr(
                "cohort",
                "admission_id",
                "feature",
                "feature_value",
                "z_score",
                f"{case_when(branches)} AS is_outlier",
            )
        )

    def _z_score(self, feature: str) -> str:
        return case_when(
            (
                f"cohort = {literal(stats.cohort)}",
                f"({feature} - double('{stats.mean}')) / double('{stats.std}')",
            )
            for stats in self.moments
            if stats.feature == feature and stats.std > 0
        )

    def _breaks_rule(self, feature: str, value: str, z_score: str) -> str:
        if bounds := self.rules[feature]:
            low, high = bounds
            return f"({value} < {low} OR {value} > {high}) IS TRUE"
        return f"(nanvl(abs({z_score}), 0) > {self.z_limit + _Z_TOLERANCE}) IS TRUE"


def outlier_summary(flagged_features: DataFrame) -> DataFrame:
    """Compute the count, range, mean and sample standard deviation per cohort, feature and outlier flag."""
    summary_aggs = exprs(
        "count(*) AS row_count",
        "min(feature_value) AS min_value",
        "max(feature_value) AS max_value",
        "round(avg(feature_value), 2) AS mean_value",
        "round(stddev_samp(feature_value), 2) AS std_value",
    )
    return flagged_features.groupBy("cohort", "feature", "is_outlier").agg(
        *summary_aggs
    )


def zscore_histogram(flagged_features: DataFrame, bins: int = 10) -> DataFrame:
    """Count each non-constant feature's inliers in equal-width bins from ``z_min`` to ``z_max``.

    Empty bins are included, and the last bin includes its upper edge. Binning uses unscaled values so that
    floating-point error cannot move an integer on a bin edge into the adjacent bin.
    """
    keys = ["cohort", "feature"]
    inliers = flagged_features.filter("NOT is_outlier")
    range_aggs = exprs(
        "min(feature_value) AS low",
        "max(feature_value) AS high",
        "min(z_score) AS z_min",
        "max(z_score) AS z_max",
    )
    non_constant = inliers.groupBy(*keys).agg(*range_aggs).filter("low < high")
    feature_ranges = materialize_bounded(
        non_constant, MAX_COHORT_FEATURES, "features in all cohorts"
    )
    counts_sql = ", ".join(f"count_if(bin = {bin_index})" for bin_index in range(bins))
    return (
        inliers.join(broadcast(feature_ranges), keys)
        .selectExpr(
            "*",
            f"least(floor({bins} * (feature_value - low) / (high - low)), {bins - 1}) AS bin",
        )
        .groupBy(*keys, "z_min", "z_max")
        .agg(expr(f"array({counts_sql}) AS counts"))
        .selectExpr(
            *keys, "posexplode(counts) AS (bin_no, row_count)", "z_min", "z_max"
        )
    )


def _unpivot_features(cohorts: DataFrame, features: Collection[str]) -> DataFrame:
    stack_args = ", ".join(f"{literal(name)}, double({name})" for name in features)
    unpivoted = cohorts.selectExpr(
        "*", f"stack({len(features)}, {stack_args}) AS (feature, feature_value)"
    )
    return unpivoted.filter("feature_value IS NOT NULL")
