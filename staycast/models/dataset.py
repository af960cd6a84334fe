"""Build model training datasets from cleaned cohorts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from staycast.clinical import RARE_INDICATORS
from staycast.functions.sql import case_when, derive_columns, is_in
from staycast.models.layout import Layout, build_feature_array_sql
from staycast.operators.cohorts import BASE, COHORTS, LABEL, PROCEDURES, Cohort
from staycast.operators.encoding import (
    CATEGORIES,
    OneHotEncoding,
    fit_one_hot,
    recode_categories,
)
from staycast.operators.outliers import OutlierScreen
from staycast.operators.splitting import train_test_split
from staycast.session import run_together
from staycast.settings import CATEGORY_VALUES
from staycast.sources.small import materialize_bounded

# Numeric features shared by all cohorts. IDs, timestamps and columns measured in seconds are never features.
NUMERIC_FEATURES = (
    "procedure_count",
    "diagnoses_count",
    "medications_ordered",
    "medications_given",
    "readmission_status",
    "age",
    "drg_severity",
    "drg_mortality",
    "medication_delays_hours",
    "medication_duration_hours",
)

# Numeric features known at admission. All categorical features are also known by then.
ADMISSION_FEATURES = ("age", "readmission_status")

EXAMPLE_COLUMNS = ("model", "id", "label", "features")

Features = Mapping[Cohort, Sequence[str]]


def fit_vocabulary(clean: DataFrame) -> DataFrame:
    """Fit the shared vocabulary on the procedures cohort, the only one with every categorical column."""
    vocabulary = fit_one_hot(recode_categories(clean.filter(PROCEDURES.owns_row)))
    return materialize_bounded(
        vocabulary, CATEGORY_VALUES.of(clean.sparkSession), "category values"
    )


def cohort_split() -> Column:
    """Assign each stay to a split using its cohort's train and test fractions."""
    train_share_sql = case_when(
        (cohort.owns_row, str(cohort.train_share)) for cohort in COHORTS
    )
    test_share_sql = case_when(
        (cohort.owns_row, str(cohort.test_share)) for cohort in COHORTS
    )
    return train_test_split("admission_id", expr(train_share_sql), expr(test_share_sql))


def numeric_features(cohort: Cohort) -> tuple[str, ...]:
    """Return the cohort's numeric features, which need no encoding."""
    return (
        *NUMERIC_FEATURES,
        *(name for name in cohort.extra_columns if name not in CATEGORIES),
    )


def to_examples(
    recoded_df: DataFrame, features: Features, encoding: OneHotEncoding
) -> DataFrame:
    """Filter recoded rows to the cohorts in ``features`` and convert them to unlabelled examples, one model per cohort."""
    features_sql = case_when(
        (cohort.owns_row, build_feature_array_sql(names, encoding))
        for cohort, names in features.items()
    )
    cohorts_df = recoded_df.filter(
        is_in("cohort", (cohort.name for cohort in features))
    )
    return derive_columns(
        cohorts_df, model="cohort", id="admission_id", features=features_sql
    )


@dataclass(frozen=True)
class ModelData:
    """The union of the cleaned cohorts, with the vocabulary and outlier statistics fitted on it.

    Both are fitted once, before outlier removal. ``clean`` is read repeatedly and should be materialized.
    """

    clean: DataFrame
    vocabulary: DataFrame
    screen: OutlierScreen

    @classmethod
    def fit(cls, clean: DataFrame) -> "ModelData":
        jobs = {
            "vocabulary": partial(fit_vocabulary, clean),
            "screen": partial(OutlierScreen.fit, clean),
        }
        return cls(clean, **run_together(clean.sparkSession, jobs))

    @cached_property
    def encoding(self) -> OneHotEncoding:
        return OneHotEncoding.from_vocabulary(self.vocabulary).without(RARE_INDICATORS)

    @cached_property
    def stays(self) -> DataFrame:
        """All clean rows with their ``split``: ``train``, ``test``, ``unused`` or ``outlier``."""
        flagged_df = self.screen.flag_rows(self.clean)
        return flagged_df.withColumn(
            "split", when(col("is_outlier"), "outlier").otherwise(cohort_split())
        )

    @cached_property
    def inliers(self) -> DataFrame:
        """The recoded non-outlier rows used for training and testing, with their ``split``."""
        return recode_categories(self.screen.remove_outliers(self.clean)).withColumn(
            "split", cohort_split()
        )

    def features(self, cohort: Cohort) -> tuple[str, ...]:
        """Return all of the cohort's feature names, sorted."""
        indicators = self.encoding.restricted_to(cohort.columns).indicators
        return tuple(
            sorted(
                [
                    *numeric_features(cohort),
                    *(indicator.name for indicator in indicators),
                ]
            )
        )

    def all_features(self, cohorts: Sequence[Cohort] = COHORTS) -> Features:
        return {cohort: self.features(cohort) for cohort in cohorts}

    def layout(self, names: Sequence[str]) -> Layout:
        return Layout.of(names, self.encoding)

    def features_at_admission(self) -> tuple[str, ...]:
        """Return the base cohort's features, excluding those that accumulate during a stay."""
        return tuple(
            name
            for name in self.features(BASE)
            if name in ADMISSION_FEATURES or name not in NUMERIC_FEATURES
        )

    def model_ready(self, cohort: Cohort) -> DataFrame:
        """Return the cohort's inliers as a numeric table: ``admission_id``, the label and one column per feature."""
        categorical_columns = [name for name in CATEGORIES if name in cohort.columns]
        columns = (
            "admission_id",
            LABEL,
            *numeric_features(cohort),
            *categorical_columns,
        )
        return self.encoding.apply(
            self.inliers.filter(cohort.owns_row).selectExpr(*columns)
        )

    def training_table(self, cohort: Cohort) -> DataFrame:
        """The same stays in a form that is narrow however many categories there are, and ready to train from.

        In place of the 0/1 columns it has the names of the ``indicators`` that are set. It adds the ``split``, and all
        of the cohort's ``features`` as an array.
        """
        return self.inliers.filter(cohort.owns_row).selectExpr(
            "admission_id",
            LABEL,
            *numeric_features(cohort),
            f"{self.encoding.active_names(cohort.columns)} AS indicators",
            "split",
            f"{build_feature_array_sql(self.features(cohort), self.encoding)} AS features",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to write: each cohort's numeric table, the vocabulary and the outlier statistics."""
        statistics = self.screen.statistics(self.clean.sparkSession)
        fitted_tables = {
            "vocabulary": self.vocabulary,
            "outlier_statistics": statistics,
        }
        numeric_tables = {
            f"{cohort.name}_model_ready": self.model_ready(cohort) for cohort in COHORTS
        }
        return numeric_tables | {
            name: df.coalesce(1) for name, df in fitted_tables.items()
        }

    def examples(self, features: Features) -> DataFrame:
        """Convert ``inliers`` to labelled examples for the given cohorts and features, one model per cohort."""
        return derive_columns(
            to_examples(self.inliers, features, self.encoding), label=f"double({LABEL})"
        )
