"""Preprocessing of cohorts into numeric training tables: cleaning, recoding, encoding, outlier removal and splitting."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import case_when, derive_columns, exprs, is_in
from staycast.models.dataset import (
    NUMERIC_FEATURES,
    ModelData,
    cohort_split,
    fit_vocabulary,
)
from staycast.operators import encoding, outliers
from staycast.operators.cohorts import (
    BASE,
    BP,
    COHORTS,
    LABEL,
    PROCEDURES,
    VITALS,
    build_first_rows,
    is_complete,
    union_cohorts,
)
from staycast.operators.encoding import OneHotEncoding, recode_categories, value_counts
from staycast.operators.metrics import stddev_pop_sql
from staycast.operators.outliers import OutlierScreen
from staycast.plans import steps
from staycast.sources.records import read_stay_records, read_table
from staycast.sources.schemas import VITAL
from staycast.sources.scratch import stage
from staycast.sources.small import create_local_df
from staycast.sources.store import TableStore


def clean_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each cohort to one row per stay, then drop rows with missing values.

    Duplicates would overweight a stay in training, and the forests do not support nulls. The first row is
    selected before the null check, so a stay can be dropped even if one of its later rows is complete.
    """
    return steps.clean_cohorts(spark, data_dir)


def recode_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned stay's categorical values, recoded into the groups used by the models.

    Race, language, service, admission type and location have many rare values. Grouping them keeps the number
    of indicator columns small.
    """
    clean_df = steps.clean_cohorts(spark, data_dir)
    return recode_categories(
        clean_df.selectExpr("cohort", "admission_id", *encoding.CATEGORIES)
    )


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from observed categorical values to their recoded groups.

    The result has one row per categorical column and value in the cleaned cohorts. A value that maps to itself
    may be a new code or a misspelling.
    """
    counts = _count_base_values(
        steps.clean_cohorts(spark, data_dir, steps.VOCABULARY_COHORTS)
    )
    return counts.select(
        "column_name",
        "category",
        encoding.recoded_category_expr().alias("grouped_category"),
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of each categorical column over the cleaned stays.

    Returns one row per column and recoded value, with its stay count, share and rank. A very rare value
    produces an uninformative indicator.
    """
    recoded_df = recode_categories(
        steps.clean_cohorts(spark, data_dir, steps.VOCABULARY_COHORTS)
    )
    return derive_columns(
        _count_base_values(recoded_df),
        share="stays / sum(stays) OVER (PARTITION BY column_name)",
        frequency_rank="row_number() OVER (PARTITION BY column_name ORDER BY stays DESC, category)",
    )


def fit_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the one-hot ``vocabulary`` that defines the indicator columns.

    It is fitted once, on the procedures cohort, so that features are consistent across models. It contains one
    row per column and value; each column's first value is the reference category and has no indicator.
    """
    recoded_df = recode_categories(steps.clean_cohorts(spark, data_dir, [PROCEDURES]))
    return TableStore(spark, output_dir).write(
        "vocabulary", encoding.fit_one_hot(recoded_df)
    )


def apply_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of each cleaned cohort and write the result.

    Returns each stay's active indicator names and the column count of its encoded table.
    """
    clean_df = stage(steps.clean_cohorts(spark, data_dir))
    vocabulary = fit_vocabulary(clean_df)
    recoded_df = recode_categories(clean_df)
    one_hot = OneHotEncoding.from_vocabulary(vocabulary)
    tables = {
        f"{cohort.name}_encoded": one_hot.apply(
            recoded_df.filter(cohort.owns_row).selectExpr(*cohort.columns)
        )
        for cohort in COHORTS
    }
    stored_tables = TableStore(spark, output_dir).write_all(
        tables | {"vocabulary": vocabulary.coalesce(1)}
    )

    indicator_dfs = {}
    for cohort in COHORTS:
        encoded_df = stored_tables[f"{cohort.name}_encoded"]
        indicator_dfs[cohort] = one_hot.list_active(encoded_df).selectExpr(
            "admission_id",
            "indicators",
            f"{len(one_hot.restricted_to(cohort.columns).indicators)} AS indicator_count",
            f"{len(encoded_df.columns)} AS encoded_columns",
        )
    return union_cohorts(indicator_dfs)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categorical values that are missing from the vocabulary.

    An unseen value is encoded as all zeros, so a model cannot distinguish it from the column's reference
    category, reported in ``confused_with``. Returns one row per cohort, column and value, with its stay count.
    """
    recoded_df = recode_categories(steps.clean_cohorts(spark, data_dir))
    known_category_sql = f"if({PROCEDURES.owns_row}, category, NULL)"
    counts = derive_columns(
        value_counts(recoded_df, encoding.STAY_CATEGORIES, by=["cohort"]),
        confused_with=f"min({known_category_sql}) OVER (PARTITION BY column_name)",
        sightings=f"count({known_category_sql}) OVER (PARTITION BY column_name, category)",
    )
    return counts.filter("sightings = 0").drop("sightings")


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each numeric feature of the cleaned stays.

    Returns one row per cohort, stay and feature, with its z-score. Body measurements and the two blood pressures
    are checked against clinical limits; all other features use a threshold of three standard deviations.
    """
    clean_df = _stage_outlier_columns(spark, data_dir)
    return OutlierScreen.fit(clean_df).flag_features(clean_df)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inliers and outliers, to check that the outlier rules catch errors rather than ordinary stays.

    Returns one row for each feature's inliers and one for its outliers, with the count, minimum, maximum, mean
    and standard deviation.
    """
    return outliers.outlier_summary(flag_outliers(spark, data_dir))


def zscore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a z-score histogram for each feature, excluding outliers.

    Returns inlier counts in ten equal-width bins per cohort and feature, ready to plot.
    """
    return outliers.zscore_histogram(flag_outliers(spark, data_dir))


def outlier_removal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays removed from each cohort as outliers.

    ``z_flagged`` and ``range_flagged`` count the stays that fail the z-score and range checks. A stay may fail
    both, but counts as one removal.
    """
    clean_df = _stage_outlier_columns(spark, data_dir)
    count_exprs = exprs(
        "count(*) AS rows_before",
        "count_if(z_flagged) AS z_flagged",
        "count_if(range_flagged) AS range_flagged",
        "count_if(is_outlier) AS rows_removed",
        "count_if(NOT is_outlier) AS rows_after",
    )
    return _fill_missing_cohorts(
        OutlierScreen.fit(clean_df)
        .flag_rows(clean_df)
        .groupBy("cohort")
        .agg(*count_exprs)
    )


def model_ready_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cohort's numeric training table, along with the fitted preprocessing parameters.

    Each table contains the cleaned stays that are not outliers, with the label, the numeric features and a 0/1
    column per indicator. Returns the same stays with their active indicators as a list.
    """
    data = steps.model_data(spark, data_dir)
    stored_tables = TableStore(spark, output_dir).write_all(data.tables())
    indicator_dfs = {
        cohort: data.encoding.list_active(stored_tables[f"{cohort.name}_model_ready"])
        for cohort in COHORTS
    }
    numeric_cols = (*NUMERIC_FEATURES, *VITALS.extra_columns, *BP.extra_columns)
    return union_cohorts(indicator_dfs).selectExpr(
        "cohort", "admission_id", LABEL, *numeric_cols, "indicators"
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model-ready stays into training and test sets.

    The split is based on a hash of the stay ID, so it is the same in every model job. The test set is 20%.
    The base cohort is large enough to train on 30%, and its remaining stays are marked ``unused``.
    """
    clean_df = _stage_outlier_columns(spark, data_dir)
    inliers = OutlierScreen.fit(clean_df).remove_outliers(clean_df)
    return inliers.select(
        "cohort", "admission_id", LABEL, cohort_split().alias("split")
    )


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of a baseline that always predicts the mean.

    This equals the population standard deviation of the labels. Returns one row per cohort, with the RMSE for
    the test stays and for all stays; the two should be close.
    """
    agg_exprs = exprs(
        "count(*) AS cohort_rows",
        "avg(hours) AS cohort_mean",
        f"{stddev_pop_sql('hours')} AS cohort_rmse",
        "count(test_hours) AS test_rows",
        "avg(test_hours) AS test_mean",
        f"{stddev_pop_sql('test_hours')} AS baseline_rmse",
    )
    stays = derive_columns(
        split_train_test(spark, data_dir),
        hours=f"double({LABEL})",
        test_hours=f"if(split = 'test', double({LABEL}), NULL)",
    )
    return stays.groupBy("cohort").agg(*agg_exprs).filter("test_rows > 0")


def cohort_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's row and column counts through preprocessing, from the full table to the training matrix.

    Returns one row per cohort, showing which step drops the most stays.
    """
    records = read_stay_records(spark, data_dir)
    vital = read_table(spark, data_dir, VITAL)
    stays = stage(build_first_rows(records, vital, COHORTS, counted=True))
    data = ModelData.fit(stays.filter(is_complete(COHORTS)))
    input_count_exprs = exprs("sum(stay_rows) AS row_count", "count(*) AS stays")
    retained_count_exprs = exprs(
        "count(*) AS complete_stays",
        "count_if(NOT is_outlier) AS inlier_stays",
        "count_if(split = 'train') AS training_stays",
    )
    counts = (
        stays.groupBy("cohort")
        .agg(*input_count_exprs)
        .join(data.stays.groupBy("cohort").agg(*retained_count_exprs), "cohort", "left")
    )
    return derive_columns(
        _fill_missing_cohorts(counts),
        column_count=case_when(
            (cohort.owns_row, len(cohort.columns)) for cohort in COHORTS
        ),
        feature_count=case_when(
            (cohort.owns_row, len(data.features(cohort))) for cohort in COHORTS
        ),
    )


def _fill_missing_cohorts(counts: DataFrame) -> DataFrame:
    """Return counts for every cohort, filling in zeros for empty cohorts."""
    cohort_names = create_local_df(
        counts.sparkSession, [(cohort.name,) for cohort in COHORTS], "cohort string"
    )
    return cohort_names.join(counts, "cohort", "left").fillna(0)


def _stage_outlier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the cleaned cohort columns needed for outlier detection, which scans them twice."""
    return stage(
        steps.clean_cohorts(spark, data_dir).selectExpr(
            "cohort", "admission_id", *outliers.OUTLIER_RULES
        )
    )


def _count_base_values(cohorts_df: DataFrame) -> DataFrame:
    """Count categorical values in the base cohort and in the procedures cohort's extra column."""
    counts = value_counts(cohorts_df, encoding.CATEGORIES, by=["cohort"])
    is_procedure_col = is_in("column_name", PROCEDURES.extra_columns)
    return counts.filter(f"{BASE.owns_row} OR {is_procedure_col}").drop("cohort")
