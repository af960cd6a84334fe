"""Capacity planning: bed occupancy, congestion, and length of stay by case mix. All jobs use completed stays only."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.categories import fill_missing_label
from staycast.functions.sql import derive_columns, exprs
from staycast.operators import occupancy
from staycast.operators.cleaning import get_completed_stays
from staycast.operators.events import with_peak_severity
from staycast.operators.metrics import with_skill_scores
from staycast.operators.profiling import approx_quantiles
from staycast.sources.records import read_table
from staycast.sources.schemas import ADMISSION, DRG_CODE


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hospital's daily bed occupancy.

    Returns one row per calendar day, including days with no activity, with admission and discharge counts,
    beds occupied at midnight and total bed-hours.
    """
    return occupancy.daily_census(_load_completed_stays(spark, data_dir))


def congestion_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital congestion as of each stay's admission time.

    ``occupied_beds`` counts the other active stays, and ``recent_admissions`` counts those admitted in the
    preceding 24 hours. Both are known at admission, so they can be used as features.
    """
    return occupancy.congestion_at_admission(_load_completed_stays(spark, data_dir))


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of stay hours per admission type.

    Length of stay is long-tailed, so planning on the mean alone would underestimate bed demand.
    """
    stays = _load_completed_stays(spark, data_dir)
    return approx_quantiles(
        stays, fill_missing_label("admission_type"), "hours", (50, 90, 99), "stays"
    )


def stay_length_by_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay by case mix.

    Returns one row per admission type and peak severity, with the stay count and the sum, mean, standard
    deviation and maximum of stay hours.
    """
    agg_exprs = exprs(
        "count(*) AS stays",
        "sum(hours) AS total_hours",
        "avg(hours) AS mean_hours",
        "stddev_samp(hours) AS std_hours",
        "max(hours) AS max_hours",
    )
    return (
        _load_stays_with_severity(spark, data_dir)
        .groupBy(fill_missing_label("admission_type"), "drg_severity")
        .agg(*agg_exprs)
    )


def case_mix_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly errors for a baseline that predicts the mean length of stay per admission type and severity.

    A random forest is only worth running if it beats this baseline. A group's squared error against any
    constant can be derived from its count, mean and variance, so the stays are scanned once and predictions
    are never joined back to them.
    """

    def weighted_mean_sql(partition_keys: str) -> str:
        return f"sum(size * mean) OVER (PARTITION BY {partition_keys}) / sum(size) OVER (PARTITION BY {partition_keys})"

    def rmse_sql(prediction_col: str) -> str:
        return f"sqrt(sum(size * (variance + pow(mean - {prediction_col}, 2))) / sum(size))"

    group_keys = exprs(
        "admission_type", "drg_severity", "year(admission_time) AS admission_year"
    )
    stat_exprs = exprs(
        "count(*) AS size",
        "avg(hours) AS mean",
        "var_pop(hours) AS variance",
        "min(hours) AS shortest",
        "max(hours) AS longest",
    )
    group_stats = derive_columns(
        _load_stays_with_severity(spark, data_dir)
        .groupBy(*group_keys)
        .agg(*stat_exprs),
        forecast=weighted_mean_sql("admission_type, drg_severity"),
        year_mean=weighted_mean_sql("admission_year"),
    )
    error_exprs = exprs(
        "sum(size) AS stays",
        "max(year_mean) AS label_mean",
        f"if(min(shortest) = max(longest), 0, {rmse_sql('year_mean')}) AS baseline_rmse",
        f"{rmse_sql('forecast')} AS rmse",
    )
    return with_skill_scores(group_stats.groupBy("admission_year").agg(*error_exprs))


def _load_completed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_completed_stays(read_table(spark, data_dir, ADMISSION))


def _load_stays_with_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_peak_severity(
        _load_completed_stays(spark, data_dir), read_table(spark, data_dir, DRG_CODE)
    )
