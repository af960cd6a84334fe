"""Validate and filter admissions based on their timestamps and service records."""

from pyspark.sql import DataFrame

from staycast.functions.durations import STAY_TIMES, duration_hours
from staycast.functions.sql import (
    all_not_null,
    case_when,
    derive_columns,
    exprs,
    literal,
    quoted,
)
from staycast.sources.schemas import ADMISSION

STAY_COLUMNS = (
    "patient_id",
    *(name for name in ADMISSION.used_columns if name != "patient_id"),
)

# Evaluates to false rather than null if either timestamp is missing.
IS_NEGATIVE_STAY = "coalesce(discharge_time < admission_time, false)"

# Data quality checks on a stay's service records. The first matching condition takes precedence.
SERVICE_PROBLEMS = {
    "no_service": "service_rows = 0",
    "lone_transfer": "service_rows = 1 AND first_rows = 0",
    "no_first_service": "first_rows = 0",
    "several_first_services": "first_rows > 1",
}


def drop_negative_stays(admission: DataFrame) -> DataFrame:
    """Remove stays discharged before admission. Keep zero-length stays and those with a missing timestamp."""
    return admission.filter(f"NOT {IS_NEGATIVE_STAY}")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with any null. Unlike ``dropna``, this allows predicate pushdown for each column."""
    return df.filter(all_not_null(map(quoted, df.columns)))


def get_completed_stays(admission: DataFrame) -> DataFrame:
    """Return stays with both timestamps present and in order, adding their length in ``hours``."""
    completed_stays = admission.filter("admission_time <= discharge_time")
    return completed_stays.withColumn(
        "hours", duration_hours(*STAY_TIMES).cast("double")
    )


def get_first_services(service: DataFrame) -> DataFrame:
    """Return initial service assignments (those with no previous service). A stay may have several."""
    initial_assignments = service.filter("previous_service IS NULL")
    return initial_assignments.selectExpr(
        "admission_id", "current_service AS first_service"
    )


def summarize_services(service: DataFrame) -> DataFrame:
    """Summarize the service records of each stay.

    Returns the record count (``service_rows``), initial assignment count (``first_rows``) and minimum ``first_service``.
    """
    aggregates = exprs(
        "count(*) AS service_rows",
        "count_if(previous_service IS NULL) AS first_rows",
        "min(current_service) FILTER (WHERE previous_service IS NULL) AS first_service",
    )
    return service.groupBy("admission_id").agg(*aggregates)


def with_service_problem(admission: DataFrame, service: DataFrame) -> DataFrame:
    """Add each stay's service summary and ``problem``, which is null if it has exactly one initial assignment."""
    stays_with_summary = admission.join(
        summarize_services(service), "admission_id", "left"
    )
    problem = case_when(
        (condition, literal(name)) for name, condition in SERVICE_PROBLEMS.items()
    )
    return derive_columns(
        stays_with_summary.fillna(0, ["service_rows", "first_rows"]), problem=problem
    )


def get_usable_services(service: DataFrame) -> DataFrame:
    """Return service summaries, excluding stays whose only record is a transfer."""
    return summarize_services(service).filter(
        f"NOT ({SERVICE_PROBLEMS['lone_transfer']})"
    )


def get_valid_stays(admission: DataFrame, service: DataFrame) -> DataFrame:
    """Return valid stays with their service summary.

    Excludes negative-length stays, stays without a service record, and stays whose only record is a
    transfer from a service that they were never assigned to.
    """
    return drop_negative_stays(admission).join(
        get_usable_services(service), "admission_id"
    )


def clean_admissions(admission: DataFrame, service: DataFrame) -> DataFrame:
    """Return valid stays with only the admission columns used by the cohorts."""
    return get_valid_stays(admission, service).selectExpr(*STAY_COLUMNS)
