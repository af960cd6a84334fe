"""Stay-level jobs: cleaning, length of stay, event counts, services, categories and readmissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staycast.clinical import COMMON_LANGUAGES
from staycast.functions.categories import (
    group_service,
    fill_missing_label,
    procedure_category,
)
from staycast.functions.durations import (
    STAY_TIMES,
    duration_hours,
    hours_between,
    seconds_between,
)
from staycast.functions.sql import exprs, is_in
from staycast.operators import cleaning, events, readmissions
from staycast.operators.encoding import recode_categories
from staycast.operators.skew import find_hot_keys
from staycast.sources.records import read_table
from staycast.sources.schemas import ADMISSION, DIAGNOSES, EMAR, PROCEDURES, SERVICE
from staycast.sources.store import TableStore


def clean_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid admissions, with only the columns that the cohorts use.

    Drops stays with a negative duration, no service record or only a transfer record. Stays with a missing
    timestamp are kept.
    """
    return TableStore(spark, output_dir).write(
        "clean_admissions", _load_clean_admissions(spark, data_dir)
    )


def stay_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``duration_hours`` label from each stay's admission and discharge times.

    The label truncates seconds; ``duration_seconds`` and ``exact_hours`` keep them. Stays with a negative
    duration are excluded, and a missing timestamp yields nulls.
    """
    return cleaning.drop_negative_stays(read_table(spark, data_dir, ADMISSION)).select(
        "admission_id",
        seconds_between(*STAY_TIMES).alias("duration_seconds"),
        hours_between(*STAY_TIMES).alias("exact_hours"),
        duration_hours(*STAY_TIMES).alias("duration_hours"),
    )


def stay_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the procedure, diagnosis and medication events of each admission.

    Returns one row per admission with its row count in each event table and the number of administered doses.
    Duplicate rows are counted, and stays without events get zeros.
    """
    tables = (
        read_table(spark, data_dir, table)
        for table in (ADMISSION, PROCEDURES, DIAGNOSES, EMAR)
    )
    counts_df = events.attach_event_totals(*tables)
    return counts_df.select(
        "admission_id", "procedure_count", "diagnoses_count", *events.MEDICATION_COUNTS
    )


def first_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's admitting service and its service group.

    One row per assignment without a previous service, so a stay may appear several times or not at all.
    """
    services_df = cleaning.get_first_services(read_table(spark, data_dir, SERVICE))
    return services_df.withColumn("service_group", group_service("first_service"))


def primary_procedure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each primary ICD-9 procedure to its chapter, using both the text and prefix methods.

    The cohorts use ``procedure_category``; ``prefix_category`` is the corrected mapping. Where they
    differ, the cohorts leave a procedure uncategorized.
    """
    return events.filter_primary_procedures(
        read_table(spark, data_dir, PROCEDURES)
    ).select(
        "admission_id",
        "icd_code",
        procedure_category("icd_code", "text").alias("procedure_category"),
        procedure_category("icd_code", "prefix").alias("prefix_category"),
    )


def group_admission_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each admission's categorical columns into the groups used by the models.

    Race, language, type and location are grouped as in the cohorts, but no stay is removed, so reports over
    all admissions can use the same groups.
    """
    columns = (
        "admission_id",
        "race",
        "primary_language",
        "admission_type",
        "admission_location",
    )
    return recode_categories(read_table(spark, data_dir, ADMISSION).select(*columns))


def other_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw language values that are grouped as ``Other``.

    Returns one row per distinct value with its stay and patient counts. Includes spelling variants of common
    languages, such as ``ENGLISH``.
    """
    return (
        read_table(spark, data_dir, ADMISSION)
        .filter(f"NOT {is_in('primary_language', COMMON_LANGUAGES)}")
        .groupBy("primary_language")
        .agg(*exprs("count(*) AS stays", "count(DISTINCT patient_id) AS patients"))
    )


def readmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each clean stay and the patient's previous stay.

    Returns the hours since the previous discharge, negative for an overlap, and the ``readmission_status`` used
    in the cohorts: 1 for a gap under 30 days.
    """
    flagged_df = readmissions.with_readmission(
        _load_clean_admissions(spark, data_dir), _find_hot_patients(spark, data_dir)
    )
    return flagged_df.select(*readmissions.GAP_COLUMNS)


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by admission month and insurance.

    Returns one row per group with its number of clean stays and how many of them began under 30
    days after the patient's previous discharge.
    """
    admissions_df = _load_clean_admissions(spark, data_dir).filter(
        "admission_time IS NOT NULL"
    )
    rate_exprs = exprs(
        "count(*) AS stays",
        "sum(readmission_status) AS readmissions",
        "sum(readmission_status) / count(*) AS readmission_rate",
    )
    return (
        readmissions.with_readmission(
            admissions_df, _find_hot_patients(spark, data_dir)
        )
        .groupBy(
            expr("trunc(date(admission_time), 'month') AS admission_month"),
            fill_missing_label("insurance"),
        )
        .agg(*rate_exprs)
    )


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays linked by consecutive readmissions into episodes.

    Each clean stay gets its position in the episode and the episode's first stay, size and last
    discharge. Episodes capture the full course of an illness, which individual stays understate.
    """
    return readmissions.build_readmission_chains(
        _load_clean_admissions(spark, data_dir), _find_hot_patients(spark, data_dir)
    )


def _load_clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    admission_df, service_df = (
        read_table(spark, data_dir, table) for table in (ADMISSION, SERVICE)
    )
    return cleaning.clean_admissions(admission_df, service_df)


def _find_hot_patients(spark: SparkSession, data_dir: str) -> list[str]:
    return find_hot_keys(read_table(spark, data_dir, ADMISSION), "patient_id")
