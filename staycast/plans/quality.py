"""Data quality checks to run on the raw tables before downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import case_when, derive_columns, exprs, literal
from staycast.operators import cleaning, profiling
from staycast.operators.skew import join_with_salted_nulls
from staycast.sources.records import STAY_EVENT_TABLES, read_table, validate_schemas
from staycast.sources.schemas import (
    ADMISSION,
    PATIENT,
    RAW_TABLES,
    SERVICE,
    VITAL,
    Table,
)
from staycast.sources.small import create_local_df

_PATIENT_CHECKS = {
    "row_count": "true",
    "null_patient": "patient_id IS NULL",
    "unknown_patient": "patient_id IS NOT NULL AND registered IS NULL",
}
_STAY_CHECKS = {
    "null_stay": "admission_id IS NULL",
    "unknown_stay": "admission_id IS NOT NULL AND admitted IS NULL",
    "wrong_patient": "patient_id != owner_id",
}

# Reasons for excluding a stay from the base cohort, in evaluation order.
_REMOVAL_CONDITIONS = {
    "negative_stay": cleaning.IS_NEGATIVE_STAY,
    "no_service": "problem = 'no_service'",
    "lone_transfer": "problem = 'lone_transfer'",
    "no_first_service": "problem = 'no_first_service'",
    "no_patient": "registered IS NULL",
}


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables against their declared key and column width constraints, which files do not enforce.

    Returns one row per constraint with its ``violations`` count, including zeros. Raises an error if column names
    or types do not match the schema.
    """
    validate_schemas(spark, data_dir, RAW_TABLES)
    tables = _read_raw_tables(spark, data_dir)
    reports = {
        table.name: profiling.check_constraints(df, table)
        for table, df in tables.items()
    }
    return profiling.combine_reports("table_name", reports)


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables for size, duplicates and completeness.

    Returns one row per column with its null and blank counts and its table's row, column and exact duplicate counts.
    """
    tables = _read_raw_tables(spark, data_dir)
    reports = {table.name: profiling.profile_table(df) for table, df in tables.items()}
    return profiling.combine_reports("table_name", reports)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column in one pass, without shuffling its values.

    Returns one row per column with an approximate distinct count, accurate to about one percent. Low-cardinality
    columns can be encoded as categories; high-cardinality columns are identifiers or free text.
    """
    tables = _read_raw_tables(spark, data_dir)
    reports = {
        table.name: profiling.estimate_distinct(df) for table, df in tables.items()
    }
    return profiling.combine_reports("table_name", reports)


def orphan_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the referential integrity of each table's patient and stay ids.

    No foreign key holds in the raw data, and joins silently drop orphan rows. Returns one row per table, counting
    rows with a null or unknown id, or a patient that does not match the stay's. The stay checks are null for
    tables that do not reference a stay.

    Rows are pre-aggregated by id pair before the stay join, and by patient before the patient join. This reduces
    the many stays of a placeholder patient id to one row per table.
    """
    tables = (ADMISSION, *STAY_EVENT_TABLES, VITAL)
    ids_by_table = {
        table.name: read_table(spark, data_dir, table).selectExpr(
            "patient_id",
            (
                "admission_id"
                if table in STAY_EVENT_TABLES
                else "string(NULL) AS admission_id"
            ),
        )
        for table in tables
    }
    admission_lookup_df = read_table(spark, data_dir, ADMISSION).selectExpr(
        "admission_id", "patient_id AS owner_id", "true AS admitted"
    )
    pair_counts_df = (
        profiling.combine_reports("table_name", ids_by_table)
        .groupBy("table_name", "patient_id", "admission_id")
        .count()
    )
    joined_df = join_with_salted_nulls(
        pair_counts_df, admission_lookup_df, "admission_id", spread_by="patient_id"
    )
    counts_df = (
        joined_df.groupBy("table_name", "patient_id")
        .agg(*exprs("sum(count) AS count", *_build_check_count_exprs(_STAY_CHECKS)))
        .join(_load_registered_patients(spark, data_dir), "patient_id", "left")
        .groupBy("table_name")
        .agg(
            *exprs(
                *_build_check_count_exprs(_PATIENT_CHECKS),
                *(f"sum({name}) AS {name}" for name in _STAY_CHECKS),
            )
        )
    )
    audited_tables = [(table.name, table in STAY_EVENT_TABLES) for table in tables]
    report_df = create_local_df(
        spark, audited_tables, "table_name string, has_stay boolean"
    ).join(counts_df, "table_name", "left")
    stay_check_exprs = {name: f"if(has_stay, {name}, NULL)" for name in _STAY_CHECKS}
    return derive_columns(report_df.fillna(0), **stay_check_exprs).drop("has_stay")


def service_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stays that do not have exactly one first service assignment, with the ``problem``.

    These stays are either excluded from the cohorts or duplicated in them.
    """
    invalid_df = _load_stays_with_service_problem(spark, data_dir).filter(
        "problem IS NOT NULL"
    )
    return invalid_df.select("admission_id", "service_rows", "first_rows", "problem")


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attrition from the admission table to the base cohort.

    Returns one row per exclusion rule, in evaluation order, with the number of stays ``removed`` and
    ``remaining``. Each excluded stay counts toward the first rule it matches.
    """
    last_step = len(_REMOVAL_CONDITIONS)
    *stay_rules, patient_rule = (
        (condition, step)
        for step, condition in enumerate(_REMOVAL_CONDITIONS.values(), 1)
    )

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    step_exprs = (
        f"struct({step}, {literal(reason)}, {build_count_sql(f'fate = {step}')}, {build_count_sql(f'fate > {step}')})"
        for step, reason in enumerate(_REMOVAL_CONDITIONS, 1)
    )
    # Pre-aggregate by patient so that a placeholder patient id with many stays does not skew the patient join.
    return (
        _load_stays_with_service_problem(spark, data_dir)
        .groupBy(*exprs("patient_id", f"{case_when(stay_rules)} AS fate"))
        .count()
        .join(_load_registered_patients(spark, data_dir), "patient_id", "left")
        .selectExpr(
            "count",
            f"coalesce(fate, {case_when([patient_rule], otherwise=last_step + 1)}) AS fate",
        )
        .selectExpr(f"array({', '.join(step_exprs)}) AS steps")
        .selectExpr("inline(steps) AS (step_no, reason, removed, remaining)")
    )


def _build_check_count_exprs(checks: dict[str, str]) -> list[str]:
    return [
        f"sum(count) FILTER (WHERE {condition}) AS {name}"
        for name, condition in checks.items()
    ]


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in RAW_TABLES}


def _load_stays_with_service_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    admission_df, service_df = (
        read_table(spark, data_dir, table) for table in (ADMISSION, SERVICE)
    )
    return cleaning.with_service_problem(admission_df, service_df)


def _load_registered_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PATIENT).selectExpr(
        "patient_id", "true AS registered"
    )
