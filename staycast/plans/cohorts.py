"""Jobs that build, inspect and export the four cohorts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from staycast.functions.categories import CodeMatch
from staycast.functions.readings import ParseErrorMode
from staycast.functions.sql import exprs
from staycast.operators import cleaning, cohorts, profiling, readings
from staycast.operators.cohorts import (
    BASE,
    BP,
    COHORTS,
    LABEL,
    PROCEDURES,
    VITALS,
    Cohort,
    CohortRules,
    UnparseableReadingsError,
)
from staycast.operators.duplicates import find_duplicate_rows
from staycast.operators.events import MEDICATION_TIMES
from staycast.operators.readings import Comparison
from staycast.operators.readmissions import TIMELINE_COLUMNS
from staycast.operators.skew import find_hot_keys, salted_join
from staycast.plans import steps
from staycast.session import run_together
from staycast.sources.csv_files import read_inferred
from staycast.sources.records import StayRecords, read_stay_records, read_table
from staycast.sources.schemas import VITAL
from staycast.sources.scratch import stage
from staycast.sources.small import create_local_df
from staycast.sources.store import TableStore

_ATTEMPT_SCHEMA = """attempt int, cohort string, bad_values long, outcome string, row_count long, stay_count long,
    value_sum double"""


def base_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base feature table used by all other cohorts and models.

    Contains one row per valid stay and initial service, for known patients only. Includes the admission
    columns, event counts, readmission status, age, gender, DRG scores, medication times and the label.
    """
    cohort_df = cohorts.base_cohort(read_stay_records(spark, data_dir))
    return TableStore(spark, output_dir).write(BASE.table_name, cohort_df)


def drg_complete_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base cohort stays that have both DRG scores, dropping the medication time columns.

    Use this for analyses where a missing severity must not be treated as zero.
    """
    cohort_df = cohorts.base_cohort(
        read_stay_records(spark, data_dir), missing_drg="drop"
    )
    return TableStore(spark, output_dir).write(
        "drg_complete_stays", cohort_df.drop(*MEDICATION_TIMES)
    )


def vitals_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compare: Comparison = "text",
    on_bad: ParseErrorMode = "null",
) -> DataFrame:
    """Write the base cohort joined with body measurements, to evaluate them as length-of-stay predictors.

    Contains one row per base row and BMI/weight/height panel from two days before admission until discharge. Panel
    values are selected by ``text`` or ``numeric`` ordering. ``vitals_parse_report`` counts the selected values that are
    not numeric. With ``on_bad="error"``, the job fails before writing if any of them would end up in the cohort.
    """
    vital = read_table(spark, data_dir, VITAL)
    parse_report = readings.count_unparseable_vitals(
        readings.pivot_vitals(vital, compare)
    )
    return _write_reading_cohort(
        TableStore(spark, output_dir),
        data_dir,
        VITALS,
        CohortRules(compare, on_bad=on_bad),
        parse_report,
    )


def bp_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_bad: ParseErrorMode = "null",
) -> DataFrame:
    """Write the base cohort joined with blood pressure, to evaluate it as a length-of-stay predictor.

    Contains one row per base row and reading time from two days before admission until discharge.
    ``bp_parse_report`` counts the readings with a missing or unparseable systolic or diastolic pressure. With
    ``on_bad="error"``, any such reading fails the job before it writes anything.
    """
    parse_report = readings.count_unparseable_pressures(
        read_table(spark, data_dir, VITAL)
    )
    return _write_reading_cohort(
        TableStore(spark, output_dir),
        data_dir,
        BP,
        CohortRules(on_bad=on_bad),
        parse_report,
    )


def build_reading_cohorts_strictly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vitals and bp cohorts without silently converting unparseable values to null.

    The first attempt uses the raw readings and fails for any cohort that depends on unparseable values. Those are
    written to ``quarantined_readings``, and the second attempt uses the remaining readings. Returns the outcome per
    attempt and cohort, with the ``bad_values`` count on failure or the output table's control totals on success.
    """
    store = TableStore(spark, output_dir)
    base = stage(cohorts.base_cohort(read_stay_records(spark, data_dir)))
    raw_readings = read_table(spark, data_dir, VITAL)
    store.write("quarantined_readings", raw_readings.filter(readings.is_unparseable()))

    def try_build_cohort(cohort: Cohort, vital: DataFrame, sum_col: str) -> tuple:
        try:
            cohort_df = cohorts.build_reading_cohort(
                cohort, base, vital, CohortRules(on_bad="error")
            )
        except UnparseableReadingsError as exc:
            return exc.count, "failed", None, None, None
        total_exprs = (
            "count(*)",
            "count(DISTINCT admission_id)",
            f"coalesce(sum({sum_col}), 0)",
        )
        return (
            0,
            "built",
            *store.write(cohort.table_name, cohort_df).selectExpr(*total_exprs).first(),
        )

    outcomes = []
    for attempt, vital in enumerate(
        [raw_readings, raw_readings.filter(~readings.is_unparseable())], 1
    ):
        tasks = {
            VITALS: partial(try_build_cohort, VITALS, vital, "max_bmi"),
            BP: partial(try_build_cohort, BP, vital, "map"),
        }
        outcomes += (
            (attempt, cohort.name, *outcome)
            for cohort, outcome in run_together(spark, tasks).items()
        )
    return create_local_df(spark, outcomes, _ATTEMPT_SCHEMA)


def procedures_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match: CodeMatch = "text",
) -> DataFrame:
    """Write the base cohort joined with each stay's primary procedure category.

    Contains one row per base row and first-listed ICD-9 procedure. Stays without one, or coded in ICD-10, are
    excluded. Codes are matched to categories on their full ``text`` or their two-character ``prefix``.
    """
    records = read_stay_records(spark, data_dir)
    cohort_df = cohorts.build_procedures_cohort(
        cohorts.base_cohort(records), records.procedures_icd, match
    )
    return TableStore(spark, output_dir).write(PROCEDURES.table_name, cohort_df)


def build_all_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compare: Comparison = "text",
    match: CodeMatch = "text",
    on_bad: ParseErrorMode = "null",
) -> DataFrame:
    """Validate the raw tables, then write the cleaned admissions and all four cohorts.

    Returns each cohort's size. A null or duplicate primary key fails the job before it writes anything.
    A rerun on the same output directory reuses completed tables unless the input or an option has changed.
    The options are the same as for the individual cohort jobs.
    """
    rules = CohortRules(compare, match, on_bad)
    cohort_dfs = steps.ensure_cohorts(
        steps.open_cohort_store(spark, data_dir, output_dir, rules), data_dir, rules
    )
    return cohorts.union_cohorts(
        {cohort: _summarize_cohort(df) for cohort, df in cohort_dfs.items()}
    )


def export_cohorts_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compare: Comparison = "text",
    match: CodeMatch = "text",
    on_bad: ParseErrorMode = "null",
) -> DataFrame:
    """Export each cohort as a directory of CSV files sorted by patient, for use outside Spark.

    The files are read back with schema inference, as a downstream consumer would read them. Returns per-column
    control totals for the reloaded data. The options are the same as for the individual cohort jobs.
    """
    export_paths = steps.export_cohorts(
        TableStore(spark, output_dir), data_dir, CohortRules(compare, match, on_bad)
    )
    reloaded_dfs = run_together(
        spark,
        {
            cohort: partial(read_inferred, spark, path)
            for cohort, path in export_paths.items()
        },
    )
    return cohorts.union_cohorts(
        {
            cohort: profiling.compute_numeric_control_totals(df, cohort.schema)
            for cohort, df in reloaded_dfs.items()
        }
    )


def profile_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the duplicates and nulls that cleaning will remove from each cohort.

    Returns one row per cohort and column, with the cohort's total and duplicate row counts and the column's
    null count over the first row of each stay. Any such null causes the stay to be dropped.
    """
    records = read_stay_records(spark, data_dir)
    vital = read_table(spark, data_dir, VITAL)
    stays = cohorts.build_first_rows(records, vital, COHORTS, counted=True)
    count_exprs = [
        "sum(stay_rows) AS row_count",
        "sum(stay_rows - 1) AS duplicate_rows",
    ]
    counts = profiling.null_counts(stays, count_exprs, by=["cohort"])
    cohort_columns = [
        (cohort.name, name) for cohort in COHORTS for name in cohort.columns
    ]
    columns_df = create_local_df(
        spark, cohort_columns, "cohort string, column_name string"
    )
    return columns_df.join(counts, ["cohort", "column_name"], "left").fillna(0)


def cohort_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's duplicate rows (all but the first per stay), numbered by ``copy_no``.

    The service, reading time and procedure category identify the cause of each duplicate. Features do not
    affect duplication, so they are not computed.
    """
    records = read_stay_records(spark, data_dir)
    vital = read_table(spark, data_dir, VITAL)
    eligible_stays = stage(
        _get_eligible_stays(records).join(
            cleaning.get_first_services(records.service), "admission_id"
        )
    )
    cohorts_df = cohorts.union_cohorts(
        cohorts.all_cohorts(eligible_stays, vital, records.procedures_icd)
    )
    keys = ["admission_id", "cohort"]
    detail_cols = ["patient_id", "first_service", "chartdate", "procedure_category"]
    duplicates = find_duplicate_rows(
        cohorts_df.selectExpr(*keys, *detail_cols), keys, cohorts.ROW_ORDER
    )
    return duplicates.selectExpr("cohort", "admission_id", "copy_no", *detail_cols)


def lookup_stay(
    spark: SparkSession, data_dir: str, admission_id: str | None = None
) -> DataFrame:
    """Build the base cohort rows for a single stay, to trace a value back to its source.

    ``admission_id`` defaults to the lowest ID among stays with more than one row.
    """
    records = read_stay_records(spark, data_dir)
    if admission_id is None:
        admission_id = (
            _get_eligible_stays(records)
            .filter("first_rows > 1")
            .agg(F.min("admission_id"))
            .first()[0]
        )
    return cohorts.build_base_rows_for_stays(
        records, [] if admission_id is None else [admission_id]
    )


def preview_cohort(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` rows of the base cohort, sorted by patient.

    Stays are sorted by ID alone, so features only need to be computed for the selected stays.
    """
    records = read_stay_records(spark, data_dir)
    sorted_ids = (
        _get_eligible_stays(records)
        .filter("first_rows > 0")
        .orderBy("patient_id", "admission_id")
        .select("admission_id")
    )
    base = cohorts.build_base_rows_for_stays(
        records, [stay.admission_id for stay in sorted_ids.take(rows)]
    )
    sort_keys = cohorts.get_patient_sort_keys(base)
    row_no = row_number().over(Window.orderBy(*sort_keys)).alias("row_no")
    return base.orderBy(*sort_keys).limit(rows).select(row_no, "*")


def _get_eligible_stays(records: StayRecords) -> DataFrame:
    """Return the IDs, timestamps and ``first_rows`` for valid stays of known patients, without features."""
    valid_stays = cleaning.get_valid_stays(records.admission, records.service)
    hot_keys = find_hot_keys(records.admission, "patient_id")
    eligible_stays = salted_join(
        valid_stays,
        records.patient.select("patient_id"),
        "patient_id",
        hot_keys,
        spread_by="admission_id",
    )
    return eligible_stays.selectExpr(*TIMELINE_COLUMNS, "first_rows")


def _write_reading_cohort(
    store: TableStore,
    data_dir: str,
    cohort: Cohort,
    rules: CohortRules,
    parse_report: DataFrame,
) -> DataFrame:
    base = cohorts.base_cohort(read_stay_records(store.spark, data_dir))
    cohort_df = cohorts.build_reading_cohort(
        cohort, base, read_table(store.spark, data_dir, VITAL), rules
    )
    return store.write_all(
        {cohort.table_name: cohort_df, f"{cohort.name}_parse_report": parse_report}
    )[cohort.table_name]


def _summarize_cohort(rows: DataFrame) -> DataFrame:
    stays = rows.groupBy("patient_id", "admission_id").agg(
        *exprs("count(*) AS copies", f"sum({LABEL}) AS hours")
    )
    return stays.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "count(*) AS stay_count",
        "count(DISTINCT patient_id) AS patient_count",
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        f"{len(rows.drop('chartdate').columns)} AS column_count",
        "double(coalesce(sum(hours), 0)) AS total_hours",
    )
