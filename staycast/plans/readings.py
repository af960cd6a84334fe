"""Body measurement and blood pressure jobs: panels, stay coverage and data entry errors."""

from pyspark.sql import DataFrame, SparkSession

from staycast import clinical
from staycast.functions.readings import parse_number
from staycast.functions.sql import case_when, derive_columns, exprs, literal
from staycast.operators import readings
from staycast.operators.bands import find_hot_patients, aggregate_stay_windows
from staycast.operators.events import attach_totals
from staycast.sources.records import read_table
from staycast.sources.schemas import ADMISSION, VITAL
from staycast.sources.store import TableStore

_READING_COUNT_MEASURES = {
    "bmi_readings": clinical.BMI,
    "weight_readings": clinical.WEIGHT,
    "height_readings": clinical.HEIGHT,
    "pressure_readings": clinical.BLOOD_PRESSURE,
}


def vitals_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings into BMI, weight and height panels, using both lexicographic and corrected numeric ordering."""
    numeric_aggregates = {
        f"numeric_{name}": expr
        for name, expr in readings.body_aggregates("numeric").items()
    }
    aggregates = readings.body_aggregates("text") | numeric_aggregates
    vital_df = read_table(spark, data_dir, VITAL)
    return readings.build_complete_panels(
        vital_df, clinical.BODY_MEASURES, aggregates
    ).drop("readings")


def blood_pressure_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse blood pressure text into systolic, diastolic and mean arterial pressure per patient and time."""
    return readings.pivot_blood_pressure(read_table(spark, data_dir, VITAL))


def stay_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per measure within each stay's time window, with the first and last reading times."""
    stays_df = read_table(spark, data_dir, ADMISSION)
    vital_df = read_table(spark, data_dir, VITAL)
    count_exprs = (
        f"count_if({readings.is_measure(measure)}) AS {alias}"
        for alias, measure in _READING_COUNT_MEASURES.items()
    )
    panel_counts_df = (
        readings.filter_valid_readings(vital_df, list(_READING_COUNT_MEASURES.values()))
        .groupBy(*readings.PANEL_KEY)
        .agg(*exprs(*count_exprs))
    )
    window_totals = aggregate_stay_windows(
        stays_df,
        derive_columns(
            panel_counts_df,
            reading_times="1",
            first_reading="chartdate",
            last_reading="chartdate",
        ),
        find_hot_patients(stays_df, vital_df),
        sums=[*_READING_COUNT_MEASURES, "reading_times"],
        earliest=["first_reading"],
        latest=["last_reading"],
    )
    return attach_totals(stays_df.select("admission_id"), window_totals)


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings outside the clinical limits, so that they can be corrected at the source."""
    range_checks = []
    for measure, (low, high) in clinical.PLAUSIBLE_RANGES.items():
        range_checks.append(
            (f"measure = {literal(measure)} AND measured_value < {low}", "'low'")
        )
        range_checks.append(
            (f"measure = {literal(measure)} AND measured_value > {high}", "'high'")
        )
    output_columns = (
        "patient_id",
        "chartdate",
        "result_value",
        "measure",
        "measured_value",
    )
    parsed_df = readings.parse_measurements(read_table(spark, data_dir, VITAL))
    return parsed_df.selectExpr(
        *output_columns, f"{case_when(range_checks)} AS direction"
    ).filter("direction IS NOT NULL")


def reading_value_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each measurement's values by kind, and write unparseable rows to ``unreadable_readings``."""
    vital_df = read_table(spark, data_dir, VITAL).filter("result_name IS NOT NULL")
    classified_df = vital_df.withColumns(
        {"kind": readings.classify_reading(), "number": parse_number("result_value")}
    )
    unparseable_df = classified_df.filter("kind = 'unreadable'").drop("kind", "number")
    TableStore(spark, output_dir).write("unreadable_readings", unparseable_df)

    kinds = ("missing", "number", "pressure", "unreadable")
    audit_exprs = exprs(
        "count(*) AS readings",
        *(f"count_if(kind = '{kind}') AS {kind}_values" for kind in kinds),
        "min(number) AS min_number",
        "max(number) AS max_number",
    )
    return classified_df.groupBy("result_name").agg(*audit_exprs)
