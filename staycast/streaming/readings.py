"""Structured Streaming jobs for body measurements and blood pressure."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import derive_columns
from staycast.operators import readings
from staycast.operators.bands import find_hot_patients, aggregate_stay_windows
from staycast.operators.readmissions import TIMELINE_COLUMNS
from staycast.sources.records import read_table, read_table_stream
from staycast.sources.schemas import ADMISSION, VITAL
from staycast.sources.scratch import stage
from staycast.sources.store import TableStore
from staycast.streaming.keyed import Lookup, build_persisted_lookup
from staycast.streaming.sinks import stateful_upsert_stream, upsert_stream

_PATIENT_KEY = ["patient_id"]

_STAY_BLOOD_PRESSURE_SCHEMA = """admission_id string, patient_id string, readings long, chartdate timestamp_ntz,
    sbp double, dbp double, map double"""


def stream_vitals_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert a vitals panel once its BMI, weight and height are all available.

    The three measurements may arrive in different micro-batches. Additional readings for the same patient and
    timestamp update the panel.
    """
    panels_df = readings.pivot_vitals(
        read_table_stream(spark, data_dir, VITAL, files_per_batch)
    )
    return upsert_stream(
        panels_df, TableStore(spark, output_dir), "vitals_panels", readings.PANEL_KEY
    )


def stream_stay_blood_pressure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each stay's first blood pressure, which the models use as a feature.

    Returns one row per stay with a reading in its time window, holding the reading count and the pressures at
    the earliest timestamp. A late-arriving reading with an earlier timestamp replaces those pressures. Stays are
    persisted once, bucketed by patient, so a micro-batch reads only its patients' buckets in the lookup and output.
    """
    store = TableStore(spark, output_dir)
    timeline_df = (
        read_table(spark, data_dir, ADMISSION).select(*TIMELINE_COLUMNS).dropna()
    )
    update_fn = partial(
        _update_blood_pressures,
        build_persisted_lookup(
            store, "stay_times", timeline_df, _PATIENT_KEY, data_dir, [ADMISSION]
        ),
    )
    vital = read_table_stream(spark, data_dir, VITAL, files_per_batch)
    pressures_df = stateful_upsert_stream(
        vital,
        store,
        "stay_blood_pressure",
        ["admission_id"],
        _STAY_BLOOD_PRESSURE_SCHEMA,
        _PATIENT_KEY,
        update_fn,
    )
    return pressures_df.drop(*_PATIENT_KEY)


def _update_blood_pressures(
    stays_of: Lookup, vital: DataFrame, known: Lookup
) -> DataFrame:
    """Merge a micro-batch of readings with the existing state and return the rows for the affected stays."""
    panels_df = derive_columns(
        stage(readings.pivot_blood_pressure(vital)), new="struct(chartdate, sbp, dbp)"
    )
    stays_df = stage(stays_of(panels_df))
    windows_df = aggregate_stay_windows(
        stays_df,
        panels_df,
        find_hot_patients(stays_df, panels_df),
        sums=["readings"],
        earliest=["new"],
    )
    existing_df = known(panels_df).selectExpr(
        "admission_id", "struct(readings, chartdate, sbp, dbp) AS old"
    )
    affected_df = stays_df.join(windows_df.filter("readings > 0"), "admission_id").join(
        existing_df, "admission_id", "left"
    )
    merged_df = derive_columns(
        affected_df, chartdate="least(old.chartdate, new.chartdate)"
    ).selectExpr(
        "admission_id",
        "patient_id",
        "readings + coalesce(old.readings, 0) AS readings",
        "chartdate",
        _max_at_earliest_expr("sbp"),
        _max_at_earliest_expr("dbp"),
    )
    return readings.with_mean_pressure(merged_df)


def _max_at_earliest_expr(col_name: str) -> str:
    old_expr, new_expr = (
        f"if({side}.chartdate = chartdate, {side}.{col_name}, NULL)"
        for side in ("old", "new")
    )
    return f"greatest({old_expr}, {new_expr}) AS {col_name}"
