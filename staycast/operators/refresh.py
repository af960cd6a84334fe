"""Incrementally refresh the base cohort from delivery lines.

A stay's row depends only on its own events, its patient's record and that patient's other stays. The refresh
therefore works per patient: it replaces all rows of the patients affected by a delivery.
"""

from functools import reduce

from pyspark.sql import DataFrame

from staycast.operators.cohorts import base_cohort, restrict_to_stays
from staycast.operators.delivery import apply_rows, parse_valid_rows
from staycast.operators.skew import find_hot_keys, salted_join
from staycast.sources.records import STAY_EVENT_TABLES, STAY_TABLES, StayRecords
from staycast.sources.schemas import ADMISSION, PATIENT
from staycast.sources.scratch import stage


def apply_delivery_lines(records: StayRecords, lines: DataFrame) -> StayRecords:
    """Apply validated delivery lines and return the updated tables."""
    return StayRecords(
        **{
            table.name: apply_rows(
                records[table], parse_valid_rows(lines, table), table
            )
            for table in STAY_TABLES
        }
    )


def restrict_to_patients(records: StayRecords, patients: DataFrame) -> StayRecords:
    """Filter the tables to build base cohort rows for only the given ``patients``, which must be distinct."""
    hot_keys = find_hot_keys(records.admission, "patient_id")
    patient_stays = salted_join(
        records.admission, patients, "patient_id", hot_keys, spread_by="admission_id"
    )
    return restrict_to_stays(
        records, stage(patient_stays.selectExpr(*ADMISSION.used_columns))
    )


def refresh_cohort(
    cohort: DataFrame, raw: StayRecords, all_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Update ``cohort`` to reflect ``raw`` plus ``all_lines``, assuming it is missing only ``new_lines``."""
    affected_patients = stage(_find_affected_patients(raw, all_lines, new_lines))
    rebuilt = base_cohort(
        restrict_to_patients(apply_delivery_lines(raw, all_lines), affected_patients)
    )
    hot_keys = find_hot_keys(cohort, "patient_id")
    unchanged = salted_join(
        cohort,
        affected_patients,
        "patient_id",
        hot_keys,
        spread_by="admission_id",
        how="left_anti",
    )
    return rebuilt.unionByName(unchanged)


def _find_affected_patients(
    raw: StayRecords, all_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return patients with a new line, plus every patient ever linked to a stay with a new line."""
    stay_ids = (
        parse_valid_rows(new_lines, table).select("admission_id")
        for table in (ADMISSION, *STAY_EVENT_TABLES)
    )
    admission_history = raw.admission.unionByName(
        parse_valid_rows(all_lines, ADMISSION), allowMissingColumns=True
    )
    affected_stays = admission_history.join(
        reduce(DataFrame.union, stay_ids).distinct(), "admission_id", "left_semi"
    )
    return (
        affected_stays.select("patient_id")
        .union(parse_valid_rows(new_lines, PATIENT).select("patient_id"))
        .distinct()
    )
