"""Tests for the physical query plans that most affect performance on large tables."""

import re

import pytest

from staycast.operators import cohorts
from staycast.plans import preparation, readings, stays
from staycast.sources.records import read_stay_records
from tests.support import get_physical_plan, new_session_with_conf


@pytest.fixture(scope="module")
def session(spark):
    return new_session_with_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        },
    )


def get_scanned_columns(plan: str, table: str) -> list[list[str]]:
    """Return the columns read by each scan of the table."""
    schemas = re.findall(
        rf"/{table}\.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: struct<(.*)>", plan
    )
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Arguments: hashpartitioning\((\w+)", plan))


def test_event_tables_are_scanned_once_with_column_pruning(session, sample_dir):
    plan = get_physical_plan(
        cohorts.base_cohort(read_stay_records(session, sample_dir))
    )
    assert get_scanned_columns(plan, "emar") == [
        ["admission_id", "chart_time", "event_txt", "scheduletime", "storetime"]
    ]
    assert (
        get_scanned_columns(plan, "diagnoses_icd")
        == get_scanned_columns(plan, "procedures_icd")
        == [["admission_id"]]
    )
    assert get_scanned_columns(plan, "drg_code") == [
        ["admission_id", "drg_severity", "drg_mortality"]
    ]
    assert "Broadcast" not in plan


def test_readmission_shares_shuffle_with_patient_join(session, sample_dir):
    plan = get_physical_plan(
        cohorts.build_stay_features(read_stay_records(session, sample_dir), hot=[])
    )
    assert get_shuffle_keys(plan) == ["admission_id"] * 8 + ["patient_id"] * 2


def test_category_counts_do_not_scan_large_tables(session, sample_dir):
    plan = get_physical_plan(preparation.category_counts(session, sample_dir))
    assert get_scanned_columns(plan, "service")
    assert (
        get_scanned_columns(plan, "emar")
        == get_scanned_columns(plan, "diagnoses_icd")
        == get_scanned_columns(plan, "vital")
        == []
    )


def test_filters_are_pushed_down_to_file_scans(session, sample_dir):
    assert "EqualTo(result_name,Blood Pressure)" in get_physical_plan(
        readings.blood_pressure_panels(session, sample_dir)
    )
    assert "EqualTo(icd_version,9)" in get_physical_plan(
        stays.primary_procedure_categories(session, sample_dir)
    )
