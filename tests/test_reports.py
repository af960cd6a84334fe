"""Tests that compare reports on eight synthetic hospital stays with hand-calculated values."""

import math
from datetime import date
from functools import partial

import pytest

from staycast.jobs import JOBS
from tests.support import at, run_jobs, write_input

# admission_id -> (patient_id, admission day, discharge day, admission_type, previous_service of each service record).
# All days are in January 2016.
STAYS = {
    "first": ("ann", 1, 2, "URGENT", [None]),
    "again": ("ann", 3, 6, "URGENT", [None, None]),
    "planned": ("bo", 1, 3, "ELECTIVE", [None, "MED"]),
    "negative": ("bo", 5, 4, "URGENT", [None]),
    "unserved": ("bo", None, None, None, []),
    "lone": (None, None, None, None, ["MED"]),
    "moved": ("bo", None, None, None, ["MED", ""]),
    "stranger": ("nobody", 2, 6, "ELECTIVE", [None]),
}
DOSE_COLUMNS = ("patient_id", "admission_id", "medication", "event_txt")
DOSES = [
    ("ann", "first", "x", "Administered"),
    ("ann", "first", "x", "Administered"),
    ("bo", "again", "x", "Started"),
    ("ann", "again", "y", "Not Given"),
    ("nobody", "absent", "y", "Started"),
    (None, None, "y", "Started"),
]

EXPECTED_STDDEV = math.sqrt(720)
EXPECTED = {
    "orphan_rows_audit": [
        ("admission", 8, 1, 1, None, None, None),
        ("diagnoses_icd", 0, 0, 0, 0, 0, 0),
        ("drg_code", 0, 0, 0, 0, 0, 0),
        ("emar", 6, 1, 1, 1, 1, 1),
        ("procedures_icd", 0, 0, 0, 0, 0, 0),
        ("service", 10, 1, 1, 0, 0, 0),
        ("vital", 2, 1, 0, None, None, None),
    ],
    "cohort_attrition": [
        (1, "negative_stay", 1, 7),
        (2, "no_service", 1, 6),
        (3, "lone_transfer", 1, 5),
        (4, "no_first_service", 1, 4),
        (5, "no_patient", 1, 3),
    ],
    "service_record_audit": [
        ("again", 2, 2, "several_first_services"),
        ("lone", 1, 0, "lone_transfer"),
        ("moved", 2, 0, "no_first_service"),
        ("unserved", 0, 0, "no_service"),
    ],
    "readmission_rates": [(date(2016, 1, 1), "(missing)", 4, 1, 0.25)],
    "stay_length_by_case_mix": [
        ("ELECTIVE", 0, 2, 144, 72, 24 * math.sqrt(2), 96),
        ("URGENT", 0, 2, 96, 48, 24 * math.sqrt(2), 72),
    ],
    "case_mix_prediction_errors": [
        (2016, 4, 60, EXPECTED_STDDEV, 24, 0.2, 1 - 24 / EXPECTED_STDDEV)
    ],
    "medication_stay_length": [("x", 3, 2, 48, 24 * math.sqrt(2))],
    "daily_census": [
        (date(2016, 1, 1), 2, 0, 2, 48),
        (date(2016, 1, 2), 1, 1, 2, 48),
        (date(2016, 1, 3), 1, 1, 2, 48),
        (date(2016, 1, 4), 0, 0, 2, 48),
        (date(2016, 1, 5), 0, 0, 2, 48),
        (date(2016, 1, 6), 0, 2, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[dict]]:
    tables = {
        "admission": [],
        "service": [],
        "patient": [{"patient_id": "ann"}, {"patient_id": "bo"}],
        "emar": [dict(zip(DOSE_COLUMNS, dose, strict=True)) for dose in DOSES],
        "vital": [{"patient_id": "ann"}, {}],
    }
    for admission_id, (
        patient_id,
        start_day,
        end_day,
        admission_type,
        previous_services,
    ) in STAYS.items():
        ids = {"admission_id": admission_id, "patient_id": patient_id}
        timestamps = (
            {
                "admission_time": at(f"2016-01-0{start_day}"),
                "discharge_time": at(f"2016-01-0{end_day}"),
            }
            if start_day
            else {}
        )
        tables["admission"].append(
            ids | timestamps | {"admission_type": admission_type}
        )
        tables["service"] += (
            ids | {"previous_service": previous} for previous in previous_services
        )
    data_dir = write_input(tmp_path_factory.mktemp("reports"), tables)
    return run_jobs(
        spark, {name: partial(JOBS[name], spark, data_dir) for name in EXPECTED}
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_values(results, name):
    assert sorted(tuple(row.values()) for row in results[name]) == [
        pytest.approx(row) for row in EXPECTED[name]
    ]
