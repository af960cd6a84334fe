"""Tests for stay-level business rules, using cases small enough to verify manually."""

from datetime import timedelta

import pytest

from staycast.operators import cleaning, events, occupancy
from staycast.operators.readmissions import build_readmission_chains, with_readmission
from staycast.sources.schemas import ADMISSION, DRG_CODE, EMAR, SERVICE
from tests.support import at, column, frame

START = at("2016-01-01 10:00")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def stay(
    name: str,
    begins: timedelta | None = 0 * HOUR,
    ends: timedelta | None = HOUR,
    patient: str | None = "p",
):
    timestamps = (
        None if offset is None else START + offset for offset in (begins, ends)
    )
    return dict(zip(ADMISSION.columns, (name, patient, *timestamps), strict=False))


def collect_by_stay(df, *columns: str) -> dict:
    return {
        row.admission_id: tuple(row[name] for name in columns) for row in df.collect()
    }


def test_drop_negative_stays_keeps_zero_length_and_open_stays(spark):
    stays = [
        stay("negative", ends=-HOUR),
        stay("instant", ends=0 * HOUR),
        stay("open", ends=None),
    ]
    assert column(
        cleaning.drop_negative_stays(frame(spark, ADMISSION, stays)), "admission_id"
    ) == ["instant", "open"]


def test_clean_admissions_requires_initial_service_or_multiple_transfers(spark):
    previous_services = {
        "none": [],
        "lone": ["MED"],
        "blank": [""],
        "first": [None],
        "transfers": ["MED", "MED"],
    }
    service_rows = [
        {"admission_id": name, "previous_service": service}
        for name, services in previous_services.items()
        for service in services
    ]
    clean_df = cleaning.clean_admissions(
        frame(spark, ADMISSION, map(stay, previous_services)),
        frame(spark, SERVICE, service_rows),
    )
    assert sorted(column(clean_df, "admission_id")) == ["first", "transfers"]


@pytest.fixture
def history(spark):
    stays = [
        stay("first", 0 * DAY, DAY),
        stay("just within", 31 * DAY - timedelta(microseconds=1), 32 * DAY),
        stay("exactly 30 days", 62 * DAY, 200 * DAY),
        stay("overlap", 63 * DAY, 64 * DAY),
        stay("after the short one", 100 * DAY, None),
        stay("after an open one", 101 * DAY, 102 * DAY),
        stay("undated", None, 103 * DAY),
        stay("nobody's", patient=None),
    ]
    return frame(spark, ADMISSION, stays)


@pytest.mark.parametrize("hot", [[], ["p"]])
def test_readmission_uses_immediately_preceding_stay(history, hot):
    assert collect_by_stay(
        with_readmission(history, hot), "previous_admission_id", "readmission_status"
    ) == {
        "first": (None, 0),
        "just within": ("first", 1),
        "exactly 30 days": ("just within", 0),
        "overlap": ("exactly 30 days", 1),
        "after the short one": ("overlap", 0),
        "after an open one": ("after the short one", 0),
        "undated": ("after an open one", 0),
    }


def test_readmission_chain_with_tied_timestamps_spans_partitions(spark):
    stays_df = frame(
        spark, ADMISSION, [stay(f"stay-{number:04d}") for number in range(1, 2_001)]
    )
    chains_by_stay = collect_by_stay(
        build_readmission_chains(stays_df, hot=["p"]),
        "index_admission_id",
        "chain_position",
        "chain_stays",
    )
    assert chains_by_stay == {
        f"stay-{number:04d}": ("stay-0001", number, 2_000) for number in range(1, 2_001)
    }


def make_dose(status: str | None, *times: str) -> dict:
    columns = ("scheduletime", "chart_time", "storetime")
    timestamps = {
        name: at(f"2016-01-01 {time}")
        for name, time in zip(columns, times, strict=False)
    }
    return {"admission_id": "a", "event_txt": status, **timestamps}


def test_medication_totals_sum_signed_delays_and_exclude_entry_errors(spark):
    doses = [
        make_dose("Administered", "10:00", "10:30", "10:40"),
        make_dose("Not Given", "12:00", "11:15", "11:00"),
        make_dose(None),
    ]
    stays_df = frame(spark, ADMISSION, [stay("a"), stay("b")])
    emar_df = frame(spark, EMAR, doses)
    totals_df = events.attach_totals(
        stays_df, events.aggregate_medication_totals(emar_df)
    )
    assert collect_by_stay(
        totals_df, *events.MEDICATION_COUNTS, *events.MEDICATION_TIMES
    ) == {
        "a": (3, 1, -900, 600, -0.25, 1 / 6),
        "b": (0, 0, 0, 0, 0, 0),
    }
    assert collect_by_stay(
        events.aggregate_signed_times(stays_df, emar_df, "recording"), "total_seconds"
    ) == {"a": (-300,)}


def test_large_medication_totals_do_not_overflow(spark):
    extreme_delay_row = {
        "admission_id": "a",
        "scheduletime": at("0001-01-01"),
        "chart_time": at("9001-01-01"),
    }
    totals_df = events.aggregate_medication_totals(
        frame(spark, EMAR, [extreme_delay_row] * 100)
    )
    expected = 100 * (
        (extreme_delay_row["chart_time"] - extreme_delay_row["scheduletime"]) / HOUR
    )
    assert column(totals_df, "medication_delays_hours") == [pytest.approx(expected)]


def test_drg_scores_come_from_highest_severity_record(spark):
    scores = {
        "whole": [(None, None), (2, 4), (3, 1)],
        "partial": [(3, None), (2, 4)],
        "zero": [(0, 0)],
        "none": [],
    }
    drg_rows = [
        {"admission_id": name, "drg_severity": severity, "drg_mortality": mortality}
        for name, pairs in scores.items()
        for severity, mortality in pairs
    ]
    stays_df = frame(spark, ADMISSION, map(stay, scores))
    drg_df = frame(spark, DRG_CODE, drg_rows)
    assert collect_by_stay(
        events.attach_drg(stays_df, drg_df), *events.DRG_SCORES, "defaulted"
    ) == {
        "whole": (3, 1, False),
        "partial": (3, 0, True),
        "zero": (0, 0, False),
        "none": (0, 0, True),
    }
    assert sorted(
        column(events.attach_drg(stays_df, drg_df, "drop"), "admission_id")
    ) == ["whole", "zero"]


def test_congestion_includes_simultaneous_admissions_and_excludes_discharges(spark):
    stays = [
        stay("leaves", -DAY, 0 * HOUR),
        stay("one"),
        stay("other"),
        stay("instant", ends=0 * HOUR),
    ]
    congestion_df = occupancy.congestion_at_admission(frame(spark, ADMISSION, stays))
    assert collect_by_stay(congestion_df, *occupancy.CONGESTION_COLUMNS) == {
        "leaves": (0, 0),
        "one": (1, 2),
        "other": (1, 2),
        "instant": (2, 2),
    }


def test_daily_census_includes_days_without_events(spark):
    census_df = occupancy.daily_census(
        frame(spark, ADMISSION, [stay("a", ends=2 * DAY), stay("b", 4 * DAY, 4 * DAY)])
    )
    daily_metrics = [tuple(row)[1:] for row in sorted(census_df.collect())]
    assert daily_metrics == [
        (1, 0, 1, 14),
        (0, 0, 1, 24),
        (0, 1, 0, 10),
        (0, 0, 0, 0),
        (1, 1, 0, 0),
    ]
