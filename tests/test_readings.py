from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from staycast.clinical import BLOOD_PRESSURE, BMI, HEIGHT, WEIGHT
from staycast.functions.sql import derive_columns
from staycast.operators import readings
from staycast.operators.bands import range_join_readings, aggregate_stay_windows
from staycast.sources.schemas import ADMISSION, VITAL
from staycast.sources.small import create_local_df
from tests.support import at, column, frame, collect_dicts


def visit(spark, *measurements: tuple[str, str]):
    rows = (
        {
            "patient_id": "p",
            "chartdate": at("2016-01-01"),
            "result_name": name,
            "result_value": value,
        }
        for name, value in measurements
    )
    return frame(spark, VITAL, rows)


@pytest.mark.parametrize(("compare", "weight"), [("text", 99.5), ("numeric", 101)])
def test_max_weight_depends_on_comparison_mode(spark, compare, weight):
    vitals_df = visit(
        spark, (BMI, "24.6"), (HEIGHT, "68"), (WEIGHT, "99.5"), (WEIGHT, "101")
    )
    assert column(readings.pivot_vitals(vitals_df, compare), "weight") == [weight]


def test_panel_requires_bmi_height_and_weight(spark):
    assert readings.pivot_vitals(
        visit(spark, (BMI, "24.6"), (HEIGHT, "."), (WEIGHT, "150"))
    ).isEmpty()


def test_panel_with_unparseable_value_is_kept_and_reported(spark):
    panels_df = readings.pivot_vitals(
        visit(spark, (BMI, "24.6"), (HEIGHT, "tall"), (HEIGHT, "68"), (WEIGHT, "150"))
    )
    assert readings.count_unparseable_vitals(panels_df).first() == (1, 0, 0, 0, 1)


def test_systolic_and_diastolic_can_come_from_different_readings(spark):
    vitals_df = visit(
        spark,
        (BLOOD_PRESSURE, "120/70"),
        (BLOOD_PRESSURE, "110/80"),
        (BLOOD_PRESSURE, "90"),
    )
    panel = readings.pivot_blood_pressure(vitals_df).first()
    assert (panel.readings, panel.sbp, panel.dbp, panel.map) == (3, 120, 80, 93.33)
    assert readings.count_unparseable_pressures(vitals_df).first() == (3, 1)
    with pytest.raises(PySparkException, match="not a number"):
        readings.pivot_blood_pressure(vitals_df, on_bad="error").collect()


class TestBands:
    @pytest.fixture
    def stays(self, spark):
        stay = {
            "patient_id": "p",
            "admission_time": at("2016-01-10"),
            "discharge_time": at("2016-02-01"),
        }
        rows = [
            stay | {"admission_id": "dated"},
            stay | {"admission_id": "open", "discharge_time": None},
        ]
        return frame(spark, ADMISSION, rows)

    @pytest.fixture
    def values(self, spark):
        start = at("2016-01-08")
        end = at("2016-02-01")
        epsilon = timedelta(microseconds=1)
        boundary_rows = [
            ("p", start - epsilon, 1),
            ("p", start, 2),
            ("p", end, 4),
            ("p", end + epsilon, 8),
        ]
        unmatched_rows = [("q", start, 16), (None, start, 32), ("p", None, 64)]
        return create_local_df(
            spark,
            boundary_rows + unmatched_rows,
            "patient_id string, chartdate timestamp_ntz, value int",
        )

    def test_range_join_bounds_are_inclusive(self, stays, values):
        assert sorted(column(range_join_readings(stays, values), "value")) == [2, 4]

    def test_lookback_is_configurable(self, stays, values):
        assert column(range_join_readings(stays, values, lookback_days=0), "value") == [
            4
        ]

    def test_stay_with_far_future_discharge_matches_each_reading_once(
        self, spark, stays
    ):
        rows = [("p", at(f"{year}-06-01"), year) for year in range(2000, 9999, 7)]
        readings_df = create_local_df(
            spark, rows, "patient_id string, chartdate timestamp_ntz, value int"
        )
        long_stay_df = derive_columns(
            stays.filter("admission_id = 'open'"),
            discharge_time="timestamp_ntz'9999-12-31'",
        )
        assert sorted(
            column(range_join_readings(long_stay_df, readings_df), "value")
        ) == list(range(2021, 9999, 7))

    @pytest.mark.parametrize("hot", [[], ["p"]])
    def test_window_aggregation_covers_same_readings_as_range_join(
        self, stays, values, hot
    ):
        readings_df = values.selectExpr("*", "value AS first", "value AS last")
        summary_df = aggregate_stay_windows(
            stays, readings_df, hot, sums=["value"], earliest=["first"], latest=["last"]
        )
        assert collect_dicts(summary_df) == [
            {"admission_id": "dated", "value": 6, "first": 2, "last": 4}
        ]
