"""Match a patient's readings to stays by time range.

A stay's *window* runs from a few days before admission until discharge, inclusive. Readings have no
stay id, so each one matches every stay of the same patient whose window contains it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.clinical import READING_LOOKBACK_DAYS
from staycast.functions.sql import derive_columns, exprs
from staycast.operators.skew import (
    next_non_null,
    find_hot_keys,
    previous_non_null,
    with_window_aggregates,
    sum_preceding,
)

# Sort order for equal timestamps: window start, then reading, then window end.
_OPENS, _READING, _CLOSES = -1, 0, 1

# Week indices wrap at this value, which limits the exploded rows for a stay that ends in the year 9999.
_WEEK_CYCLE = 512


def find_hot_patients(admission: DataFrame, vital: DataFrame) -> list[str]:
    """Return the ids of patients with too many stays and readings for a single task."""
    return find_hot_keys(
        admission.select("patient_id").union(vital.select("patient_id")), "patient_id"
    )


def range_join_readings(
    stays: DataFrame, readings: DataFrame, lookback_days: int = READING_LOOKBACK_DAYS
) -> DataFrame:
    """Join each stay to the readings in its window, returning the stay columns followed by the reading columns.

    Stays are exploded to one row per week of their window and joined on patient and week. This reduces skew
    from patients with long histories, and compares each stay only with readings in the same week buckets.
    """
    first_week = _week_index_sql("_opens")
    last_week = (
        f"least({_week_index_sql('discharge_time')}, {first_week} + {_WEEK_CYCLE - 1})"
    )
    stay_weeks = derive_columns(
        _with_window_start(stays, lookback_days),
        _week=f"explode(sequence({first_week}, {last_week}))",
    )
    return (
        derive_columns(stay_weeks, _week=f"pmod(_week, {_WEEK_CYCLE})")
        .join(
            derive_columns(
                readings, _week=f"pmod({_week_index_sql('chartdate')}, {_WEEK_CYCLE})"
            ),
            ["patient_id", "_week"],
        )
        .filter(_in_window_sql("chartdate"))
        .drop("_opens", "_week")
    )


def aggregate_stay_windows(
    stays: DataFrame,
    readings: DataFrame,
    hot_patient_ids: Sequence[str],
    *,
    sums: Sequence[str] = (),
    earliest: Sequence[str] = (),
    latest: Sequence[str] = (),
    lookback_days: int = READING_LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate the readings in each stay's window without joining stays to readings.

    ``readings`` must have one row per patient and ``chartdate``; ``hot_patient_ids`` comes from
    ``find_hot_patients``. Returns the ``admission_id`` of each stay with a valid window, the totals of ``sums``,
    and the first or last non-null value of each column in ``earliest`` or ``latest``.

    Window boundaries are unioned with the readings and sorted by time. Each total is the running sum at the window
    end minus the running sum at its start. First and last values are those nearest each boundary inside the window.
    """
    needs_both_bounds = bool(sums or latest)
    stack_args = (
        f"2, _opens, {_OPENS}, discharge_time, {_CLOSES}"
        if needs_both_bounds
        else f"1, _opens, {_OPENS}"
    )
    boundaries = _with_window_start(stays, lookback_days).selectExpr(
        "patient_id",
        "admission_id",
        "_opens",
        "discharge_time",
        f"stack({stack_args}) AS (chartdate, _side)",
    )
    value_exprs = (f"{name} AS _own_{name}" for name in (*sums, *earliest, *latest))
    timeline = (
        readings.filter("patient_id IS NOT NULL AND chartdate IS NOT NULL")
        .selectExpr("patient_id", "chartdate", f"{_READING} AS _side", *value_exprs)
        .unionByName(boundaries, allowMissingColumns=True)
    )

    aggregates = {name: sum_preceding(f"_own_{name}") for name in sums}
    aggregates |= {
        name: next_non_null(_dated_value_sql(f"_own_{name}")) for name in earliest
    }
    aggregates |= {
        name: previous_non_null(_dated_value_sql(f"_own_{name}")) for name in latest
    }
    boundary_values = (
        with_window_aggregates(
            timeline,
            ["patient_id"],
            ["chartdate", "_side", "admission_id"],
            aggregates,
            hot_patient_ids,
        )
        .filter(f"_side != {_READING}")
        .selectExpr(
            "patient_id",
            "admission_id",
            *(f"_side * {name} AS {name}" for name in sums),
            *(_boundary_value_sql(name, _OPENS) for name in earliest),
            *(_boundary_value_sql(name, _CLOSES) for name in latest),
        )
    )
    if needs_both_bounds:
        boundary_values = boundary_values.groupBy("patient_id", "admission_id").agg(
            *exprs(*(f"sum({name}) AS {name}" for name in sums)),
            *exprs(*(f"max({name}) AS {name}" for name in (*earliest, *latest))),
        )
    return boundary_values.drop("patient_id")


def _with_window_start(stays: DataFrame, lookback_days: int) -> DataFrame:
    """Add the window start as ``_opens`` and keep the stays with a patient id and a valid window."""
    stay_windows = stays.selectExpr(
        "*", f"admission_time - INTERVAL '{lookback_days:d}' DAY AS _opens"
    )
    return stay_windows.filter("patient_id IS NOT NULL AND _opens <= discharge_time")


def _in_window_sql(time_col: str) -> str:
    return f"{time_col} >= _opens AND {time_col} <= discharge_time"


def _week_index_sql(time_col: str) -> str:
    return f"unix_date(date({time_col})) DIV 7"


def _dated_value_sql(value_col: str) -> str:
    return f"if({value_col} IS NULL, NULL, struct(chartdate, {value_col} AS value))"


def _boundary_value_sql(name: str, boundary: int) -> str:
    """Build SQL that selects the value found at the given boundary if its timestamp is within the window."""
    return f"if(_side = {boundary} AND {_in_window_sql(f'{name}.chartdate')}, {name}.value, NULL) AS {name}"
