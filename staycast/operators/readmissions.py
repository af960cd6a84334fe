"""Derive readmissions by linking each stay to the same patient's earlier stays.

A patient's stays are ordered by admission time (nulls last), then by ID. A placeholder patient can account for
a large share of all stays. These ``hot`` keys, found by ``skew.find_hot_keys``, are split across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staycast.clinical import READMISSION_DAYS
from staycast.functions.durations import STAY_TIMES, hours_between
from staycast.functions.sql import derive_columns, exprs
from staycast.operators.skew import (
    lookup_join,
    previous_non_null,
    with_window_aggregates,
    sum_preceding,
)
from staycast.sources.scratch import checkpoint

TIMELINE_COLUMNS = ("admission_id", "patient_id", *STAY_TIMES)
GAP_COLUMNS = (
    "admission_id",
    "patient_id",
    "previous_admission_id",
    "gap_hours",
    "readmission_status",
)

_STAY_ORDER = ("admission_time IS NULL", "admission_time", "admission_id")


def with_readmission(
    stays: DataFrame, hot: Sequence[str], within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``previous_admission_id``, ``gap_hours`` since that stay's discharge and ``readmission_status``.

    The status is 1 if the gap is strictly less than ``within_days``, including overlapping stays, and 0
    otherwise. Stays with a null ``patient_id`` are dropped.
    """
    window_aggs = {"_last": previous_non_null("struct(admission_id, discharge_time)")}
    with_previous = with_window_aggregates(
        stays.filter("patient_id IS NOT NULL"),
        ["patient_id"],
        _STAY_ORDER,
        window_aggs,
        hot,
    )
    return derive_columns(
        with_previous.withColumn(
            "gap_hours", hours_between("_last.discharge_time", "admission_time")
        ),
        previous_admission_id="_last.admission_id",
        readmission_status=f"if(gap_hours < {24 * within_days}, 1, 0)",
    ).drop("_last")


def build_readmission_chains(
    stays: DataFrame, hot: Sequence[str], within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Link consecutive readmissions to their index admission in a fixed number of passes.

    Returns each stay with its chain's ``index_admission_id``, its 1-based ``chain_position``, and the
    chain's size (``chain_stays``) and latest discharge time (``chain_end``).
    """
    flagged = with_readmission(stays.selectExpr(*TIMELINE_COLUMNS), hot, within_days)
    with_chain_starts = derive_columns(
        flagged, start="if(readmission_status = 0, admission_id, NULL)"
    )
    window_aggs = {
        "last_start": previous_non_null("start"),
        "stay_no": sum_preceding("1"),
    }
    chain_members = checkpoint(
        with_window_aggregates(
            with_chain_starts, ["patient_id"], _STAY_ORDER, window_aggs, hot
        ).selectExpr(
            *TIMELINE_COLUMNS,
            "stay_no",
            "coalesce(start, last_start) AS index_admission_id",
        )
    )
    chains = chain_members.groupBy("index_admission_id").agg(
        *exprs(
            "min(stay_no) AS first_no",
            "count(*) AS chain_stays",
            "max(discharge_time) AS chain_end",
        )
    )
    return lookup_join(chain_members, chains, "index_admission_id", "inner").selectExpr(
        "admission_id",
        "patient_id",
        "index_admission_id",
        "stay_no - first_no + 1 AS chain_position",
        "chain_stays",
        "chain_end",
    )
