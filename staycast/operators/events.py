"""Per-stay features from the event tables.

Events are aggregated to one row per stay before any join. Partial aggregation prevents skew: a stay
with a large share of all events shuffles no more data than any other.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staycast.clinical import ADMINISTERED_STATUSES
from staycast.functions.durations import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from staycast.functions.sql import derive_columns, exprs, is_in
from staycast.operators.skew import lookup_join

MissingScores = Literal["zero", "drop"]

MEDICATION_COUNTS = ("medications_ordered", "medications_given")
MEDICATION_TIMES = (
    "medication_delays_seconds",
    "medication_duration_seconds",
    "medication_delays_hours",
    "medication_duration_hours",
)
DRG_SCORES = ("drg_severity", "drg_mortality")


def is_given(statuses: Sequence[str] = ADMINISTERED_STATUSES) -> Column:
    """Return whether a medication event's status indicates that the dose was administered."""
    return expr(is_in("event_txt", statuses))


def enrich_medication_events(
    emar: DataFrame, statuses: Sequence[str] = ADMINISTERED_STATUSES
) -> DataFrame:
    """Add a ``given`` flag and two signed durations in microseconds.

    ``delay`` runs from the scheduled time to the charted time; negative means early. ``recording`` runs
    from the charted time to the stored time; negative means a data entry error.
    """
    return emar.withColumns(
        {
            "given": is_given(statuses),
            "delay": micros_between("scheduletime", "chart_time"),
            "recording": micros_between("chart_time", "storetime"),
        }
    )


def count_per_stay(events: DataFrame, name: str) -> DataFrame:
    """Count the rows per stay, as column ``name``."""
    return events.groupBy("admission_id").agg(expr(f"count(*) AS {name}"))


def aggregate_medication_totals(
    emar: DataFrame, statuses: Sequence[str] = ADMINISTERED_STATUSES
) -> DataFrame:
    """Aggregate medication counts, times and ``last_chart_time`` per stay in one pass. Supports streaming.

    Delays are signed, so early doses offset late ones. Only positive recording times are summed.
    """
    total_delay = "coalesce(sum(delay), 0)"
    total_recording = "sum(greatest(recording, 0))"
    agg_exprs = exprs(
        "count(*) AS medications_ordered",
        "count_if(given) AS medications_given",
        f"{total_delay} / {MICROS_PER_SECOND} AS medication_delays_seconds",
        f"{total_recording} / {MICROS_PER_SECOND} AS medication_duration_seconds",
        f"{total_delay} / {MICROS_PER_HOUR} AS medication_delays_hours",
        f"{total_recording} / {MICROS_PER_HOUR} AS medication_duration_hours",
        "max(chart_time) AS last_chart_time",
    )
    stay_events = enrich_medication_events(emar, statuses).filter(
        "admission_id IS NOT NULL"
    )
    return stay_events.groupBy("admission_id").agg(*agg_exprs)


def attach_totals(stays: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join per-stay totals. Numeric totals default to zero for stays without events."""
    total_columns = [
        name for table in totals for name in table.columns if name != "admission_id"
    ]
    for table in totals:
        stays = stays.join(table, "admission_id", "left")
    return stays.fillna(0, total_columns)


def attach_event_totals(
    stays: DataFrame, procedures: DataFrame, diagnoses: DataFrame, emar: DataFrame
) -> DataFrame:
    """Add ``procedure_count``, ``diagnoses_count`` and the medication totals."""
    return attach_totals(
        stays,
        count_per_stay(procedures, "procedure_count"),
        count_per_stay(diagnoses, "diagnoses_count"),
        aggregate_medication_totals(emar),
    )


def aggregate_signed_times(
    stays: DataFrame, emar: DataFrame, duration_column: Literal["delay", "recording"]
) -> DataFrame:
    """Compute ``events``, ``timed_events``, ``negative_events`` and ``total_seconds`` per stay with events.

    The total is the signed sum of a duration from ``enrich_medication_events``, or null if no event has it.
    """
    agg_exprs = exprs(
        "count(*) AS events",
        f"count({duration_column}) AS timed_events",
        f"count_if({duration_column} < 0) AS negative_events",
        f"sum({duration_column}) / {MICROS_PER_SECOND} AS total_seconds",
    )
    totals = enrich_medication_events(emar).groupBy("admission_id").agg(*agg_exprs)
    return totals.join(stays, "admission_id", "left_semi")


def refresh_medication_counts(cohort: DataFrame, totals: DataFrame) -> DataFrame:
    """Overwrite a cohort's medication counts from ``totals``. Unmatched rows keep their values."""
    new_counts = totals.selectExpr(
        "admission_id", *(f"{name} AS _new_{name}" for name in MEDICATION_COUNTS)
    )
    update_exprs = {
        name: f"coalesce(_new_{name}, {name})" for name in MEDICATION_COUNTS
    }
    joined = lookup_join(cohort, new_counts, "admission_id")
    return derive_columns(joined, **update_exprs).selectExpr(*cohort.columns)


def compare_deduplicated_medication_counts(emar: DataFrame) -> DataFrame:
    """Compute per-stay medication counts before and after deduplicating events.

    Rows of a stay that share an ``emar_id`` are duplicates; the one with the earliest ``storetime`` is kept.
    Each row with a null id counts as a separate event.
    """
    event_aggs = exprs(
        "count(*) AS entries",
        "count_if(given) AS given_entries",
        "min(struct(storetime IS NULL, storetime, event_txt IS NULL, event_txt)).event_txt AS event_txt",
    )
    stay_aggs = exprs(
        "sum(entries) AS medications_ordered",
        "sum(given_entries) AS medications_given",
        "sum(if(emar_id IS NULL, entries, 1)) AS ordered_once",
        "sum(CASE WHEN emar_id IS NULL THEN given_entries WHEN first_given THEN 1 ELSE 0 END) AS given_once",
    )
    return (
        enrich_medication_events(emar)
        .filter("admission_id IS NOT NULL")
        .groupBy("emar_id", "admission_id")
        .agg(*event_aggs)
        .withColumn("first_given", is_given())
        .groupBy("admission_id")
        .agg(*stay_aggs)
    )


def filter_primary_procedures(procedures: DataFrame) -> DataFrame:
    """Return the primary (first-listed) ICD-9 procedures."""
    return procedures.filter("icd_version = '9' AND seq_num = '1'")


def attach_drg(
    stays: DataFrame, drg_code: DataFrame, missing: MissingScores = "zero"
) -> DataFrame:
    """Set both DRG scores from each stay's billing record with the highest (severity, mortality).

    ``drg_rows`` counts the stay's records and ``defaulted`` flags a missing score. Missing scores default
    to zero, or with ``missing="drop"`` the stay is dropped. Existing score columns are overwritten.
    """
    if missing not in ("zero", "drop"):
        raise ValueError(f"missing must be 'zero' or 'drop', not {missing!r}")
    billing = drg_code.groupBy("admission_id").agg(
        *exprs(
            "count(*) AS _records",
            "max(struct(drg_severity, drg_mortality)) AS _gravest",
        )
    )
    scored = derive_columns(
        stays.join(billing, "admission_id", "left"),
        drg_rows="coalesce(_records, 0)",
        drg_severity="coalesce(_gravest.drg_severity, 0)",
        drg_mortality="coalesce(_gravest.drg_mortality, 0)",
        defaulted="_gravest.drg_severity IS NULL OR _gravest.drg_mortality IS NULL",
    ).drop("_records", "_gravest")
    return scored if missing == "zero" else scored.filter("NOT defaulted")


def with_peak_severity(stays: DataFrame, drg_code: DataFrame) -> DataFrame:
    """Add each stay's maximum ``drg_severity``, or zero if it has none."""
    max_severity = drg_code.groupBy("admission_id").agg(
        expr("max(drg_severity) AS drg_severity")
    )
    return attach_totals(stays, max_severity)
