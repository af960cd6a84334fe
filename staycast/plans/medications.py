"""Medication event analysis: timing, data entry errors and relationship to length of stay."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.durations import MICROS_PER_MINUTE
from staycast.functions.sql import exprs
from staycast.operators import events, regimens
from staycast.operators.cleaning import get_completed_stays
from staycast.operators.profiling import approx_quantiles
from staycast.sources.records import read_table
from staycast.sources.schemas import ADMISSION, EMAR
from staycast.sources.scratch import stage


def medication_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohorts' two medication timing features per admission, in seconds and hours.

    Delay is the total lag from scheduled time to event time. Duration is the total lag from event time to
    recording time, excluding events recorded before they occurred. Both are zero if no events qualify.
    """
    totals = events.aggregate_medication_totals(read_table(spark, data_dir, EMAR))
    stays = events.attach_totals(read_table(spark, data_dir, ADMISSION), totals)
    return stays.select("admission_id", *events.MEDICATION_TIMES)


def medication_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's net delay relative to its medication schedule.

    Returns one row per admission with events. Early doses offset late ones in ``delay_seconds``, which is null
    if no event has both timestamps.
    """
    stays = read_table(spark, data_dir, ADMISSION)
    emar = read_table(spark, data_dir, EMAR)
    totals = events.aggregate_signed_times(stays, emar, "delay")
    return totals.withColumnsRenamed(
        {"negative_events": "early_events", "total_seconds": "delay_seconds"}
    )


def negative_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays with a negative total recording duration.

    An event cannot be recorded before it occurs, so a negative total indicates a clock error or doses that
    were entered in advance.
    """
    stays = read_table(spark, data_dir, ADMISSION)
    emar = read_table(spark, data_dir, EMAR)
    return (
        events.aggregate_signed_times(stays, emar, "recording")
        .filter("total_seconds < 0")
        .drop("events")
    )


def repeated_medication_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate entries inflate the medication counts.

    Returns one row per stay with a duplicate ``emar_id``, with both the raw counts used by the cohorts and the
    deduplicated counts.
    """
    counts = events.compare_deduplicated_medication_counts(
        read_table(spark, data_dir, EMAR)
    )
    return counts.filter("medications_ordered > ordered_once")


def approx_medication_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of delay per medication, in minutes.

    Individual entries can be days off schedule, which would distort a mean. The percentiles use a quantile
    sketch, so a very common medication costs no more than a rare one.
    """
    complete_events = read_table(spark, data_dir, EMAR).dropna(
        subset=["medication", "chart_time", "scheduletime"]
    )
    delays = events.enrich_medication_events(complete_events).selectExpr(
        "medication", f"delay / {MICROS_PER_MINUTE} AS minutes"
    )
    return approx_quantiles(delays, "medication", "minutes", (5, 50, 95), "events")


def medication_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay by administered medication.

    Returns one row per medication, with its dose count, the number of completed stays that received it, and the
    mean and standard deviation of their length. Each stay is counted once regardless of its number of doses.
    """
    agg_exprs = exprs(
        "sum(doses) AS doses",
        "count(*) AS stays",
        "avg(hours) AS mean_hours",
        "stddev_samp(hours) AS std_hours",
    )
    return (
        _load_administered_medications(spark, data_dir)
        .groupBy("medication")
        .agg(*agg_exprs)
    )


def medication_pair_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find medication pairs that co-occur in at least three completed stays.

    Returns one row per pair, with the stay count and mean length of stay. A ``lift`` above 1 means that the
    pair co-occurs more often than expected by chance.
    """
    return regimens.find_frequent_medication_pairs(
        stage(_load_administered_medications(spark, data_dir).drop("doses"))
    )


def _load_administered_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = get_completed_stays(read_table(spark, data_dir, ADMISSION)).select(
        "admission_id", "hours"
    )
    return regimens.get_administered_medications(
        stays, read_table(spark, data_dir, EMAR)
    )
