"""Durations between wall-clock timestamps. Days are always 24 hours, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

STAY_TIMES = ("admission_time", "discharge_time")


def micros_between(start: str, end: str) -> Column:
    """Return the signed duration in microseconds as an integer-valued double, suitable for summing.

    Sums are exact up to 285 years, so offsetting values cancel regardless of order. Larger sums lose
    precision, whereas a sum of intervals or integers would overflow on a hot key.
    """
    return expr(f"double({_micros_between_sql(start, end)})")


def seconds_between(start: str, end: str) -> Column:
    """Return the signed duration in fractional seconds."""
    return expr(f"{_micros_between_sql(start, end)} / {MICROS_PER_SECOND}")


def hours_between(start: str, end: str) -> Column:
    """Return the signed duration in hours, without rounding."""
    return expr(f"{_micros_between_sql(start, end)} / {MICROS_PER_HOUR}")


def duration_hours(start: str, end: str) -> Column:
    """Compute the length-of-stay label in hours to four decimal places, after truncating to whole minutes."""
    minutes = f"cast({_micros_between_sql(start, end)} DIV {MICROS_PER_MINUTE} AS decimal(12, 0))"
    return expr(f"cast({minutes} / 60 AS decimal(18, 4))")


def _micros_between_sql(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"
