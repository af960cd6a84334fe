"""Parse numeric values from readings stored as text."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from staycast.functions.text import DECIMAL_PATTERN, full_match

ParseErrorMode = Literal["null", "error"]

_PADDED_NUMBER = f" *{DECIMAL_PATTERN} *"


def is_number(text: str) -> Column:
    """Check whether the text is a plain decimal number, ignoring leading and trailing spaces."""
    return full_match(expr(text), _PADDED_NUMBER)


def is_blood_pressure(text: str) -> Column:
    """Check whether the text is exactly two numbers separated by a slash."""
    return full_match(expr(text), f"{_PADDED_NUMBER}/{_PADDED_NUMBER}")


def parse_number(text: str, on_bad: ParseErrorMode = "null") -> Column:
    """Parse the text as a double. Invalid input returns null, or fails the job with ``on_bad="error"``."""
    if on_bad not in ("null", "error"):
        raise ValueError(f"on_bad must be 'null' or 'error', not {on_bad!r}")
    parsed = when(is_number(text), expr(f"double({text})"))
    if on_bad == "null":
        return parsed
    return parsed.when(
        expr(f"{text} IS NOT NULL"), expr(f"raise_error('not a number: ' || {text})")
    )


def parse_blood_pressure(
    text: str, on_bad: ParseErrorMode = "null"
) -> tuple[Column, Column]:
    """Parse systolic and diastolic pressure independently from text such as ``120/80``."""
    systolic, diastolic = (
        parse_number(f"split_part({text}, '/', {part_num})", on_bad)
        for part_num in (1, 2)
    )
    return systolic, diastolic


def mean_arterial_pressure(sbp: str, dbp: str) -> Column:
    """Compute ``(sbp + 2 * dbp) / 3`` to two decimal places, rounding ties away from zero.

    Integer inputs never produce a tie, so doubles are sufficient. Other inputs use decimals to round ties exactly.
    """
    double_expr = f"rint(({sbp} + 2 * {dbp}) * 100 / 3) / 100"
    decimal_expr = f"round((try_cast({sbp} AS decimal(27, 12)) + 2 * try_cast({dbp} AS decimal(27, 12))) / 3, 2)"
    has_fraction = f"{sbp} != rint({sbp}) OR {dbp} != rint({dbp})"
    return expr(
        f"coalesce(if({has_fraction}, double({decimal_expr}), NULL), {double_expr})"
    )
