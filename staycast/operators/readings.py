"""Pivot long-format text readings into *panels*: one row of numeric values per patient and reading time.

The pivots are plain aggregations, so they work on both streaming and batch DataFrames.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from staycast.clinical import (
    BLOOD_PRESSURE,
    BMI,
    BODY_MEASURES,
    HEIGHT,
    NOT_MEASURED,
    WEIGHT,
)
from staycast.functions.readings import (
    ParseErrorMode,
    is_number,
    is_blood_pressure,
    mean_arterial_pressure,
    parse_blood_pressure,
    parse_number,
)
from staycast.functions.sql import case_when, exprs, is_in, literal

Comparison = Literal["text", "numeric"]

PANEL_KEY = ("patient_id", "chartdate")
PRESSURE_COLUMNS = ("sbp", "dbp", "map")

# Maps each body measurement column to its source measure and aggregate function.
_BODY_AGGREGATIONS = {
    "max_bmi": (BMI, "max"),
    "min_bmi": (BMI, "min"),
    "weight": (WEIGHT, "max"),
    "height": (HEIGHT, "max"),
}
BODY_COLUMNS = tuple(_BODY_AGGREGATIONS)

_IS_MEASURED = f"result_value != {literal(NOT_MEASURED)}"


def is_measure(measure: str) -> str:
    """Return a SQL predicate that matches readings of ``measure``."""
    return f"result_name = {literal(measure)}"


def filter_valid_readings(vital: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep readings of ``measures`` that have a patient, a time and a value other than "not measured"."""
    has_panel_key = "patient_id IS NOT NULL AND chartdate IS NOT NULL"
    return vital.filter(
        f"{is_in('result_name', measures)} AND {_IS_MEASURED} AND {has_panel_key}"
    )


def body_aggregates(
    comparison: Comparison = "text", on_bad: ParseErrorMode = "null"
) -> dict[str, Column]:
    """Build the aggregate expressions for a panel's BMI, weight and height columns.

    The cohort definitions use ``text``, which takes the lexicographic min or max (``99.5`` sorts after ``101``)
    and then parses it. ``numeric`` is the corrected variant, which parses the values before aggregating.
    """
    if comparison not in ("text", "numeric"):
        raise ValueError(f"compare must be 'text' or 'numeric', not {comparison!r}")
    aggregates = {}
    for name, (measure, agg_func) in _BODY_AGGREGATIONS.items():
        if comparison == "text":
            aggregates[name] = parse_number(
                f"{agg_func}({_measure_value_sql(measure)})", on_bad
            )
        else:
            aggregates[name] = call_function(
                agg_func, parse_number(_measure_value_sql(measure), on_bad)
            )
    return aggregates


def pressure_aggregates(on_bad: ParseErrorMode = "null") -> dict[str, Column]:
    """Build a panel's blood pressure aggregates. The two maxima may come from different readings."""
    sbp, dbp = parse_blood_pressure(_measure_value_sql(BLOOD_PRESSURE), on_bad)
    return {"sbp": F.max(sbp), "dbp": F.max(dbp)}


def build_complete_panels(
    vital: DataFrame, measures: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return the ``readings`` count and ``aggregates`` for each patient and time that has all ``measures``."""
    panels = _pivot(
        vital,
        measures,
        {
            "readings": expr("count(*)"),
            **aggregates,
            "_whole": _has_all_measures(measures),
        },
    )
    return panels.filter("_whole").drop("_whole")


def pivot_vitals(
    vital: DataFrame, comparison: Comparison = "text", on_bad: ParseErrorMode = "null"
) -> DataFrame:
    """Pivot readings into panels, keeping those that have BMI, weight and height."""
    return build_complete_panels(
        vital, BODY_MEASURES, body_aggregates(comparison, on_bad)
    )


def pivot_blood_pressure(
    vital: DataFrame, on_bad: ParseErrorMode = "null"
) -> DataFrame:
    """Pivot readings into panels of systolic, diastolic and mean arterial pressure."""
    return with_mean_pressure(
        build_complete_panels(vital, [BLOOD_PRESSURE], pressure_aggregates(on_bad))
    )


def pivot_all_readings(vital: DataFrame) -> DataFrame:
    """Build both panel types in one pass as the structs ``vitals`` and ``bp``, each null if incomplete."""
    flags = {
        "has_body": _has_all_measures(BODY_MEASURES),
        "has_pressure": _has_all_measures([BLOOD_PRESSURE]),
    }
    panels = _pivot(
        vital,
        [*BODY_MEASURES, BLOOD_PRESSURE],
        body_aggregates() | pressure_aggregates() | flags,
    )
    return with_mean_pressure(panels.filter("has_body OR has_pressure")).selectExpr(
        *PANEL_KEY,
        f"if(has_body, struct({', '.join(BODY_COLUMNS)}), NULL) AS vitals",
        f"if(has_pressure, struct({', '.join(PRESSURE_COLUMNS)}), NULL) AS bp",
    )


def with_mean_pressure(panels: DataFrame) -> DataFrame:
    """Add ``map``, the mean arterial pressure computed from ``sbp`` and ``dbp``."""
    return panels.withColumn("map", mean_arterial_pressure("sbp", "dbp"))


def count_unparseable_vitals(panels: DataFrame) -> DataFrame:
    """Return one row counting the body measurement ``panels`` and the unparseable values in each of their columns."""
    unparseable_counts = (
        f"count_if({name} IS NULL) AS unreadable_{name}" for name in BODY_COLUMNS
    )
    return panels.selectExpr("count(*) AS panels", *unparseable_counts)


def count_unparseable_pressures(vital: DataFrame) -> DataFrame:
    """Return one row counting all pressure ``readings`` and those with an unparseable systolic or diastolic value."""
    sbp, dbp = parse_blood_pressure("result_value")
    return (
        filter_valid_readings(vital, [BLOOD_PRESSURE])
        .withColumns({"sbp": sbp, "dbp": dbp})
        .agg(
            *exprs(
                "count(*) AS readings",
                "count_if(sbp IS NULL OR dbp IS NULL) AS unreadable_readings",
            )
        )
    )


def is_unparseable() -> Column:
    """Return a predicate matching readings of cohort measures whose value is present but cannot be parsed."""
    sbp, dbp = parse_blood_pressure("result_value")
    is_invalid_number = expr(is_in("result_name", BODY_MEASURES)) & ~is_number(
        "result_value"
    )
    is_invalid_pressure = expr(is_measure(BLOOD_PRESSURE)) & (
        sbp.isNull() | dbp.isNull()
    )
    return coalesce(
        expr(_IS_MEASURED) & (is_invalid_number | is_invalid_pressure), lit(False)
    )


def find_unparseable_panel_values(
    vital: DataFrame, comparison: Comparison = "text"
) -> DataFrame:
    """Return body measurement panels that depend on non-numeric ``values``, listing at most one per column."""
    aggregates = {}
    for name, (measure, agg_func) in _BODY_AGGREGATIONS.items():
        value = expr(_measure_value_sql(measure))
        aggregates[name] = call_function(
            agg_func, value if comparison == "text" else when(is_unparseable(), value)
        )
    invalid_values = array_compact(
        array(*(when(~is_number(name), col(name)) for name in aggregates))
    ).alias("values")
    return (
        build_complete_panels(vital, BODY_MEASURES, aggregates)
        .select(*PANEL_KEY, invalid_values)
        .filter("size(values) > 0")
    )


def classify_reading() -> Column:
    """Classify a reading's value as ``missing``, ``number``, ``pressure`` or ``unreadable``."""
    return (
        when(expr(f"({_IS_MEASURED}) IS NOT TRUE"), "missing")
        .when(is_number("result_value"), "number")
        .when(is_blood_pressure("result_value"), "pressure")
        .otherwise("unreadable")
    )


def parse_measurements(vital: DataFrame) -> DataFrame:
    """Parse the main measures into one row per value, with ``measure`` and ``measured_value`` (null if unparseable)."""
    numeric_value = parse_number("result_value")
    sbp, dbp = parse_blood_pressure("result_value")
    body_labels = {BMI: "'bmi'", HEIGHT: "'height'", WEIGHT: "'weight'"}
    body_label = expr(
        case_when(
            (is_measure(measure), label) for measure, label in body_labels.items()
        )
    )
    pressure_map = create_map(lit("sbp"), sbp, lit("dbp"), dbp)
    value_map = when(expr(is_measure(BLOOD_PRESSURE)), pressure_map).otherwise(
        create_map(body_label, numeric_value)
    )
    readings = vital.filter(is_in("result_name", [*body_labels, BLOOD_PRESSURE]))
    return readings.select("*", explode(value_map).alias("measure", "measured_value"))


def _pivot(
    vital: DataFrame, measures: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    aliased_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return filter_valid_readings(vital, measures).groupBy(*PANEL_KEY).agg(*aliased_aggs)


def _measure_value_sql(measure: str) -> str:
    return f"if({is_measure(measure)}, result_value, NULL)"


def _has_all_measures(measures: Sequence[str]) -> Column:
    """Check that a group has all ``measures``. Boolean flags avoid the extra shuffle of a distinct count."""
    return expr(" AND ".join(f"bool_or({is_measure(measure)})" for measure in measures))
