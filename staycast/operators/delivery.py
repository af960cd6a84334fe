"""CSV deliveries: line validation and parsing of valid lines into typed rows."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
)

from staycast.functions.sql import case_when, derive_columns, exprs, is_in, literal
from staycast.functions.text import (
    parse_csv_fields,
    parse_integer,
    parse_timestamp,
    infer_value_type,
)
from staycast.sources.schemas import IMPORT_LINE, INTEGER, RAW_TABLES, TIMESTAMP, Table
from staycast.sources.scratch import stage

_KEYED_TABLES = [table for table in RAW_TABLES if table.key]

_LAYOUT_TYPE = "struct<names: array<string>, widths: array<int>, times: array<int>, integers: array<int>, key: int>"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line independently, adding its parsed ``fields`` and a ``verdict``. Supports streaming.

    The verdict is the first match among ``header``, ``unknown_table``, ``bad_shape``, ``bad_value``,
    ``too_wide``, ``null_key`` and ``loaded``.
    """
    has_bad_value = _has_parse_error(
        "layout.times", parse_timestamp
    ) | _has_parse_error("layout.integers", parse_integer)
    exceeds_width = (
        "zip_with(fields, layout.widths, (field, width) -> length(field) > width)"
    )
    verdict = (
        when(expr("line_no = 1"), "header")
        .when(expr("layout IS NULL"), "unknown_table")
        .when(
            expr("array_size(fields) IS DISTINCT FROM array_size(layout.names)"),
            "bad_shape",
        )
        .when(has_bad_value, "bad_value")
        .when(expr(f"array_contains({exceeds_width}, true)"), "too_wide")
        .when(expr("get(fields, layout.key) = ''"), "null_key")
        .otherwise("loaded")
    )
    return _with_fields(lines).withColumn("verdict", verdict).drop("layout")


def parse_valid_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Parse one table's valid lines into ``line_id`` and typed columns. Empty fields become null."""
    cast_exprs = (
        f"cast(nullif({_field_sql(table, field.name)}, '') AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields
    )
    return validated.filter(
        f"{_targets_table_sql(table)} AND verdict = 'loaded'"
    ).selectExpr("line_id", *cast_exprs)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, with their verdict."""
    return validated.filter("verdict NOT IN ('loaded', 'header')").selectExpr(
        *IMPORT_LINE.columns, "verdict"
    )


def find_reused_ids(
    incoming: DataFrame, valid: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return ``incoming`` lines that are ``valid`` but reuse the id of an ``applied`` line with different content."""
    previous = applied.selectExpr("line_id", "struct(target_table, fields) AS earlier")
    conflicts = valid.join(previous, "line_id").filter(
        "struct(target_table, fields) != earlier"
    )
    return incoming.join(conflicts, "line_id", "left_semi").selectExpr(
        *IMPORT_LINE.columns, "'reused_id' AS verdict"
    )


def get_latest_per_key(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by primary key, keeping the highest ``line_id``. Tables without a key keep all rows."""
    if not table.key:
        return df
    return (
        df.groupBy(table.key)
        .agg(expr("max_by(struct(*), line_id) AS latest"))
        .select("latest.*")
    )


def apply_rows(existing: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Upsert whole rows by primary key, or append them if the table has no key."""
    latest = get_latest_per_key(incoming, table).drop("line_id")
    unchanged = existing.join(latest, table.key, "left_anti") if table.key else existing
    return unchanged.unionByName(latest)


def upsert_rows(existing: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Upsert ``incoming``, which must be unique by key, and add an ``outcome``: kept, updated or inserted."""
    row_struct = f"struct({', '.join(table.columns)})"
    outcome = case_when(
        [("new IS NULL", "'kept'"), ("old IS NULL", "'inserted'")],
        otherwise="'updated'",
    )
    return (
        existing.selectExpr(table.key, f"{row_struct} AS old")
        .join(incoming.selectExpr(table.key, f"{row_struct} AS new"), table.key, "full")
        .selectExpr("coalesce(new, old) AS merged", f"{outcome} AS outcome")
        .select("merged.*", "outcome")
    )


@dataclass(frozen=True)
class Delivery:
    """A delivery parsed once and staged, partitioned by target table so each table scans only its own lines."""

    checked: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame) -> "Delivery":
        may_be_rejected = f"verdict != 'loaded' OR {is_in('target_table', _get_table_names(_KEYED_TABLES))}"
        validated = derive_columns(
            validate_lines(lines),
            shelf="if(verdict = 'loaded', target_table, 'not_loaded')",
            line_text=f"if({may_be_rejected}, line_text, NULL)",
        )
        return cls(stage(validated, partition_by=["shelf"]))

    def rows(self, table: Table) -> DataFrame:
        """Return the typed rows to load into the table, with their ``line_id``."""
        return get_latest_per_key(
            parse_valid_rows(self.checked.filter(is_in("shelf", [table.name])), table),
            table,
        )

    def valid_lines(self, tables: Sequence[Table]) -> DataFrame:
        """Return these tables' lines that pass line-level validation, as input for ``parse_valid_rows``."""
        lines = self.checked.filter(is_in("shelf", _get_table_names(tables)))
        return lines.selectExpr("line_id", "shelf AS target_table", "fields", "verdict")

    def verdicts(self) -> DataFrame:
        """Return all lines with their final verdict, and the ``patient_id`` of loaded lines.

        A valid line is ``superseded`` if a later valid line has the same primary key.
        """
        has_key = is_in("shelf", _get_table_names(_KEYED_TABLES))
        keyed_lines = self.checked.filter(has_key).drop("verdict")
        key = case_when(
            (_targets_table_sql(table), _field_sql(table, table.key))
            for table in _KEYED_TABLES
        )
        latest = keyed_lines.groupBy("shelf", expr(key)).agg(
            expr("max(line_id) AS line_id")
        )
        resolved = keyed_lines.join(
            latest.selectExpr("line_id", "'loaded' AS verdict"), "line_id", "left"
        )
        lines = self.checked.filter(f"NOT {has_key}").unionByName(
            resolved.fillna("superseded", ["verdict"])
        )
        patient_id = case_when(
            (_targets_table_sql(table), _field_sql(table, "patient_id"))
            for table in RAW_TABLES
        )
        return derive_columns(
            lines, patient_id=f"if(verdict = 'loaded', nullif({patient_id}, ''), NULL)"
        )

    def rejected(self) -> DataFrame:
        """Return the lines to quarantine, including superseded lines."""
        return rejected_lines(self.verdicts())


def infer_types(lines: DataFrame) -> DataFrame:
    """Count the values of each type per delivered table and column, and infer a type that fits them all."""
    agg_exprs = exprs(
        "count_if(kind = 'empty') AS empties",
        "count_if(kind = 'integer') AS integers",
        "count_if(kind = 'decimal') AS decimals",
        "count_if(kind = 'timestamp') AS timestamps",
        "count_if(kind = 'text') AS texts",
    )
    counts = (
        _with_fields(lines.filter("line_no != 1"))
        .filter("array_size(fields) = array_size(layout.names)")
        .selectExpr("target_table", "posexplode(fields) AS (position, field)")
        .withColumn("kind", infer_value_type(col("field")))
        .groupBy("target_table", "position")
        .agg(*agg_exprs)
    )
    inferred_type = """CASE
        WHEN texts > 0 OR (timestamps > 0 AND integers + decimals > 0) THEN 'text'
        WHEN timestamps > 0 THEN 'timestamp'
        WHEN decimals > 0 THEN 'decimal'
        WHEN integers > 0 THEN 'integer'
        ELSE 'text'
    END AS inferred_type"""
    return counts.withColumn("layout", _table_layout_expr()).selectExpr(
        "target_table",
        "layout.names[position] AS column_name",
        "* EXCEPT (target_table, position, layout)",
        inferred_type,
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``layout``. The explode blocks predicate pushdown, so each line is parsed only once."""
    fields = explode(array(parse_csv_fields(col("line_text"))))
    return lines.withColumn("fields", fields).withColumn("layout", _table_layout_expr())


def _table_layout_expr() -> Column:
    """Look up the target table's schema metadata, with fields identified by position. Null for an unknown table."""
    layouts = {
        table.name: {
            "names": table.columns,
            "widths": [field.width for field in table.fields],
            "times": [
                position
                for position, field in enumerate(table.fields)
                if field.type == TIMESTAMP
            ],
            "integers": [
                position
                for position, field in enumerate(table.fields)
                if field.type == INTEGER
            ],
            "key": table.columns.index(table.key) if table.key else None,
        }
        for table in RAW_TABLES
    }
    return try_element_at(
        from_json(lit(json.dumps(layouts)), f"map<string, {_LAYOUT_TYPE}>"),
        "target_table",
    )


def _has_parse_error(positions: str, parse: Callable[[Column], Column]) -> Column:
    values = expr(f"transform({positions}, position -> fields[position])")
    return exists(values, lambda value: (value != "") & parse(value).isNull())


def _field_sql(table: Table, name: str) -> str:
    return f"get(fields, {table.columns.index(name)})"


def _targets_table_sql(table: Table) -> str:
    return f"target_table = {literal(table.name)}"


def _get_table_names(tables: Sequence[Table]) -> list[str]:
    return [table.name for table in tables]
