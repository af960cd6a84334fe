"""Helpers for building expressions as SQL strings.

One parsed expression replaces dozens of calls from Python into Spark, which would otherwise dominate
planning time for wide tables.
"""

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The dollar sign is escaped because Spark substitutes ${...} even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})

_KEYS_PER_MAP = 8


def exprs(*expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column."""
    return [expr(expression) for expression in expressions]


def derive_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or overwrite columns in one projection. All expressions are evaluated against the input columns."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def complex_literal(value: object, data_type: str) -> str:
    """Encode nested lists and dicts as a SQL constant of ``data_type``. JSON keeps parsing fast for large values."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def map_lookup(text: str, mapping: Mapping[str, object], value_type: str) -> str:
    """Build an expression that looks up ``text`` in ``mapping``, returning a ``value_type`` or null if not found.

    Spark scans constant maps linearly, so the mapping is split into small buckets by the CRC32 of each key.
    """
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_MAP + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return f"try_element_at({complex_literal(buckets, f'array<map<string, {value_type}>>')}[crc32({text}) % {len(buckets)}], {text})"


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Build a predicate that checks whether ``value`` equals any of the candidate strings."""
    in_list = ", ".join(map(literal, candidates))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_not_null(values: Iterable[str]) -> str:
    """Build a predicate that checks whether all values are non-null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values) or "true"


def case_when(
    branches: Iterable[tuple[str, str | int]], otherwise: str | int = "NULL"
) -> str:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )
