"""Strict parsers for raw text: CSV records, integers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"

_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_csv_fields(line: Column) -> Column:
    """Parse an RFC 4180 record into unquoted, untrimmed fields. Return null if the line is malformed.

    Spark's CSV reader silently repairs stray and unclosed quotes, so it cannot detect malformed lines.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_CSV_FIELD})"), 1)
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    is_valid_record = full_match(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    return when(is_plain, split(line, ",")).when(
        is_valid_record, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``. Return null if invalid."""
    return when(full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Return null if invalid or out of range."""
    return when(full_match(text, "[+-]?[0-9]+"), text.try_cast("int"))


def infer_value_type(text: Column) -> Column:
    """Infer the narrowest matching type: ``empty``, ``integer``, ``decimal``, ``timestamp`` or ``text``."""
    return (
        when(text == "", "empty")
        .when(F.ascii(text) > ord("9"), "text")
        .when(full_match(text, "[+-]?[0-9]{1,18}"), "integer")
        .when(full_match(text, DECIMAL_PATTERN), "decimal")
        .when(parse_timestamp(text).isNotNull(), "timestamp")
        .otherwise("text")
    )
