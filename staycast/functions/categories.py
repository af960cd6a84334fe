"""Map fine-grained codes to broad categories. Matching is case- and whitespace-sensitive."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from staycast import clinical
from staycast.functions.sql import case_when, is_in, literal

CodeMatch = Literal["text", "prefix"]


def map_to_group(value: str, groups: Mapping[str, Sequence[str]]) -> Column:
    """Map a value to the name of its group. Unmapped values pass through unchanged."""
    branches = (
        (is_in(value, members), literal(name)) for name, members in groups.items()
    )
    return expr(case_when(branches, otherwise=value))


def group_race(race: str) -> Column:
    """Map race to the group of the first matching keyword, or ``Other`` if none matches. Nulls are preserved."""
    keywords = clinical.RACE_KEYWORDS.items()
    branches = (
        (f"contains({race}, {literal(keyword)})", literal(name))
        for keyword, name in keywords
    )
    return expr(case_when([*branches, (f"{race} IS NOT NULL", "'Other'")]))


def group_language(
    language: str, keep: Sequence[str] = clinical.COMMON_LANGUAGES
) -> Column:
    """Map languages not in ``keep`` to ``Other``. Nulls are preserved."""
    return expr(
        f"if({language} IS NULL OR {is_in(language, keep)}, {language}, 'Other')"
    )


def group_service(service: str) -> Column:
    """Map a service code to Medical, Surgical or Specialized."""
    return map_to_group(service, clinical.SERVICE_GROUPS)


def group_admission_type(admission_type: str) -> Column:
    """Map an admission type to Urgent, Observation or Planned."""
    return map_to_group(admission_type, clinical.ADMISSION_TYPE_GROUPS)


def group_admission_location(location: str) -> Column:
    """Map an admission location to Referrals, External Transfers or Internal Procedural Transfers."""
    return map_to_group(location, clinical.ADMISSION_LOCATION_GROUPS)


def procedure_category(code: str, match: CodeMatch = "text") -> Column:
    """Return the index of the code's ICD-9 chapter, or the number of chapters if none matches.

    ``text`` follows the cohort definition and compares the full code with the two-character bounds. A longer
    code that starts with an upper bound, such as ``0512``, then falls outside its chapter. ``prefix``
    corrects this by comparing only the first two characters.
    """
    if match not in ("text", "prefix"):
        raise ValueError(f"match must be 'text' or 'prefix', not {match!r}")
    code_expr = code if match == "text" else f"left({code}, 2)"
    branches = (
        (f"{code_expr} >= '{low}' AND {code_expr} <= '{high}'", category)
        for category, (low, high) in enumerate(clinical.PROCEDURE_CHAPTERS)
    )
    return expr(case_when(branches, otherwise=len(clinical.PROCEDURE_CHAPTERS)))


def fill_missing_label(col_name: str) -> Column:
    """Replace nulls in the column with ``(missing)`` for use as a report key."""
    return expr(f"coalesce({col_name}, '(missing)') AS {col_name}")
