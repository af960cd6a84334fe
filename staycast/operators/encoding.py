"""Categorical columns: recoding, value counts and one-hot encoding."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from staycast.functions import categories
from staycast.functions.sql import (
    case_when,
    derive_columns,
    is_in,
    literal,
    map_lookup,
    quoted,
)
from staycast.settings import CATEGORY_VALUES, INDICATOR_COLUMNS
from staycast.sources.small import collect_bounded

STAY_CATEGORIES = (
    "admission_type",
    "admission_location",
    "insurance",
    "primary_language",
    "marital_status",
    "race",
    "first_service",
    "gender",
)
CATEGORIES = (*STAY_CATEGORIES, "procedure_category")

Groupings = Mapping[str, Callable[[str], Column]]

GROUPINGS: Groupings = {
    "race": categories.group_race,
    "primary_language": categories.group_language,
    "first_service": categories.group_service,
    "admission_type": categories.group_admission_type,
    "admission_location": categories.group_admission_location,
}


def recode_categories(df: DataFrame, groupings: Groupings = GROUPINGS) -> DataFrame:
    """Recode the columns in ``groupings`` into broader categories, skipping any that ``df`` lacks."""
    return df.withColumns(
        {name: recode(name) for name, recode in groupings.items() if name in df.columns}
    )


def recoded_category_expr() -> Column:
    """Recode the ``category`` column of ``value_counts`` output using the ``recode_categories`` mappings."""
    branches = (
        when(expr(f"column_name = {literal(name)}"), recode("category"))
        for name, recode in GROUPINGS.items()
    )
    return coalesce(*branches, "category")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per distinct non-null value of each column, as ``column_name``, ``category`` and ``stays``."""
    return (
        df.selectExpr(*by, *(f"string({name}) AS {name}" for name in columns))
        .unpivot(list(by), None, "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy(*by, "column_name", "category")
        .agg(expr("count(*) AS stays"))
    )


def fit_one_hot(df: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Fit the *vocabulary*: each column's values in ascending order, with numeric columns sorted numerically.

    The first value, ``ordinal`` 0, is the reference category and has no ``indicator_name``.
    """
    numeric_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype != "string"
    ]
    numeric_value = f"if({is_in('column_name', numeric_columns)}, try_cast(category AS double), NULL)"
    ordinal = f"row_number() OVER (PARTITION BY column_name ORDER BY {numeric_value}, category) - 1 AS ordinal"
    return derive_columns(
        value_counts(df, columns).selectExpr("column_name", "category", ordinal),
        indicator_name="if(ordinal > 0, column_name || '_' || category, NULL)",
    )


@dataclass(frozen=True)
class Indicator:
    """The 0/1 column for one category.

    ``field`` is the output column name: ``name``, suffixed with ``#2``, ``#3`` and so on when names differ
    only in case, because Spark resolves column names case-insensitively.
    """

    column: str
    category: str
    name: str
    field: str


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoding that can be applied to any DataFrame. Unseen values encode as all zeros."""

    columns: tuple[str, ...]
    indicators: tuple[Indicator, ...]

    @classmethod
    def from_vocabulary(
        cls, vocabulary: DataFrame, columns: Sequence[str] = CATEGORIES
    ) -> "OneHotEncoding":
        entries = collect_bounded(
            vocabulary, CATEGORY_VALUES.of(vocabulary.sparkSession), "category values"
        )
        indicators, used_fields = [], set()
        for entry in sorted(
            entries, key=lambda entry: (entry.column_name, entry.ordinal)
        ):
            if entry.indicator_name is None:
                continue
            # The file writers would expand ${...} in a column name.
            base_name = entry.indicator_name.replace("${", "$ {")
            field, suffix = base_name, 1
            while field.casefold() in used_fields:
                suffix += 1
                field = f"{base_name}#{suffix}"
            used_fields.add(field.casefold())
            indicators.append(
                Indicator(
                    entry.column_name, entry.category, entry.indicator_name, field
                )
            )
        return cls(tuple(columns), tuple(indicators))

    @classmethod
    def from_dict(cls, data: dict) -> "OneHotEncoding":
        return cls(
            tuple(data["columns"]),
            tuple(Indicator(**indicator) for indicator in data["indicators"]),
        )

    def without(self, names: Iterable[str]) -> "OneHotEncoding":
        """Return a copy without the named indicators. Rows with those values are kept and encode as zeros."""
        dropped = set(names)
        return OneHotEncoding(
            self.columns,
            tuple(ind for ind in self.indicators if ind.name not in dropped),
        )

    def restricted_to(self, columns: Sequence[str]) -> "OneHotEncoding":
        """Return a copy with only the indicators for the given columns."""
        return OneHotEncoding(
            self.columns, tuple(ind for ind in self.indicators if ind.column in columns)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns in ``df`` with their indicators, appended after the other columns."""
        passthrough = (quoted(name) for name in df.columns if name not in self.columns)
        indicators = [
            f"tinyint(string({quoted(ind.column)}) <=> {literal(ind.category)}) AS {quoted(ind.field)}"
            for ind in self.restricted_to(df.columns).indicators
        ]
        if len(indicators) > INDICATOR_COLUMNS.of(df.sparkSession):
            raise ValueError(
                f"{len(indicators)} category values need more columns than {INDICATOR_COLUMNS.setting}"
            )
        return df.selectExpr(*passthrough, *indicators)

    def active_names(self, columns: Sequence[str]) -> str:
        """Return SQL for a row's sorted active indicator names, computed from these unencoded columns."""
        names = {column: {} for column in self.columns if column in columns}
        for ind in self.restricted_to(columns).indicators:
            names[ind.column][ind.category] = ind.name
        per_column = (
            map_lookup(f"string({quoted(column)})", mapping, "string")
            for column, mapping in names.items()
        )
        return f"sort_array(array_compact(cast(array({', '.join(per_column)}) AS array<string>)))"

    def list_active(self, encoded: DataFrame) -> DataFrame:
        """Replace an encoded table's 0/1 columns with ``indicators``, the sorted names of those set to 1."""
        present = [ind for ind in self.indicators if ind.field in encoded.columns]
        per_column = (
            case_when(
                (f"{quoted(ind.field)} = 1", literal(ind.name))
                for ind in present
                if ind.column == column
            )
            for column in self.columns
        )
        names = f"sort_array(array_compact(cast(array({', '.join(per_column)}) AS array<string>)))"
        fields = {ind.field for ind in present}
        passthrough = (quoted(name) for name in encoded.columns if name not in fields)
        return encoded.selectExpr(*passthrough, f"{names} AS indicators")
