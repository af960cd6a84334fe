"""Table profiling: shape, missing values, distinct counts and constraint violations.

Each report covers all of a table's columns in a single aggregation.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from staycast.functions.sql import exprs, literal, quoted
from staycast.sources.schemas import Table

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Maps a column's quoted name and data type to the aliased SQL aggregates that profile it.
Measures = Callable[[str, DataType], Sequence[str]]


def combine_reports(label_column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports that have the same columns, prepending each report's name as ``label_column``."""
    labelled = (
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def describe_columns(
    df: DataFrame,
    column_aggs: Measures,
    group_aggs: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column with ``column_name``, the ``group_aggs`` and its ``column_aggs``."""
    column_structs = (
        f"struct({literal(name)} AS column_name, {', '.join(column_aggs(quoted(name), df.schema[name].dataType))})"
        for name in columns or df.columns
    )
    summary = df.groupBy(*by).agg(
        *exprs(*group_aggs, f"array({', '.join(column_structs)}) AS _columns")
    )
    report = summary.selectExpr("* EXCEPT (_columns)", "inline(_columns)")
    return report.selectExpr(
        *by, "column_name", f"* EXCEPT ({', '.join([*by, 'column_name'])})"
    )


def null_counts(
    df: DataFrame,
    group_aggs: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``null_count`` of each column."""
    return describe_columns(
        df, lambda column, _: [_null_count_sql(column)], group_aggs, columns, by
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Report the table's shape and duplicate row count, and each column's null and blank counts."""

    def count_rows_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, _copies, 0)), 0)"

    def build_missing_value_aggs(column: str, data_type: DataType) -> list[str]:
        blank_count = (
            count_rows_sql(f"trim({column}) = ''")
            if isinstance(data_type, StringType)
            else "0L"
        )
        return [
            f"{count_rows_sql(f'{column} IS NULL')} AS null_count",
            f"{blank_count} AS blank_count",
        ]

    row_count = count_rows_sql("true")
    shape_aggs = [
        f"{row_count} AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{row_count} - count(*) AS repeated_rows",
    ]
    distinct_rows = df.groupBy(*exprs(*map(quoted, df.columns))).agg(
        expr("count(*) AS _copies")
    )
    return describe_columns(
        distinct_rows, build_missing_value_aggs, shape_aggs, df.columns
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's ``non_null_rows`` and approximate distinct count, using HyperLogLog."""

    def build_column_aggs(column: str, _: DataType) -> list[str]:
        sketch = f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        return [
            f"count({column}) AS non_null_rows",
            f"hll_sketch_estimate({sketch}) AS approx_distinct",
        ]

    hashes = (
        f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in map(quoted, df.columns)
    )
    # The inline() generator keeps the hashing in codegen; as a sketch argument it would be interpreted.
    return describe_columns(
        df.selectExpr(f"inline(array(struct({', '.join(hashes)})))"), build_column_aggs
    )


def approx_quantiles(
    df: DataFrame,
    by: Column | str,
    column: str,
    percentiles: Sequence[int],
    count_alias: str,
) -> DataFrame:
    """Return each group's row count and approximate percentiles, named ``p<percent>_<column>``."""
    quantiles = ", ".join(f"{percent / 100}D" for percent in percentiles)
    sketch = f"percentile_approx({column}, array({quantiles}), {_QUANTILE_ACCURACY})"
    estimates = (
        f"get({sketch}, {index}) AS p{percent:02d}_{column}"
        for index, percent in enumerate(percentiles)
    )
    return df.groupBy(by).agg(*exprs(f"count(*) AS {count_alias}", *estimates))


def compute_numeric_control_totals(
    df: DataFrame, source_schema: StructType
) -> DataFrame:
    """Compute export control totals: row and null counts, types, and sums of ``source_schema``'s numeric columns."""
    numeric_columns = {
        quoted(field.name)
        for field in source_schema
        if isinstance(field.dataType, NumericType)
    }

    def build_column_aggs(column: str, data_type: DataType) -> list[str]:
        total = (
            f"sum(double({column}))" if column in numeric_columns else "double(NULL)"
        )
        return [
            _null_count_sql(column),
            f"{total} AS value_sum",
            f"{literal(data_type.simpleString())} AS inferred_type",
        ]

    return describe_columns(df, build_column_aggs, ["count(*) AS row_count"])


def compute_text_control_totals(df: DataFrame) -> DataFrame:
    """Compute load control totals: row, null and exact distinct counts, and each string column's total length."""

    def build_column_aggs(column: str, data_type: DataType) -> list[str]:
        total_chars = (
            f"coalesce(sum(length({column})), 0)"
            if isinstance(data_type, StringType)
            else "bigint(NULL)"
        )
        return [
            _null_count_sql(column),
            f"count(DISTINCT {column}) AS distinct_count",
            f"{total_chars} AS total_chars",
        ]

    return describe_columns(df, build_column_aggs, ["count(*) AS row_count"])


def check_constraints(df: DataFrame, table: Table, widths: bool = True) -> DataFrame:
    """Count ``violations`` per declared constraint: the primary key and, optionally, maximum column widths."""
    rules = []
    if key := table.key:
        rules.append(
            _constraint_result_sql(key, "not_null", f"count_if({key} IS NULL)")
        )
        rules.append(
            _constraint_result_sql(
                key, "unique", f"count({key}) - count(DISTINCT {key})"
            )
        )
    for field in table.fields:
        if widths and field.width:
            width_violations = f"count_if(length({field.name}) > {field.width})"
            rules.append(
                _constraint_result_sql(
                    field.name, "width", width_violations, field.width
                )
            )
    return df.selectExpr(f"array({', '.join(rules)}) AS rules").selectExpr(
        "inline(rules)"
    )


def _null_count_sql(column: str) -> str:
    return f"count_if({column} IS NULL) AS null_count"


def _constraint_result_sql(
    column: str, rule_name: str, violations: str, max_width: int | None = None
) -> str:
    return f"""struct(
        {literal(column)} AS column_name, {literal(rule_name)} AS rule_name, int({max_width or "NULL"}) AS max_width,
        count(*) AS rows_checked, {violations} AS violations
    )"""
