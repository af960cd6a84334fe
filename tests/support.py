"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, redirect_stdout
from datetime import datetime
from io import StringIO
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from staycast.session import run_together
from staycast.sources.folders import Folder
from staycast.sources.schemas import IMPORT_LINE, RAW_TABLES, Table
from staycast.sources.small import create_local_df
from staycast.sources.store import COMMIT_MARKER

ALL_TABLES = (*RAW_TABLES, IMPORT_LINE)

Rows = list[dict]

at = datetime.fromisoformat


class Stopped(Exception):
    """Raised to simulate a job crash."""


def new_session_with_conf(
    spark: SparkSession, conf: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


def to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_input(input_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write the input tables as Parquet and return the directory path. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table.name, [])),
            input_dir / f"{table.name}.parquet",
        )
    return str(input_dir)


def run_sql(statement: str, data_dir: str) -> Rows:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_dicts(df: DataFrame) -> Rows:
    return [row.asDict() for row in df.collect()]


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate the expression for each value, supplied in the input column ``x``."""
    return column(
        create_local_df(spark, [(value,) for value in values], f"x {data_type}").select(
            expression.alias("y")
        ),
        "y",
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_jobs(
    spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, Rows]:
    """Collect each job's rows. Jobs run concurrently because a small job leaves most cores idle."""
    return run_together(
        spark,
        {name: lambda job=job: collect_dicts(job()) for name, job in jobs.items()},
    )


def group_rows_by(rows: Iterable[dict], *columns: str) -> dict[object, Rows]:
    """Group rows by one column's value, or by a tuple of values for multiple columns."""
    groups = {}
    for row in rows:
        groups.setdefault(itemgetter(*columns)(row), []).append(row)
    return groups


def select_columns(rows: Iterable[Mapping], *columns: str) -> Rows:
    return [{name: row[name] for name in columns} for row in rows]


def count_table_versions(output_dir: Path) -> dict[str, int]:
    """Count the versions written for each table in the output directory."""
    return {
        table_dir.name: len(list(table_dir.glob("v*")))
        for table_dir in output_dir.iterdir()
    }


def fail_before_commit(table_name: str) -> AbstractContextManager:
    """Return a context manager that fails a job between writing the table's files and its commit marker."""
    original_write_text = Folder.write_text

    def write_or_fail(folder: Folder, name: str, text: str = "") -> None:
        if name == COMMIT_MARKER and Path(folder.path).parent.name == table_name:
            raise Stopped
        original_write_text(folder, name, text)

    return patch.object(Folder, "write_text", write_or_fail)


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Rows, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        collect_dicts(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        for name, value in actual_row.items():
            assert _values_match(
                value, expected_row[name], tolerance
            ), f"{name} should be {expected_row[name]!r} in {actual_row}"


def get_labels(rows: Rows) -> list[float]:
    return [float(row["duration_hours"]) for row in rows]


def rmse(rows: Rows, prediction_col: str = "predicted_hours") -> float:
    return math.dist(
        get_labels(rows), [row[prediction_col] for row in rows]
    ) / math.sqrt(len(rows))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        (name, round(value, 7))
        for name, value in row.items()
        if isinstance(value, float)
    ]
