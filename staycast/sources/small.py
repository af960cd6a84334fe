"""Convert small datasets, such as fitted values and settings, between Python objects and DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raises ``ValueError`` rather than truncating if ``max_rows`` is exceeded."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with the rows embedded in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_bounded(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Materialize a small DataFrame on the driver. Its row count is checked, so the result is safe to broadcast."""
    return create_local_df(
        df.sparkSession, collect_bounded(df, max_rows, description), df.schema
    )
