"""Read and validate the hospital input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from staycast.session import run_together
from staycast.sources.folders import Folder
from staycast.sources.schemas import (
    ADMISSION,
    DIAGNOSES,
    DRG_CODE,
    EMAR,
    PATIENT,
    PROCEDURES,
    SERVICE,
    Table,
)

STAY_EVENT_TABLES = (SERVICE, DIAGNOSES, PROCEDURES, EMAR, DRG_CODE)
STAY_TABLES = (ADMISSION, PATIENT, *STAY_EVENT_TABLES)


class SchemaMismatch(ValueError):
    """Raised when a table's files do not match its declared schema."""


@dataclass(frozen=True)
class StayRecords:
    """DataFrames for the seven tables that describe stays, with one attribute per table name."""

    admission: DataFrame
    patient: DataFrame
    service: DataFrame
    diagnoses_icd: DataFrame
    procedures_icd: DataFrame
    emar: DataFrame
    drg_code: DataFrame

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the table's path in the input directory."""
    return f"{data_dir}/{table.name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists in the input directory."""
    return Folder(spark, data_dir).holds(f"{table.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))


def read_stay_records(spark: SparkSession, data_dir: str) -> StayRecords:
    """Read all source tables for the base cohort."""
    return StayRecords(
        **{table.name: read_table(spark, data_dir, table) for table in STAY_TABLES}
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, so use a glob pattern, which can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def validate_schemas(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> None:
    """Raise ``SchemaMismatch`` unless the tables' files have the declared column names and types."""
    run_together(
        spark,
        {table: partial(_validate_schema, spark, data_dir, table) for table in tables},
    )


def _validate_schema(spark: SparkSession, data_dir: str, table: Table) -> None:
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, table)).dtypes)
    expected_types = {field.name: field.type.simpleString() for field in table.fields}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, declared {expected_types.get(name, 'nowhere')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name}: " + "; ".join(mismatches))


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> str:
    """Fingerprint the given input tables with ``compute_files_fingerprint``."""
    return compute_files_fingerprint(
        spark, [get_table_path(data_dir, table) for table in tables]
    )


def compute_files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Compute a short hash that changes when any file under ``paths`` is added, removed or rewritten.

    Only file paths, sizes and modification times are read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return (
        files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )
