"""Jobs that ingest source files and incremental deliveries into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import profiling
from staycast.operators.delivery import Delivery, infer_types, upsert_rows
from staycast.session import run_together
from staycast.sources.csv_files import read_csv_with_schema
from staycast.sources.records import read_table
from staycast.sources.schemas import ADMISSION, IMPORT_LINE, RAW_TABLES, Table
from staycast.sources.store import TableStore


def load_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight ``<table>.csv`` sources into typed tables, dropping unused columns.

    Returns control totals per output column for reconciliation with the source system. A record that does not
    match its declared types fails the job; duplicate rows and rows with extra fields are kept.

    Multiline CSV files are not splittable, so a large source with line breaks inside its fields should be
    provided as a directory of files.
    """
    store = TableStore(spark, output_dir)

    def load_table(table: Table) -> DataFrame:
        raw_df = read_csv_with_schema(
            spark, f"{data_dir}/{table.name}.csv", table.schema
        )
        return profiling.compute_text_control_totals(
            store.write(table.name, raw_df.selectExpr(*table.used_columns))
        )

    control_totals = run_together(
        spark, {table.name: partial(load_table, table) for table in RAW_TABLES}
    )
    return profiling.combine_reports("table_name", control_totals)


def load_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route a delivery's lines to eight typed tables and ``rejected_lines``.

    Lines are validated individually so that an invalid line does not fail the job. Valid lines are
    deduplicated by primary key, keeping the last. Returns each line's validation result in ``verdict``. A rerun
    overwrites the tables, so the job is idempotent.
    """
    delivery = Delivery.parse(read_table(spark, data_dir, IMPORT_LINE))
    tables = {table.name: delivery.rows(table) for table in RAW_TABLES}
    TableStore(spark, output_dir).write_all(
        tables | {"rejected_lines": delivery.rejected()}
    )
    return delivery.verdicts().select(
        "line_id", "target_table", "verdict", "patient_id"
    )


def upsert_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery's admission lines into the stored admission table.

    Each valid line replaces the entire row with the same ID or inserts a new row; nothing is deleted. Returns
    the table with each row's ``outcome``: kept, updated or inserted. The first run starts from the input
    admission table, and later runs start from the stored one.
    """
    store = TableStore(spark, output_dir)
    table_name = ADMISSION.name
    delivery = Delivery.parse(
        read_table(spark, data_dir, IMPORT_LINE).filter(
            f"target_table = '{table_name}'"
        )
    )
    target_df = (
        store.read(table_name)
        if store.has(table_name)
        else read_table(spark, data_dir, ADMISSION)
    )
    merged_df = upsert_rows(target_df, delivery.rows(ADMISSION), ADMISSION)
    return store.write_all(
        {table_name: merged_df, "rejected_lines": delivery.rejected()}
    )[table_name]


def infer_delivery_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's data type from its values, ignoring the declared type.

    Returns one row per table and column, with counts of empty, integer, decimal, timestamp and text values and
    the narrowest type that fits them all. A few text values in a mostly numeric column suggest an upstream error.
    """
    return infer_types(read_table(spark, data_dir, IMPORT_LINE))
