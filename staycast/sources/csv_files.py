"""Read and write CSV files with headers, in the RFC 4180 dialect used by databases and spreadsheets.

Strings round-trip exactly, including whitespace, quotes, backslashes and line breaks, except that empty strings
are read back as null. Line endings may be LF or CRLF, but must all match that of the first header.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from staycast.settings import CSV_SPLIT_THRESHOLD_BYTES

# Limit file size, because a file with multiline records is read by a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory. Sort order is preserved across the files in filename order."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed record."""
    reader = _create_reader(spark, path).option("columnPruning", False)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with the schema inferred from all rows. This requires an extra pass over the data."""
    return _create_reader(spark, path).csv(path, inferSchema=True)


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    return spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=not _should_split(spark, path, line_sep),
    )


def _should_split(spark: SparkSession, path: str, line_sep: str) -> bool:
    """Return whether any file exceeds the size threshold and splitting is safe (no line ends inside quotes)."""
    if (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length > {CSV_SPLIT_THRESHOLD_BYTES.of(spark)}")
        .isEmpty()
    ):
        return False
    quote_count = """octet_length(value) - octet_length(replace(value, '"'))"""
    return (
        spark.read.text(path, lineSep=line_sep)
        .filter(f"({quote_count}) % 2 = 1")
        .isEmpty()
    )
