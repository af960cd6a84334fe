"""Versioned output tables with atomic overwrites.

Each write goes to a new directory, ``<root>/<table>/v<number>``, and is then committed with a marker file. Readers
use the latest committed version. As a result, an interrupted run never exposes a partial write, a table can be
overwritten by a query that reads from it, and nothing is ever deleted or renamed.
"""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.session import run_together
from staycast.sources.folders import Folder
from staycast.sources.scratch import new_scratch_path

COMMIT_MARKER = "_FINISHED"

_VERSION = re.compile(r"v[0-9]{6}")

# A DataFrame, or a factory function for one that is expensive to construct.
DataFrameSource = DataFrame | Callable[[], DataFrame]


class TableStore:
    """A store of versioned tables under ``root``, which defaults to a new scratch directory.

    ``source_fingerprint`` identifies this run's inputs and settings. It is recorded with every
    write, and ``ensure`` reuses only tables with a matching fingerprint.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        source_fingerprint: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "output"))
        self.source = source_fingerprint
        self._source_marker = (
            f"_SOURCE_{source_fingerprint}" if source_fingerprint else None
        )

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` on a new version directory, commit that version and return its path."""
        table_dir = self.root.child(name)
        next_version = (
            max((int(version[1:]) for version in _list_versions(table_dir)), default=0)
            + 1
        )
        version_dir = table_dir.child(f"v{next_version:06d}")
        write_fn(version_dir.path)
        if self._source_marker:
            version_dir.write_text(self._source_marker)
        version_dir.write_text(COMMIT_MARKER)
        return version_dir.path

    def has(self, name: str) -> bool:
        """Return whether the table is committed and matches this run's source fingerprint, if one is set."""
        version_dir = self._current(name)
        return version_dir is not None and (
            not self._source_marker or version_dir.holds(self._source_marker)
        )

    def is_outdated(self, name: str) -> bool:
        """Return whether the table is committed but does not match this run's source fingerprint."""
        return self._current(name) is not None and not self.has(name)

    def location(self, name: str) -> str:
        """Return the path of the table's current version."""
        version_dir = self._current(name)
        if version_dir is None:
            raise FileNotFoundError(f"no finished table {name!r} in {self.root.path}")
        return version_dir.path

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table's current version. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the table and return a DataFrame that reads it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently. Each is committed independently."""
        return run_together(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

    def ensure(self, name: str, df_source: DataFrameSource) -> DataFrame:
        """Return the stored table, writing it first if it is missing or outdated."""
        if self.has(name):
            return self.read(name)
        return self.write(
            name, df_source if isinstance(df_source, DataFrame) else df_source()
        )

    def ensure_all(self, tables: Mapping[str, DataFrameSource]) -> dict[str, DataFrame]:
        """Run ``ensure`` for several tables concurrently."""
        return run_together(
            self.spark,
            {
                name: partial(self.ensure, name, df_source)
                for name, df_source in tables.items()
            },
        )

    def _current(self, name: str) -> Folder | None:
        table_dir = self.root.child(name)
        committed = (
            version
            for version in reversed(_list_versions(table_dir))
            if table_dir.holds(f"{version}/{COMMIT_MARKER}")
        )
        return next(map(table_dir.child, committed), None)


def _list_versions(table_dir: Folder) -> list[str]:
    return [name for name in table_dir.names() if _VERSION.fullmatch(name)]
