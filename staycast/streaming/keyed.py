"""Merge-on-read tables for streaming lookups and upserts, whose cost scales with batch size rather than table size.

Rows are hash-partitioned into *buckets*. Each batch writes only its changed rows, as a new *part* of each affected
bucket, along with a manifest of every bucket's parts. Lookups scan only the buckets that contain the requested keys.
A bucket with too many parts is compacted by the batch that writes to it; other buckets are not rewritten.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from staycast.settings import BROADCAST_STAYS, get_parallelism
from staycast.sources.folders import Folder
from staycast.sources.records import compute_input_fingerprint
from staycast.sources.schemas import Table
from staycast.sources.small import collect_bounded, create_local_df
from staycast.sources.store import TableStore

MAX_PARTS = 8

# A new table's bucket count is the cluster's parallelism, subject to this minimum.
MIN_BUCKETS = 16

_PARTS_MANIFEST = "parts.json"

# Each bucket's part directories, relative to the table root and ordered oldest first.
Parts = list[list[str]]

# A function that returns the rows of a table that match the given DataFrame on the bucket columns.
Lookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table in ``store`` with primary key ``keys``. A row's ``bucket_by`` values must never change."""

    store: TableStore
    keys: Sequence[str]
    schema: StructType
    bucket_by: Sequence[str]
    most_parts: int = MAX_PARTS

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows. A replayed batch replaces its earlier attempt."""
        self.store.publish(
            _format_batch_name(batch_id),
            partial(self._write_batch, changes_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Read the full table as of the latest committed batch."""
        committed = (
            name for name in reversed(self.store.root.names()) if self.store.has(name)
        )
        return self._current_rows(
            self._parts_after(
                next((int(name.partition("-")[2]) for name in committed), -1)
            )
        )

    def look_up(self, probe_df: DataFrame, before: int) -> DataFrame:
        """Return the rows matching ``probe_df`` on the bucket columns, from the snapshot preceding batch ``before``.

        Up to ``BROADCAST_STAYS`` lookup keys are broadcast so that the join shuffles no stored rows, even for hot keys.
        """
        manifest = self._parts_after(before - 1)
        if not any(manifest):
            return self._current_rows([])
        keys_df = probe_df.select(*self.bucket_by).distinct()
        key_counts = dict(
            collect_bounded(
                keys_df.groupBy(self._bucket(len(manifest))).count(),
                len(manifest),
                "buckets",
            )
        )
        if sum(key_counts.values()) <= BROADCAST_STAYS.of(self.store.spark):
            keys_df = broadcast(keys_df)
        return self._current_rows(manifest[bucket] for bucket in key_counts).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def _write_batch(self, changes_df: DataFrame, batch_id: int, path: str) -> None:
        manifest = self._parts_after(batch_id - 1)
        for bucket, part in self._write_parts(
            changes_df, batch_id, len(manifest), f"{path}/changed"
        ).items():
            manifest[bucket].append(part)
        if buckets_to_compact := [
            parts for parts in manifest if len(parts) > self.most_parts
        ]:
            compacted_df = self._current_rows(buckets_to_compact)
            for bucket, part in self._write_parts(
                compacted_df, batch_id, len(manifest), f"{path}/merged"
            ).items():
                manifest[bucket] = [part]
        Folder(self.store.spark, path).write_text(_PARTS_MANIFEST, json.dumps(manifest))

    def _write_parts(
        self, df: DataFrame, batch_id: int, num_buckets: int, path: str
    ) -> dict[int, str]:
        bucketed_df = df.select(
            *self.schema.names,
            lit(batch_id).cast("long").alias("_batch"),
            self._bucket(num_buckets),
        )
        # AQE splits a skewed bucket across tasks. Only streams that aggregate by key run without it.
        aqe_enabled = (
            bucketed_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        )
        repartitioned_df = (
            bucketed_df.hint("rebalance", "bucket")
            if aqe_enabled
            else bucketed_df.repartition("bucket")
        )
        repartitioned_df.write.partitionBy("bucket").parquet(path)
        relative_path = path.removeprefix(f"{self.store.root.path}/")
        partition_dirs = (
            name
            for name in Folder(self.store.spark, path).names()
            if name.startswith("bucket=")
        )
        return {
            int(name.partition("=")[2]): f"{relative_path}/{name}"
            for name in partition_dirs
        }

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), num_buckets).alias("bucket")

    def _parts_after(self, batch_id: int) -> Parts:
        if batch_id < 0:
            return [
                [] for _ in range(max(get_parallelism(self.store.spark), MIN_BUCKETS))
            ]
        return json.loads(
            Folder(
                self.store.spark, self.store.location(_format_batch_name(batch_id))
            ).read_text(_PARTS_MANIFEST)
        )

    def _current_rows(self, buckets: Iterable[list[str]]) -> DataFrame:
        """Merge each bucket's base part with its later deltas. The base is not shuffled if the deltas are small."""
        buckets = list(filter(None, buckets))
        base_df = self._scan([parts[0] for parts in buckets]).drop("_batch")
        if not (delta_paths := [part for parts in buckets for part in parts[1:]]):
            return base_df
        deltas_df = self._scan(delta_paths)
        latest_row = max_by(struct(*self.schema.names), "_batch").alias("_row")
        changes_df = deltas_df.groupBy(*self.keys).agg(latest_row).select("_row.*")
        return changes_df.unionByName(
            base_df.join(deltas_df, list(self.keys), "left_anti")
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = StructType(list(self.schema)).add("_batch", "long")
        if not parts:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *(f"{self.store.root.path}/{part}" for part in parts)
        )


def build_persisted_lookup(
    store: TableStore,
    name: str,
    df: DataFrame,
    bucket_by: Sequence[str],
    data_dir: str,
    source_tables: Iterable[Table],
) -> Lookup:
    """Return a lookup over ``df``, persisted once and rebuilt only when its static ``source_tables`` change."""
    lookup_store = TableStore(
        store.spark,
        store.root.child(name).path,
        compute_input_fingerprint(store.spark, data_dir, source_tables),
    )
    table = KeyedTable(lookup_store, bucket_by, df.schema, bucket_by)
    if not lookup_store.has(_format_batch_name(0)):
        table.upsert(df, 0)
    return partial(table.look_up, before=1)


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
