"""Append and upsert streaming sinks, both with exactly-once semantics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staycast.sources.store import TableStore
from staycast.streaming.keyed import KeyedTable, Lookup


def append_stream(rows: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Append all available stream data to the table ``name`` and return that table."""
    path = store.root.child(name).path
    _run_available_now(
        rows.writeStream.format("parquet").option("path", path), store, name
    )
    return store.spark.read.schema(rows.schema).parquet(path)


def upsert_stream(
    rows: DataFrame, store: TableStore, name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert all available stream data into the keyed table ``name`` and return that table."""
    return stateful_upsert_stream(
        rows,
        store,
        name,
        key_cols,
        rows.schema,
        key_cols,
        lambda batch_df, _lookup: batch_df,
    )


def stateful_upsert_stream(
    rows: DataFrame,
    store: TableStore,
    name: str,
    key_cols: Sequence[str],
    schema: StructType | str,
    bucket_by: Sequence[str],
    update_fn: Callable[[DataFrame, Lookup], DataFrame],
) -> DataFrame:
    """Like ``upsert_stream``, but for updates that depend on the table's existing rows.

    ``update_fn`` computes the rows to upsert from a micro-batch and a lookup on the ``bucket_by`` columns. The lookup
    reads the table as it was before that batch, so replaying a batch produces the same rows.
    """
    batch_store = TableStore(store.spark, store.root.child(name).path)
    table = KeyedTable(
        batch_store,
        key_cols,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        bucket_by,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            update_fn(batch_df, partial(table.look_up, before=batch_id)), batch_id
        )

    _run_available_now(
        rows.writeStream.outputMode("update").foreachBatch(upsert_batch), store, name
    )
    return table.read()


def _run_available_now(writer: DataStreamWriter, store: TableStore, name: str) -> None:
    checkpoint_path = store.root.child(f"{name}_progress").path
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()
