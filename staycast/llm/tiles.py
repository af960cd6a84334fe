"""Pairwise comparison of the build-side and probe-side rows of each bucket, in tiles of bounded size.

Input rows have integer bucket columns, an ``item`` id, an ``is_host`` flag (true for the build side) and any payload.
A skewed bucket is split into a grid of tiles, with the build side divided across grid rows and the probe side across
grid columns, so each pair falls in exactly one tile. Pairs are compared within tasks and never materialized as rows.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from staycast.llm.hot_groups import look_up
from staycast.settings import IntSetting, get_parallelism
from staycast.sources.scratch import stage

# Approximate number of rows on each side of a tile.
TILE_ROWS = IntSetting("spark.staycast.llm.tileRows", 1024)

# Expected number of sampled rows per side of a full tile when detecting skewed buckets.
_SAMPLES_PER_TILE = 32

# The build-side and probe-side row ranges of a tile within a batch.
Tile = tuple[slice, slice]


def partition_by_bucket(df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Partition and sort rows for ``iter_tile_batches``, splitting oversized buckets into grids of tiles.

    Bucket sizes are estimated from a sample of the items. The estimates affect load balancing only, not results.
    """
    tile_rows = TILE_ROWS.of(df.sparkSession)
    sample_step = max(tile_rows // _SAMPLES_PER_TILE, 1)
    sides = {"host_parts": col("is_host"), "visitor_parts": ~col("is_host")}
    grid_sizes = (
        df.filter(pmod(F.hash("item"), sample_step) == 0)
        .groupBy(*bucket_cols)
        .agg(
            *(
                ceil(count_if(side) * sample_step / tile_rows).alias(name)
                for name, side in sides.items()
            )
        )
        .filter(greatest(*sides) > 1)
    )
    with_grid_sizes = look_up(df, stage(grid_sizes), bucket_cols, "item")
    tiled = _assign_tiles(
        with_grid_sizes, *(greatest(name, lit(1)) for name in sides)
    ).drop(*sides)
    # An explicit partition count stops AQE from coalescing tiles that are small but expensive to compute.
    return _sort_by_tile(
        tiled.repartition(get_parallelism(df.sparkSession), *bucket_cols, "tile"),
        bucket_cols,
    )


def partition_by_grid(df: DataFrame, build_splits: int, probe_splits: int) -> DataFrame:
    """Tile the cross product of both sides for ``iter_tile_batches``, assigning tiles to partitions round-robin."""
    num_partitions = min(get_parallelism(df.sparkSession), build_splits * probe_splits)
    tiled = _assign_tiles(df, lit(build_splits), lit(probe_splits))
    return _sort_by_tile(
        tiled.repartitionById(
            num_partitions, (col("tile") % num_partitions).cast("int")
        ),
        [],
    )


def iter_tile_batches(
    batches: Iterable[pa.RecordBatch], bucket_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Rebatch a partition on tile boundaries, yielding each batch with its tiles that have rows on both sides."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts = _tile_starts(combined, bucket_cols)
        if len(starts) > 1:
            yield _slice_tiles(combined, starts)
        pending = [combined.slice(starts[-1])] if len(starts) else []
    for last_batch in pending:
        yield _slice_tiles(last_batch, np.array([0, last_batch.num_rows]))


def _assign_tiles(
    df: DataFrame, build_splits: Column, probe_splits: Column
) -> DataFrame:
    item_hash = xxhash64("item")
    row_start = pmod(item_hash, build_splits) * probe_splits
    grid_column = pmod(item_hash, probe_splits)
    stride = probe_splits.cast("long")
    row_tiles = sequence(row_start, row_start + stride - 1)
    column_tiles = sequence(
        grid_column, grid_column + (build_splits - 1) * stride, stride
    )
    return df.withColumn(
        "tile", explode(when(col("is_host"), row_tiles).otherwise(column_tiles))
    )


def _sort_by_tile(df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*bucket_cols, "tile", desc("is_host"))


def _tile_starts(batch: pa.RecordBatch, bucket_cols: Sequence[str]) -> np.ndarray:
    is_start = np.arange(batch.num_rows) == 0
    for name in (*bucket_cols, "tile"):
        values = batch[name].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _slice_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[pa.RecordBatch, list[Tile]]:
    batch = batch.slice(0, offsets[-1])
    starts, ends = offsets[:-1], offsets[1:]
    probe_starts = starts + np.add.reduceat(
        batch["is_host"].to_numpy(zero_copy_only=False), starts, dtype=np.int64
    )
    two_sided = np.column_stack([starts, probe_starts, ends])[
        (starts < probe_starts) & (probe_starts < ends)
    ]
    return batch, [
        (slice(start, split), slice(split, end))
        for start, split, end in two_sided.tolist()
    ]
