"""Jump consistent hash sharding (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to store. When
shards are added, rows move only to the new shards, and only as many as are needed to balance them.

Keys can be of any type, but the type must be stable: 7 and "7" are different keys. Rows with the same key share a
shard, and null is a valid key. Input columns are preserved unless an added column has the same name.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from staycast.llm.hot_groups import with_exclusive_cumsum
from staycast.sources.scratch import stage

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the 0-based shard of each 64-bit key: the last value below ``n_shards`` in its jump sequence."""
    shard = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while active_indices.size:
        state = state * _MULTIPLIER + 1
        next_shard = (shard[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard[active_indices] = next_shard[in_range]
    return shard


def shard_of(key_col: str, n_shards: int) -> Column:
    """Compute each row's shard from the XXH64 hash of its key."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit number, not {n_shards}")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(key_col))


def assign_slots(
    df: DataFrame, key_col: str, n_shards: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's 0-based index within its shard in a deterministic pseudorandom order.

    Rows with the same key get distinct slots, disambiguated by ``tie_breakers``. No task holds a whole shard.
    """
    sharded_df = stage(df.withColumn("shard", shard_of(key_col, n_shards)))
    order_cols = [lit("slot"), *map(col, (key_col, *tie_breakers))]
    return with_exclusive_cumsum(sharded_df, "slot", lit(1), "shard", order_cols)


def find_moved_rows(
    df: DataFrame, key_col: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_of(key_col, n_shards),
            "new_shard": shard_of(key_col, new_n_shards),
        }
    )
    return sharded_df.filter("shard != new_shard")


def write_shards(df: DataFrame, key_col: str, n_shards: int, path: str) -> None:
    """Write a new Parquet dataset partitioned into ``shard=<n>`` directories, rebalanced for even file sizes."""
    sharded_df = df.withColumn("shard", shard_of(key_col, n_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
