"""Joins, group minimums and cumulative sums over skewed keys.

Each operation splits a group into buckets, bounded in number by the parallelism, and exchanges one summary row
per bucket. The input is scanned twice, so it should be narrow and materialized. Keys must not be null.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from staycast.settings import IntSetting, get_parallelism

# Maximum row count for broadcasting a table of fixed-width rows. The default amounts to a few megabytes.
BROADCAST_ROWS = IntSetting("spark.staycast.llm.broadcastRows", 100_000)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null composite key that distinguishes rows with the same integer id but different content."""
    hash_inputs = (
        expr for name in content_columns for expr in (col(name), isnull(name))
    )
    # Match the type the key has when read back from Parquet. Casting it in a join would add a shuffle.
    return struct(id_column, xxhash64(*hash_inputs)).cast(
        "struct<id: long, content: long>"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. A subsequent join on the same key needs no additional shuffle."""
    row_num_col = unique_column_name(df, "copy")
    numbered_df = df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered_df.filter(col(row_num_col) == 1).drop(row_num_col)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, replicating each row only for the salts its key uses."""
    salted_df, salt_col = _add_salt(df, spread_by)
    replicated_df = (
        salted_df.select(*join_keys, salt_col)
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], "left").drop(salt_col)


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a materialized, fixed-width lookup table. Broadcast it if small, otherwise use ``salted_join``."""
    if lookup_df.count() <= BROADCAST_ROWS.of(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, join_keys, spread_by)


def with_group_min(
    df: DataFrame, output_col: str, value: Column, key: str, spread_by: str
) -> DataFrame:
    """Add the minimum ``value`` per key as ``output_col``."""
    salted_df, salt_col = _add_salt(df, spread_by)
    min_df = salted_df.groupBy(key, salt_col).agg(
        F.min(F.min(value)).over(Window.partitionBy(key)).alias(output_col)
    )
    return salted_df.join(min_df, [key, salt_col]).drop(salt_col)


def with_exclusive_cumsum(
    df: DataFrame, output_col: str, value: Column, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, excluding the current row, as ``output_col``.

    Rows are ordered by the hash of ``order_by``, which is pseudorandom but deterministic. Buckets are
    ranges of that hash, so the result does not depend on the number of buckets.
    """
    df = df.drop(output_col)
    bucket_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "earlier")
    sort_hash = xxhash64(*order_by)
    bucketed_df = df.withColumn(
        bucket_col,
        shiftright(sort_hash, 64 - get_parallelism(df.sparkSession).bit_length()),
    )

    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_offset = F.sum(F.sum(value)).over(
        window.partitionBy(key).orderBy(bucket_col)
    ) - F.sum(value)
    local_cumsum = (
        F.sum(value).over(
            window.partitionBy(key, bucket_col).orderBy(sort_hash, *order_by)
        )
        - value
    )
    offsets_df = bucketed_df.groupBy(key, bucket_col).agg(
        bucket_offset.alias(offset_col)
    )
    return (
        bucketed_df.join(offsets_df, [key, bucket_col])
        .withColumn(output_col, col(offset_col) + local_cumsum)
        .drop(bucket_col, offset_col)
    )


def _add_salt(df: DataFrame, spread_by: str) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "salt")
    return (
        df.withColumn(
            salt_col, pmod(xxhash64(spread_by), get_parallelism(df.sparkSession))
        ),
        salt_col,
    )
