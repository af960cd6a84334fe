"""Skew-resistant joins and window aggregates for tables with hot keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from staycast.functions.sql import exprs
from staycast.settings import HOT_KEY_ROWS, get_parallelism
from staycast.sources.scratch import stage

# Any hot key beyond this cap accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``facts`` to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself. A
    side just grouped by the key would skip that shuffle, so the key's hash is added as a join key to force it.
    """
    facts, lookup = (
        side.selectExpr("*", f"hash({key}) AS _key_hash") for side in (facts, lookup)
    )
    return facts.join(lookup, ["_key_hash", key], how).drop("_key_hash")


def join_with_salted_nulls(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join, salting null keys (which never match) so that they do not all land in one partition."""
    facts = facts.selectExpr("*", f"if({key} IS NULL, hash({spread_by}), 0) AS _spread")
    return facts.join(
        lookup.selectExpr("*", "0 AS _spread"), [key, "_spread"], "left"
    ).drop("_spread")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: Sequence,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting each ``hot`` key and replicating its ``lookup`` row for every salt value."""
    if not hot:
        return facts.join(lookup, key, how)
    num_salts = when(
        col(key).isin(*hot), get_parallelism(facts.sparkSession)
    ).otherwise(1)
    salted_lookup = lookup.withColumn("_part", explode(sequence(lit(0), num_salts - 1)))
    return (
        facts.withColumn("_part", pmod(F.hash(spread_by), num_salts))
        .join(salted_lookup, [key, "_part"], how)
        .drop("_part")
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values whose row count exceeds both the configured threshold and half the average per task.

    Counts are estimated from a small sample. This only affects how ``with_window_aggregates`` partitions its
    work, never the results.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(_SAMPLE_ROWS_AT_THRESHOLD / threshold, 1.0)
    counts = df.select(key).dropna().sample(fraction, seed=0).rollup(key).count()
    candidates = dict(
        counts.filter(f"count > {fraction * threshold}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    rows_per_task = candidates.pop(None, 0) / get_parallelism(df.sparkSession)
    return [value for value, count in candidates.items() if count > rows_per_task / 2]


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over preceding or following rows, defined by three SQL templates.

    ``over_rows`` is the window function applied to ``{value}``. ``of_block`` summarizes a whole block of rows.
    ``merged`` combines the partial results from ``{inside}`` and ``{outside}`` a row's block.
    """

    value: str
    over_rows: str
    of_block: str
    merged: str = "coalesce({inside}, {outside})"


def previous_non_null(value: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    block_sql = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value, "lag({value}) IGNORE NULLS OVER ({window})", block_sql
    )


def next_non_null(value: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    block_sql = "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowAggregate(
        value, "lead({value}) IGNORE NULLS OVER ({window})", block_sql
    )


def sum_preceding(value: str) -> WindowAggregate:
    """Build an aggregate for the sum of the preceding rows, or zero if there are none."""
    window_sql = "coalesce(sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    return WindowAggregate(value, window_sql, "sum({value})", "{inside} + {outside}")


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
    hot: Sequence,
) -> DataFrame:
    """Add window ``aggregates`` partitioned by ``keys`` and sorted by ascending ``order_by``. Keys must not be null.

    A plain window sends all rows of a key to one task, so rows whose first key is in ``hot`` are instead
    range-partitioned into *blocks*. Each block is evaluated independently, then merged with one-row summaries
    of the other blocks. ``order_by`` should be nearly unique, because ties are never split across blocks.
    """
    if not hot:
        return _apply_window(df, keys, order_by, aggregates)
    is_hot = col(keys[0]).isin(*hot)
    non_skewed = _apply_window(df.filter(~is_hot), keys, order_by, aggregates)
    return non_skewed.unionByName(
        _apply_blockwise_window(df.filter(is_hot), keys, order_by, aggregates)
    )


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    window_exprs = (
        f"{aggregate.over_rows.format(value=aggregate.value, window=window)} AS {name}"
        for name, aggregate in aggregates.items()
    )
    return df.selectExpr("*", *window_exprs)


def _apply_blockwise_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to give both consumers the same partitioning.
    num_partitions = get_parallelism(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *exprs(*keys, *order_by))
    blocks = stage(partitioned.selectExpr("*", "spark_partition_id() AS _block"))
    block_key = [*keys, "_block"]

    sort_key = f"struct({', '.join(order_by)})"
    block_aggs = []
    cross_block_aggs = {}
    merged_columns = {}
    for name, aggregate in aggregates.items():
        block_aggs.append(
            f"{aggregate.of_block.format(value=aggregate.value, position=sort_key)} AS {name}"
        )
        cross_block_aggs[f"_outside_{name}"] = WindowAggregate(
            name, aggregate.over_rows, aggregate.of_block
        )
        merged_columns[name] = expr(
            aggregate.merged.format(inside=name, outside=f"_outside_{name}")
        )

    # Safe to broadcast: the block count is at most partitions plus hot keys, regardless of data volume.
    cross_block_values = _apply_window(
        blocks.groupBy(*block_key).agg(*exprs(*block_aggs)),
        keys,
        ["_block"],
        cross_block_aggs,
    )
    return (
        _apply_window(
            blocks.repartitionById(num_partitions, "_block"),
            block_key,
            order_by,
            aggregates,
        )
        .join(broadcast(cross_block_values.drop(*aggregates)), block_key)
        .withColumns(merged_columns)
        .drop("_block", *cross_block_aggs)
    )
