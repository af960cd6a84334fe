"""Deduplication: keep the first row per key in a given order, or list the duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.functions.sql import derive_columns
from staycast.operators.skew import find_hot_keys, with_window_aggregates, sum_preceding
from staycast.sources.scratch import stage


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order_by`` columns ascending with nulls last.

    Uses an aggregation rather than a window, so partial aggregation removes duplicates before the shuffle.
    """
    first_row = expr(
        f"min_by(struct(*), struct({', '.join(_nulls_last(order_by))})) AS _first"
    )
    return df.groupBy(*keys).agg(first_row).select("_first.*")


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that ``dedup_keep_first`` removes, numbered from 2 in ``copy_no``.

    List the highest-cardinality column first in ``keys``. Ties are broken arbitrarily, so that even a very
    large group of exact duplicates can be split across tasks.
    """
    staged = stage(df)
    numbered = with_window_aggregates(
        derive_columns(staged, _tie="monotonically_increasing_id()"),
        keys,
        [*_nulls_last(order_by), "_tie"],
        {"_earlier": sum_preceding("1")},
        find_hot_keys(staged, keys[0]),
    )
    return derive_columns(numbered.filter("_earlier > 0"), copy_no="_earlier + 1").drop(
        "_tie", "_earlier"
    )


def _nulls_last(columns: Sequence[str]) -> list[str]:
    return [sort_key for name in columns for sort_key in (f"{name} IS NULL", name)]
