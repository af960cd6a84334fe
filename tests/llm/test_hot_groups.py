"""Tests for the skew-handling helpers that distribute large groups across tasks."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from staycast.llm.components import EDGE_SCHEMA, connected_components
from staycast.llm.hot_groups import look_up, with_group_min, with_exclusive_cumsum
from staycast.llm.tiles import partition_by_bucket, iter_tile_batches
from staycast.sources.small import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import column, new_session_with_conf

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def skewed(cramped):
    """Return a DataFrame where half the rows have key 0, in a session with partition coalescing disabled."""
    overrides = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    base_conf = {
        name: value
        for name, value in cramped.conf.getAll.items()
        if "staycast" in name or "Broadcast" in name
    }
    return (
        new_session_with_conf(cramped, base_conf | overrides)
        .range(NUM_ROWS)
        .selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    )


@pytest.mark.parametrize(
    "attach",
    [
        lambda df: look_up(
            df, df.groupBy("key").agg(F.min("id").alias("found")), ["key"], "id"
        ),
        lambda df: with_group_min(df, "found", col("id"), "key", "id"),
    ],
    ids=["look_up", "with_group_min"],
)
def test_hot_key_lookup_is_distributed_across_partitions(skewed, attach):
    rows = attach(skewed).withColumn("task", spark_partition_id()).collect()
    assert len(rows) == NUM_ROWS and all(row.found == row.key for row in rows)
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 4


def test_cumsum_is_distributed_and_independent_of_partitioning(spark, skewed):
    def with_rank(df):
        ranked_df = with_exclusive_cumsum(df, "rank", lit(1), "key", [col("id")])
        return ranked_df.withColumn("task", spark_partition_id())

    rows = with_rank(skewed).collect()
    assert sorted(row.rank for row in rows if row.key == 0) == list(
        range(NUM_ROWS // 2)
    )
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 4
    baseline_df = with_rank(create_local_df(spark, skewed.collect(), skewed.schema))
    assert {row.id: row.rank for row in baseline_df.collect()} == {
        row.id: row.rank for row in rows
    }


def test_tiles_are_bounded_and_cover_each_bucket_pair_once(cramped):
    def generate_pairs(batches):
        for batch, tiles in iter_tile_batches(batches, ["bucket"]):
            items = batch["item"].to_pylist()
            for left_slice, right_slice in tiles:
                yield pa.record_batch(
                    {
                        "pairs": [
                            [
                                [left, right]
                                for left in items[left_slice]
                                for right in items[right_slice]
                            ]
                        ]
                    }
                )

    rows = [(0 if item < 100 else item // 3, item, item % 5 < 2) for item in range(160)]
    partitioned_df = partition_by_bucket(
        create_local_df(cramped, rows, "bucket long, item long, is_host boolean"),
        ["bucket"],
    )
    tiles = column(
        partitioned_df.mapInArrow(generate_pairs, "pairs array<array<long>>"), "pairs"
    )
    left_rows, right_rows = (
        [row for row in rows if row[2] == is_host] for is_host in (True, False)
    )
    expected = [
        [left, right]
        for left_key, left, _ in left_rows
        for right_key, right, _ in right_rows
        if left_key == right_key
    ]
    assert sorted(pair for tile in tiles for pair in tile) == expected
    assert max(map(len, tiles)) < 2 * 16 * 16


def test_connected_components_handles_long_chains_and_large_stars(cramped):
    rng = random.Random(2)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 900)
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[300:600])]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(160)] * 2
    roots = connected_components(
        create_local_df(cramped, rng.sample(edges, len(edges)), EDGE_SCHEMA)
    ).collect()
    assert sorted(roots) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
