"""Connected components of a graph stored as an edge list.

Small-star and large-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) alternate
until every component is a star rooted at its smallest node. Each iteration also contracts edges locally within each
partition, which greatly reduces the number of iterations. The edge count never increases.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staycast.llm.hot_groups import with_group_min
from staycast.settings import IntSetting
from staycast.sources.scratch import stage

EDGE_SCHEMA = "node long, parent long"

# Approximate number of edges that a task contracts at a time.
MAX_CONTRACTION_EDGES = IntSetting("spark.staycast.llm.contractedLinks", 500_000)

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges_df`` must match ``EDGE_SCHEMA``. Edge direction and duplicates are ignored. Each iteration is materialized.
    """
    max_edges = MAX_CONTRACTION_EDGES.of(edges_df.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (
                (batch["node"].to_numpy(), batch["parent"].to_numpy())
                for batch in batches
            ),
            max_edges,
        )

    while True:
        edges_df = stage(
            edges_df.hint("rebalance", "parent").mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("parent", "root")
        edges_df = _large_star(_small_star(edges_df))


def contract_edges(
    edge_batches: Iterable[Edges], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract about ``max_edges`` edges at a time, yielding ``EDGE_SCHEMA`` batches with the same connectivity."""
    buffer, num_edges = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        num_edges += len(batch[0])
        if num_edges >= max_edges:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(buffer)


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _to_star_edges(edge_batches: list[Edges]) -> pa.RecordBatch:
    nodes, roots = find_local_roots(
        *map(np.concatenate, zip(*edge_batches, strict=True))
    )
    return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parent edges, or both a parent and a child."""
    nodes_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        nodes_df.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_df = with_group_min(
        edges_df, "lowest", col("parent"), key="node", spread_by="parent"
    )
    return stage(
        with_min_df.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        ).distinct()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent, if it has one."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    with_min_df = with_group_min(
        bidirectional_df,
        "lowest",
        col("neighbour"),
        key="centre",
        spread_by="neighbour",
    )
    return with_min_df.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(lowest, centre) AS parent"
    )
