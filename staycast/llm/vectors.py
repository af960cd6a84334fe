"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated first and weighted by their count. A pair may collide in several buckets but is
counted only in the first, as determined from the vectors' hash codes. Each task therefore emits one row per linked
vector, with its link count and a neighbour to connect to, and the pairs themselves are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from staycast.llm.components import connected_components, find_local_roots
from staycast.llm.cross_polytope import CrossPolytopeHash, probes_bucket
from staycast.llm.hot_groups import salted_join
from staycast.llm.tiles import partition_by_bucket, iter_tile_batches
from staycast.sources.scratch import stage

MIN_COSINE = 0.93

_BUCKET_KEY = ("code", "table", "space")
_MATCH_SCHEMA = "item long, links long, node long, parent long"


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and all of its components are finite numbers."""
    all_finite = forall(
        vector_col, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.9999,
    bucket_rows: int = 256,
    probes: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` to other rows, ``component_id`` (smallest reachable id) and ``kept`` per row.

    Rows are linked if they have the same ``label`` and ``embedding`` dimension, and a double-precision cosine
    similarity of at least ``min_cosine``. There are no false positives. A pair exactly at the threshold is found
    with probability ``recall``, regardless of table size; identical vectors are always found.

    A row has no links if its id, label or vector is null, or if the vector is zero, empty or not finite.
    Duplicate rows link to each other and are preserved in the output. Rows that share an id are treated as one
    node when computing connected components. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    is_eligible = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
    )
    digest = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    hashed = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        xxhash64("label", size("embedding")).alias("space"),
        when(is_eligible & is_finite("embedding"), digest).alias("digest"),
    )
    aggregates = (
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    distinct = (
        hashed.filter("digest IS NOT NULL").groupBy("digest", "space").agg(*aggregates)
    )
    distinct = stage(distinct.withColumn("item", monotonically_increasing_id()))

    max_space_size = (
        distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    hasher = CrossPolytopeHash.plan(
        max_space_size, min_cosine, recall, bucket_rows, probes, seed
    )
    verify = partial(_verify_candidate_pairs, hasher=hasher, min_cosine=min_cosine)
    matches = stage(
        partition_by_bucket(_entries(distinct, hasher), _BUCKET_KEY).mapInArrow(
            verify, _MATCH_SCHEMA
        )
    )

    results_by_digest = (
        distinct.join(
            matches.groupBy("item").agg(F.sum("links").alias("links")), "item", "left"
        )
        .join(connected_components(matches.select("node", "parent")), "node", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, node) AS root",
        )
    )
    return (
        salted_join(
            hashed.select("vec_id", "digest"),
            results_by_digest,
            ["digest"],
            spread_by="vec_id",
        )
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _entries(distinct_vectors: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Per vector and hash table, emit a build-side row for its own bucket and a probe-side row per probed bucket."""

    @arrow_udf("array<long>")
    def compute_bucket_codes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), hasher.tables, hasher.probes), np.int64)
        for length in np.unique(lengths):
            codes[lengths == length] = hasher.codes(
                _l2_normalize(vectors.filter(lengths == length))
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * hasher.tables * hasher.probes, codes.ravel()
        )

    return (
        distinct_vectors.withColumn("codes", compute_bucket_codes("embedding"))
        .selectExpr("*", f"explode(sequence(0, {hasher.tables - 1})) AS table")
        .selectExpr("*", f"explode(sequence(-1, {hasher.probes - 1})) AS probe")
        .selectExpr(
            "*",
            f"codes[table * {hasher.probes} + greatest(probe, 0)] AS code",
            "probe < 0 AS is_host",
        )
        .drop("digest", "probe")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in iter_tile_batches(batches, _BUCKET_KEY):
        items, nodes, copies, tables = (
            batch[name].to_numpy() for name in ("item", "node", "copies", "table")
        )
        codes = (
            batch["codes"]
            .flatten()
            .to_numpy()
            .reshape(-1, hasher.tables, hasher.probes)
        )
        links = np.zeros(batch.num_rows, np.int64)
        parents = nodes.copy()
        for build_rows, probe_rows in tiles:
            cosines = (
                _l2_normalize(batch["embedding"][build_rows])
                @ _l2_normalize(batch["embedding"][probe_rows]).T
            )
            i, j = np.nonzero(cosines >= min_cosine)
            i, j = _deduplicate_pairs(
                i + build_rows.start,
                j + probe_rows.start,
                items,
                codes,
                tables[build_rows.start],
            )
            if i.size:
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                linked, roots = find_local_roots(i, j)
                parents[linked] = nodes[roots]
        yield pa.record_batch(
            {"item": items, "links": links, "node": nodes, "parent": parents}
        ).filter(links > 0)


def _deduplicate_pairs(
    build_idx: np.ndarray,
    probe_idx: np.ndarray,
    items: np.ndarray,
    codes: np.ndarray,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in an earlier hash table, or in this one with a smaller build-side item id."""
    is_new = (items[build_idx] < items[probe_idx]) | ~probes_bucket(
        codes[build_idx, table], codes[probe_idx, table]
    )
    for earlier_table in range(table):
        build_idx = build_idx[is_new]
        probe_idx = probe_idx[is_new]
        build_codes = codes[build_idx, earlier_table]
        probe_codes = codes[probe_idx, earlier_table]
        is_new = ~probes_bucket(build_codes, probe_codes) & ~probes_bucket(
            probe_codes, build_codes
        )
        if not is_new.any():
            break
    return build_idx[is_new], probe_idx[is_new]


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale non-zero vectors of equal dimension to unit norm without overflowing."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
