"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates and queries are partitioned into blocks, and each pair of blocks forms a tile. Each tile builds an
inverted index of its candidates. Each query then accumulates its terms' weighted postings into a dense score
array and selects its top k with a partial sort. The per-tile results are merged per query.

*Sparse rows* have an ``id``, and ``terms`` and ``weights`` as two integer arrays of the same length.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from staycast.llm.tiles import partition_by_grid, iter_tile_batches
from staycast.llm.vectors import is_finite

BLOCK_ROWS = 8192

_HIT_SCHEMA = "query_id long, id long, score long"
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert ``vec_id`` and ``embedding`` to sparse rows, where term ``i`` has weight ``floor(scale * x[i])``.

    Vectors that are null or contain a null or non-finite component are dropped. Other columns are ignored.
    """
    return (
        embeddings.filter(is_finite("embedding"))
        .selectExpr(
            "bigint(vec_id) AS id",
            f"transform(embedding, x -> floor({scale} * double(x))) AS dense",
        )
        .selectExpr(
            "id",
            "array_compact(transform(dense, (weight, term) -> if(weight != 0, term, NULL))) AS terms",
            "array_remove(dense, 0L) AS weights",
        )
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Ties are broken by ascending id. Candidates that share no term with the query score 0 and are still ranked;
    candidates with the query's own id are excluded. Scores that overflow are clamped to the int64 range. Rows with a
    null id are dropped. Duplicate candidates are each ranked, duplicate queries are deduplicated, and different
    queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    candidates, queries = (
        df.select("id", "terms", "weights").dropna() for df in (candidates, queries)
    )
    queries = queries.distinct()
    block_counts = (
        max(math.ceil(df.count() / block_rows), 1) for df in (candidates, queries)
    )
    entries_df = candidates.withColumn("is_host", lit(True)).union(
        queries.withColumn("is_host", lit(False))
    )
    tiled_df = partition_by_grid(
        entries_df.withColumn("item", col("id").cast("long")).drop("id"), *block_counts
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    hits_df = tiled_df.mapInArrow(partial(_search_tiles, k=k), _HIT_SCHEMA)
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


class _Postings:
    """Inverted index over a block of candidates sorted by id, mapping each term to its row indices and weights."""

    def __init__(self, block: pa.RecordBatch):
        block = block.sort_by("item")
        self.ids = block["item"].to_numpy()
        terms = block["terms"].flatten().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        rows = block["terms"].value_parent_indices().to_numpy()[term_order]
        weights = block["weights"].flatten().to_numpy().astype(np.int64)[term_order]
        unique_terms, offsets = np.unique(terms[term_order], return_index=True)
        posting_lists = zip(
            np.split(rows, offsets)[1:], np.split(weights, offsets)[1:], strict=True
        )
        self._lists = dict(zip(unique_terms.tolist(), posting_lists, strict=True))
        self._heaviest = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Compute the inner product of one query with every candidate."""
        dtype = (
            np.int64 if self._heaviest * sum(map(abs, weights)) <= _LONG.max else object
        )
        scores = np.zeros(len(self.ids), dtype)
        for term, weight in zip(terms, weights, strict=True):
            if term in self._lists:
                rows, posting_weights = self._lists[term]
                np.add.at(
                    scores, rows, posting_weights.astype(dtype, copy=False) * weight
                )
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if dtype is object
            else scores
        )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in iter_tile_batches(batches, []):
        for candidates, queries in tiles:
            postings = _Postings(batch[candidates])
            hits = []
            for row in range(queries.start, queries.stop):
                query_id, terms, weights = (
                    batch[name][row].as_py() for name in ("item", "terms", "weights")
                )
                non_self_mask = postings.ids != query_id
                ids = postings.ids[non_self_mask]
                scores = postings.scores(terms, weights)[non_self_mask]
                top_indices = _top_k_indices(scores, k)
                hits.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    )
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*hits, strict=True))),
                ["query_id", "id", "score"],
            )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
