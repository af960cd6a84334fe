"""SimHash near-duplicate detection, using anchor points to generate candidate pairs.

Anchor points (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014) are
the codewords of a covering code. Each fingerprint is indexed under its nearest anchor (``is_host``) and probes every
anchor within the covering radius plus the threshold. By the triangle inequality, it is compared with every
fingerprint within the threshold.

A single code over all 64 bits would need about 10,000 probes per fingerprint for a distance of 3. But if two
fingerprints differ in at most 3 bits, one of their halves differs in at most 1. So each half is covered by a Hamming
code of radius 1 and searched with threshold 1. This takes 16 probes per half and has no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from staycast.llm.components import (
    MAX_CONTRACTION_EDGES,
    EDGE_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from staycast.llm.hot_groups import (
    deduplicate_by_key,
    row_key,
    salted_join,
    unique_column_name,
    with_group_min,
)
from staycast.llm.texts import shingle_hashes, to_utf8_bytes
from staycast.llm.tiles import partition_by_bucket, iter_tile_batches
from staycast.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components, with an edge between fingerprints within Hamming distance ``max_distance``.
    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. ``component_id``
    is null only if every id in the group is null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    grouped_df = _group_by_fingerprint(documents, shingle_words, max_distance)
    components_df = with_group_min(
        grouped_df, "component_id", col("key.id"), key="group", spread_by="key"
    )
    return components_df.select(
        col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``simhash_groups``, preserving all columns."""
    grouped_df = _group_by_fingerprint(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "key")
    min_key = F.min(struct(isnull("key.id"), "key"))["key"]
    canonical_keys_df = stage(
        grouped_df.groupBy("group").agg(min_key.alias(key_col)).select(key_col)
    )
    deduplicated_df = deduplicate_by_key(
        documents.withColumn(key_col, row_key("doc_id", "text")), key_col
    )
    return deduplicated_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(to_utf8_bytes(text_col))


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges between distinct fingerprints, with the same components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS // 2 - 1}, not {max_distance}"
        )
    distinct_df = stage(
        fingerprints.select(col("fingerprint").alias("item")).distinct()
    )
    max_edges = MAX_CONTRACTION_EDGES.of(distinct_df.sparkSession)
    find_pairs = partial(_find_close_pairs, max_distance=max_distance)
    partitioned_df = partition_by_bucket(
        build_anchor_entries(distinct_df, max_distance), ["anchor"]
    )
    return partitioned_df.mapInArrow(
        lambda batches: contract_edges(find_pairs(batches), max_edges), EDGE_SCHEMA
    )


def build_anchor_entries(items: DataFrame, max_distance: int) -> DataFrame:
    """Index each fingerprint ``item`` under one ``anchor`` per segment, and emit probes for all anchors within 2 bits.

    The segment count ensures that matching fingerprints differ by at most one bit in some segment. The code covers
    the segment's bits from position 1 on. A word's syndrome is the position to flip to reach the nearest anchor,
    and flipping any two positions whose XOR is the syndrome reaches another. Flipping position 0 is a no-op.
    """
    n_segments = max_distance // 2 + 1
    check_bits = (_BITS // n_segments).bit_length() - 1
    width = 2**check_bits
    parity_masks = (
        _long_literal(sum(1 << pos for pos in range(width) if pos >> bit & 1))
        for bit in range(check_bits)
    )
    syndrome = " + ".join(
        f"bit_count(word & {mask}) % 2 * {2**bit}"
        for bit, mask in enumerate(parity_masks)
    )
    word = (
        f"shiftrightunsigned(item, segment * {width}) & {_long_literal(2**width - 1)}"
    )
    codeword = "shiftrightunsigned(word ^ shiftleft(1L, flip) ^ shiftleft(1L, flip ^ syndrome), 1)"
    return (
        items.selectExpr("item", f"explode(sequence(0, {n_segments - 1})) AS segment")
        .selectExpr("*", f"{word} AS word")
        .selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", f"explode(sequence(-1, {width - 1})) AS turn")
        .selectExpr("*", "greatest(turn, 0) AS flip")
        .filter("flip = 0 OR flip < (flip ^ syndrome)")
        .selectExpr(
            f"{codeword} * {n_segments} + segment AS anchor",
            "item",
            "turn < 0 AS is_host",
        )
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (the smallest fingerprint in its component)."""
    key = row_key("doc_id", "text").alias("key")
    hashed_df = stage(
        documents.select(key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    roots_df = connected_components(
        build_fingerprint_edges(hashed_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = salted_join(hashed_df, roots_df, ["fingerprint"], spread_by="key")
    return stage(
        joined_df.select(
            "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
        )
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Edges]:
    for batch, tiles in iter_tile_batches(batches, ["anchor"]):
        items = batch["item"].to_numpy()
        bits = items.view(np.uint64)
        for build_rows, probe_rows in tiles:
            if (
                probe_rows.stop - build_rows.start == 2
                and items[build_rows.start] == items[probe_rows.start]
            ):
                continue
            distance = np.bitwise_count(bits[build_rows, None] ^ bits[probe_rows])
            build_indices, probe_indices = np.nonzero(
                (distance > 0) & (distance <= max_distance)
            )
            if build_indices.size:
                yield items[build_rows][build_indices], items[probe_rows][probe_indices]


def _long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"({bits - (bits >> 63 << 64)}L)"
