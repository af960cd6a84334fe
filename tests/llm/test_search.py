import math
import random

import pytest

from staycast.llm.search import quantize, top_k
from staycast.sources.small import create_local_df
from tests.llm.support import table

SCHEMA = "vec_id long, embedding array<float>"
SPARSE_SCHEMA = "id long, terms array<long>, weights array<long>"


def reference_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    quantized = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    ranked = []
    for query_id, query in {row for row in quantized if row[0] % query_stride == 0}:
        dot_products = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in quantized
        )
        top_matches = sorted(
            (-score, vec_id) for score, vec_id in dot_products if vec_id != query_id
        )[:k]
        ranked += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(ranked)


@pytest.mark.parametrize(("count", "block_rows"), [(200, 17), (200, 1_000), (1, 17)])
def test_top_k_matches_brute_force(cramped, count, block_rows):
    rng = random.Random(4)
    rows = [
        (vec_id, rng.choices([0, 0, 0, 0.5, -0.25, -(2**-12)], k=6))
        for vec_id in range(count)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [0.5],
        [0.5] * 9,
    ]
    rows += [
        *zip(range(-40, 0, 5), edge_cases, strict=True),
        (None, [9.0] * 6),
        rows[0],
    ]
    vectors_df = quantize(table(cramped, rows, SCHEMA))
    assert sorted(
        top_k(vectors_df.filter("id % 5 = 0"), vectors_df, 10, block_rows).collect()
    ) == reference_top_k(rows, 5, 10)


def test_large_scores_are_exact_and_saturate_on_int64_overflow(spark):
    term_id = 10**15
    rows = [
        (1, [term_id], [2**31 + 1]),
        (2, [7, term_id], [5, 2**31 + 3]),
        (3, [term_id], [2**40]),
        (4, [term_id], [-(2**40)]),
    ]
    vectors_df = create_local_df(spark, rows, SPARSE_SCHEMA)
    scores = {
        row.id: row.score
        for row in top_k(vectors_df.filter("id = 1"), vectors_df).collect()
    }
    assert scores == {3: 2**63 - 1, 2: (2**31 + 1) * (2**31 + 3), 4: -(2**63)}


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_local_df(spark, [(1, [0], [1])], SPARSE_SCHEMA)
    empty_df = create_local_df(spark, [], SPARSE_SCHEMA)
    assert (
        top_k(single_df, empty_df).collect()
        == top_k(empty_df, single_df).collect()
        == top_k(single_df, single_df).collect()
        == []
    )
