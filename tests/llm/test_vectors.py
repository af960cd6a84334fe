import math

import numpy as np
import pytest

from staycast.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_bucket,
)
from staycast.llm.vectors import MIN_COSINE, embedding_groups
from tests.llm.support import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<float>, label int"


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(count: int, dim: int, rng: np.random.Generator) -> np.ndarray:
    vectors = rng.standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def meets_cosine_threshold(left_row: tuple, right_row: tuple) -> bool:
    (_, left, left_label), (_, right, right_label) = left_row, right_row
    if (
        left_label is None
        or left_label != right_label
        or not left
        or not right
        or len(left) != len(right)
    ):
        return False
    left, right = (
        np.array(vector, np.float32).astype(float) for vector in (left, right)
    )
    with np.errstate(all="ignore"):
        return bool(
            left @ right / np.linalg.norm(left) / np.linalg.norm(right) >= MIN_COSINE
        )


def test_edges_and_groups_match_brute_force(cramped):
    rng = np.random.default_rng(5)
    centres = random_unit_vectors(40, 48, rng)
    chain = [random_unit_vectors(1, 100, rng)]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.95, rng))
    cluster = random_vectors_at_cosine(centres[[0] * 70], 0.966, rng)
    batches = [
        centres,
        random_vectors_at_cosine(centres, 0.9301, rng),
        random_vectors_at_cosine(centres, 0.9299, rng),
        cluster,
        centres[[1] * 30],
        *chain,
    ]
    labelled = [(vector.tolist(), 1) for vectors in batches for vector in vectors]
    labelled += [(centres[2].tolist(), label) for label in (2, None, None)] + [
        ((1e30 * centres[3]).tolist(), 1)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.1],
        [2.0],
    ]
    rows = [
        (1000 - i, *row)
        for i, row in enumerate(labelled + [(vector, 1) for vector in edge_cases * 2])
    ]
    rows += rows[4:6]

    other_rows = (rows[:i] + rows[i + 1 :] for i in range(len(rows)))
    adjacency = [
        [other[0] for other in candidates if meets_cosine_threshold(row, other)]
        for row, candidates in zip(rows, other_rows, strict=True)
    ]
    ids = [row[0] for row in rows]
    roots = reference_connected_components(
        ids,
        (
            (src, dst)
            for src, neighbours in zip(ids, adjacency, strict=True)
            for dst in neighbours
        ),
    )
    expected = [
        (vec_id, len(neighbours), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, neighbours in zip(ids, adjacency, strict=True)
    ]
    assert sorted(
        embedding_groups(table(cramped, rows, SCHEMA), bucket_rows=1).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("vectors", "length"), [(1_000, 64), (10**6, 20), (10**9, 200)]
)
def test_lsh_plan_meets_target_recall_with_few_false_positives_at_any_scale(
    vectors, length
):
    rng = np.random.default_rng(8)
    hasher = CrossPolytopeHash.plan(
        vectors, MIN_COSINE, recall=0.99, bucket_rows=256, probes=3, seed=1
    )
    queries = random_unit_vectors(500, length, rng)

    def measure_collision_rate(cosine: float) -> float:
        left_codes, right_codes = (
            hasher.codes(side).swapaxes(0, 1)
            for side in (queries, random_vectors_at_cosine(queries, cosine, rng))
        )
        return np.any(
            [
                probes_bucket(a, b) | probes_bucket(b, a)
                for a, b in zip(left_codes, right_codes, strict=True)
            ],
            axis=0,
        ).mean()

    assert measure_collision_rate(MIN_COSINE) > 0.975
    assert measure_collision_rate(0.0) < 150 / vectors


def test_fast_hadamard_transform_matches_matrix_multiplication():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    values = np.random.default_rng(1).standard_normal((16, 3))
    assert hadamard_transform(values) == pytest.approx(matrix @ values)


@pytest.mark.parametrize(
    "rows", [[], [(None, [1.0], 1)] * 2], ids=["empty", "without ids"]
)
def test_empty_input_and_null_ids_form_no_groups(spark, rows):
    assert embedding_groups(table(spark, rows, SCHEMA)).collect() == [
        (None, 0, None, True)
    ] * len(rows)
