"""Multiprobe cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash rotates a vector and returns the nearest of 128 signed axes. The rotation consists of three rounds of
random sign flips and a fast Hadamard transform. Each table concatenates several hashes into a bucket code, and a
vector probes the next closest buckets in addition to its own.
"""

import math
from dataclasses import dataclass

import numpy as np

AXES = 64

_ROTATION_STEPS = 3
_MAX_HASHES = 8
_TRIAL_PAIRS = 4096

# Vectors are rotated in chunks of about this many array elements.
_PORTION = 2**18


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` independent tables, each using ``hashes`` hash functions and probing ``probes`` buckets."""

    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        num_vectors: int,
        cosine: float,
        recall: float,
        bucket_rows: int,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Choose enough hashes for a target bucket size of ``bucket_rows``, and enough tables to reach ``recall``.

        Recall is estimated on random pairs at the given cosine similarity. More similar pairs have higher recall.
        """
        num_hashes = min(
            max(math.ceil(math.log(max(num_vectors, 1) / bucket_rows, 2 * AXES)), 1),
            _MAX_HASHES,
        )
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, num_hashes, AXES)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        left = _top_probe_codes(left, probes)
        right = _top_probe_codes(right, probes)
        num_misses = np.count_nonzero(
            ~probes_bucket(left, right) & ~probes_bucket(right, left)
        )
        num_tables = math.ceil(
            math.log(1 - recall) / math.log((num_misses + 1) / (_TRIAL_PAIRS + 2))
        )
        return cls(num_tables, num_hashes, probes, seed)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket codes to probe for each vector and table. The first is the vector's own bucket."""
        num_vectors, dim = vectors.shape
        padded_dim = max(1 << (dim - 1).bit_length(), AXES)
        rotations = self.tables * self.hashes
        signs = np.random.default_rng([self.seed, padded_dim]).choice(
            [-1.0, 1.0], (_ROTATION_STEPS, padded_dim, 1, rotations)
        )
        codes = []
        for chunk in np.array_split(
            vectors,
            min(
                math.ceil(num_vectors * rotations * padded_dim / _PORTION), num_vectors
            ),
        ):
            rotated = np.pad(chunk.T, ((0, padded_dim - dim), (0, 0)))[:, :, None]
            for sign_flips in signs:
                rotated = hadamard_transform(rotated * sign_flips)
            projections = np.moveaxis(rotated[:AXES], 0, -1).reshape(
                -1, self.hashes, AXES
            )
            codes.append(_top_probe_codes(projections, self.probes))
        return np.concatenate(codes).reshape(num_vectors, self.tables, self.probes)


def probes_bucket(query_codes: np.ndarray, candidate_codes: np.ndarray) -> np.ndarray:
    """Check row by row whether the query probes the candidate's own bucket, given codes from one table."""
    return (query_codes == candidate_codes[:, :1]).any(axis=1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape = values.shape
    for level in range(shape[0].bit_length() - 1):
        halves = values.reshape(2**level, 2, -1)
        values = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return values.reshape(shape)


def _top_probe_codes(projections: np.ndarray, probes: int) -> np.ndarray:
    """Return each row's best codes (one signed axis per hash), ranked by summed squared gaps to the nearest axes."""
    num_rows = len(projections)
    codes = np.zeros((num_rows, 1), np.int64)
    costs = np.zeros((num_rows, 1))
    for values in np.moveaxis(projections, 1, 0):
        top_axes = np.argsort(-np.abs(values), axis=1, kind="stable")[:, :probes]
        top_values = np.take_along_axis(values, top_axes, axis=1)
        squared_gaps = (np.abs(top_values[:, :1]) - np.abs(top_values)) ** 2
        codes = (
            codes[:, :, None] * 2 * AXES + (2 * top_axes + (top_values < 0))[:, None, :]
        ).reshape(num_rows, -1)
        costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(num_rows, -1)
        best_indices = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        codes = np.take_along_axis(codes, best_indices, axis=1)
        costs = np.take_along_axis(costs, best_indices, axis=1)
    return codes
