"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed
to the nearest vertex +/- e(i). A bucket id concatenates several such hashes. In addition to its
own bucket, each vector probes the next closest buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

ROTATION_ROUNDS = 3
MIN_DIMENSION = 16
VALUES_PER_STEP = 1 << 17
VECTORS_PER_BUCKET = 128
TUNING_SAMPLE_PAIRS = 1_000


def padded_dimension(dimension: int) -> int:
    """Return the power-of-two dimension to which vectors are zero-padded."""
    return max(1 << (dimension - 1).bit_length(), MIN_DIMENSION)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the last axis in O(d log d)."""
    for _ in range(values.shape[-1].bit_length() - 1):
        even, odd = values[..., 0::2], values[..., 1::2]
        values = np.concatenate([even + odd, even - odd], axis=-1)
    return values


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow."""
    scaled = _scale_by_max_abs(vectors)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _scale_by_max_abs(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH index parameters: the number of hash tables, hashes per bucket id and probes per table."""

    n_tables: int
    n_polytopes: int
    n_probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, dimension: int, threshold: float, recall: float
    ) -> "CrossPolytopeHash":
        """Choose parameters that keep buckets small and reach ``recall`` at ``threshold``.

        Single-table recall is estimated on random pairs whose cosine similarity is the threshold.
        """
        padded_dim = padded_dimension(dimension)
        n_polytopes = math.ceil(
            math.log(max(n_vectors / VECTORS_PER_BUCKET, 2), 2 * padded_dim)
        )
        single_table = cls(1, n_polytopes, n_probes=n_polytopes + 1)

        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, TUNING_SAMPLE_PAIRS, padded_dim)
        )
        left = unit_vectors(left)
        orthogonal = unit_vectors(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left_buckets = single_table.buckets(left)[:, 0]
        right_buckets = single_table.buckets(right)[:, 0]
        collision_rate = (
            (
                (left_buckets == right_buckets[:, :1])
                | (right_buckets == left_buckets[:, :1])
            )
            .any(axis=1)
            .mean()
        )
        miss_rate = 1 - min(max(collision_rate, 1 / TUNING_SAMPLE_PAIRS), 0.9)
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, with the primary bucket first.

        All operations are elementwise, so a vector's buckets are deterministic across machines.
        """
        padded_dim = padded_dimension(vectors.shape[1])
        shape = (ROTATION_ROUNDS, self.n_polytopes, 1, self.n_tables, padded_dim)
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)
        chunk_size = max(VALUES_PER_STEP // signs[0].size, 1)
        bucket_chunks = []
        for start in range(0, len(vectors), chunk_size):
            scaled = _scale_by_max_abs(vectors[start : start + chunk_size])
            rotated = np.pad(scaled, ((0, 0), (0, padded_dim - scaled.shape[1])))[
                :, None
            ]
            for sign_flips in signs:
                rotated = hadamard_transform(rotated * sign_flips)
            bucket_chunks.append(self._best_buckets(rotated))
        return np.concatenate(bucket_chunks)

    def _best_buckets(self, rotations: np.ndarray) -> np.ndarray:
        """Beam-search the polytopes, scoring each vertex by its squared gap to the nearest one."""
        shape = rotations.shape[1:3]
        buckets = np.zeros((*shape, 1), np.int64)
        costs = np.zeros((*shape, 1))
        for rotated in rotations:
            axes = np.argsort(-np.abs(rotated), axis=-1, kind="stable")[
                ..., : self.n_probes
            ]
            values = np.take_along_axis(rotated, axes, axis=-1)
            vertices = 2 * axes + (values < 0)
            gaps = np.abs(values[..., :1]) - np.abs(values)
            buckets = (
                buckets[..., None] * 2 * rotated.shape[-1] + vertices[..., None, :]
            )
            costs = (costs[..., None] + gaps[..., None, :] ** 2).reshape(*shape, -1)
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.n_probes]
            buckets = np.take_along_axis(buckets.reshape(*shape, -1), best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return buckets
