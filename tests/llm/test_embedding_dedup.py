import math
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    unit_vectors,
)
from linkrank.llm.embedding_dedup import embedding_groups
from tests.llm.support import sort_rows, min_id_per_component, with_conflicting_columns
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(vectors: list[tuple]) -> list[tuple]:
    valid = {
        row: (unit_vectors(np.array([vector]))[0], (label, len(vector)))
        for row, (_, vector, label) in enumerate(vectors)
        if label is not None and vector and None not in vector
        if all(map(math.isfinite, vector)) and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(valid, 2)
        if valid[a][1] == valid[b][1] and valid[a][0] @ valid[b][0] >= 0.93
    ]
    ids = [vec_id for vec_id, *_ in vectors]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(ids)).tolist()
    groups = min_id_per_component(ids, edges)
    return sort_rows(
        (i, n, group, i == group) for i, n, group in zip(ids, degrees, groups)
    )


def make_edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 24))
    clustered = [
        centroids[max(i % 18 - 6, 0)] + rng.normal(scale=0.25, size=24)
        for i in range(360)
    ]
    vectors = [
        (100 + i, vector.tolist(), i % 7 // 6) for i, vector in enumerate(clustered)
    ]
    vectors += [(500 + i, centroids[0].tolist(), 0) for i in range(40)]
    vectors += [(600 + i, [math.cos(i / 3), math.sin(i / 3)], 0) for i in range(10)]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf]]
    for vec_id, invalid_vector in enumerate(invalid_vectors):
        vectors += [(vec_id, invalid_vector, 0), (10 + vec_id, invalid_vector, 0)]
    vectors += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1e300, 1e299], 0)]
    return vectors + [
        (None, [1e-300, 0.0], 0),
        (None, [5.0], 3),
        (30, [2.0], 4),
        (30, [2.0], 4),
    ]


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(32))
    assert (np.abs(matrix) == 1).all() and (matrix @ matrix.T == 32 * np.eye(32)).all()


@pytest.mark.parametrize("n_vectors", [1_000, 10**6, 10**9])
def test_tuning_preserves_recall_as_buckets_shrink(n_vectors):
    lsh = CrossPolytopeHash.tuned(n_vectors, 64, threshold=0.93, recall=0.99)
    base, unrelated = map(
        unit_vectors, np.random.default_rng(5).normal(size=(2, 500, 64))
    )
    orthogonal = unit_vectors(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )

    def collision_rate(other):
        left = lsh.buckets(base)
        right = lsh.buckets(other)
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal) >= 0.975
    assert collision_rate(unrelated) <= 0.01 + 150 / n_vectors


@pytest.mark.parametrize("tile_side", [512, 16])
def test_neighbor_counts_and_groups_match_brute_force(table, monkeypatch, tile_side):
    monkeypatch.setattr("linkrank.llm.embedding_dedup.TILE_SIDE", tile_side)
    embeddings = with_conflicting_columns(
        table(make_edge_case_vectors(), EMBEDDING_SCHEMA).repartition(3)
    )
    assert rows(
        embedding_groups(embeddings, recall=1 - 1e-7)
    ) == brute_force_duplicates(make_edge_case_vectors())


def test_empty_input_returns_no_rows(table):
    assert rows(embedding_groups(table([], EMBEDDING_SCHEMA))) == []
