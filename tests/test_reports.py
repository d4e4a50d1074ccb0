"""Test diagnostics and profiles against brute-force results or hand-computed values."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from linkrank.analytics import centrality, diagnostics, profiles
from tests import brute_force
from tests.support import TOY_EDGES, collect_by_key, make_irregular_graph, rows

GRAPH_EDGES = make_irregular_graph(50)
NODES = sorted(brute_force.get_nodes(GRAPH_EDGES))

# Synthetic edge file lines, some of them malformed.
LINES = [
    (1, "a", "1 2"),
    (2, "a", "01 2"),
    (3, "a", "7"),
    (4, "a", "5 5"),
    (5, "a", "8"),
    (6, "b", "1\t2"),
    (7, "c", ""),
]


def get_top_nodes(ranks: dict, k: int) -> list[int]:
    return sorted(ranks, key=lambda node: (-ranks[node], node))[:k]


def build_adjacency_matrix() -> np.ndarray:
    return np.array(
        [[(src, dst) in GRAPH_EDGES for dst in NODES] for src in NODES], float
    )


def test_tolerance_sweep_matches_separate_runs(edges):
    baseline_ranks = brute_force.rank_vectors(GRAPH_EDGES, tolerance=0, max_iter=5)[-1]
    expected = {}
    for tolerance, converged in ((30.0, True), (1.0, True), (1e-6, False)):
        *previous_vectors, ranks = brute_force.rank_vectors(
            GRAPH_EDGES, tolerance=tolerance, max_iter=5
        )
        top_overlap = len(
            {*get_top_nodes(ranks, 10)} & {*get_top_nodes(baseline_ranks, 10)}
        )
        l1_error = sum(
            abs(ranks.get(node, 0) - baseline_ranks.get(node, 0)) for node in NODES
        )
        expected[tolerance] = (
            len(previous_vectors),
            converged,
            top_overlap,
            pytest.approx(l1_error),
        )
    assert (
        collect_by_key(
            diagnostics.tolerance_sweep(edges(GRAPH_EDGES), list(expected), max_iter=5)
        )
        == expected
    )


def test_reset_sweep_matches_separate_runs(edges):
    expected = []
    for reset in (0.05, 0.5):
        *previous_vectors, ranks = brute_force.rank_vectors(
            GRAPH_EDGES, tolerance=0.5, reset=reset
        )
        for position, node in enumerate(get_top_nodes(ranks, 3), start=1):
            expected.append(
                (
                    reset,
                    position,
                    node,
                    pytest.approx(ranks[node]),
                    len(previous_vectors),
                )
            )
    assert (
        rows(diagnostics.reset_sweep(edges(GRAPH_EDGES), (0.05, 0.5), 3, tolerance=0.5))
        == expected
    )


def test_rank_by_follower_band_matches_brute_force(edges):
    ranks = brute_force.rank_vectors(GRAPH_EDGES)[-1]
    nodes_by_band = defaultdict(list)
    follower_counts = Counter(dst for _, dst in GRAPH_EDGES)
    for node in NODES:
        nodes_by_band[1 << follower_counts[node].bit_length() >> 1].append(node)
    expected = {}
    for band, band_nodes in nodes_by_band.items():
        band_ranks = [ranks[node] for node in band_nodes if node in ranks]
        stats = (
            (np.mean(band_ranks), min(band_ranks), max(band_ranks))
            if band_ranks
            else (None,) * 3
        )
        expected[band] = pytest.approx((len(band_nodes), len(band_ranks), *stats))
    assert (
        collect_by_key(diagnostics.rank_by_follower_band(edges(GRAPH_EDGES)))
        == expected
    )


def test_backlink_rank_shift_reports_gain_per_node(edges):
    assert collect_by_key(
        diagnostics.backlink_rank_shift(edges([(1, 2), (2, 3), (4, 3)]))
    ) == {
        2: pytest.approx((False, 1.425, 1.0, 1.425)),
        3: pytest.approx((True, 1.85, 1.85, 1.0)),
        4: pytest.approx((False, 0.575, None, None)),
    }


def test_normalized_pagerank_matches_power_iteration(edges):
    transition_matrix = build_adjacency_matrix()
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix = 0.15 / len(
        NODES
    ) + 0.85 * transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.matrix_power(transition_matrix, 4).mean(axis=0)
    actual = collect_by_key(
        centrality.normalized_pagerank(edges(GRAPH_EDGES), tolerance=0, max_iter=4)
    )
    assert actual == pytest.approx(dict(zip(NODES, expected, strict=True)))


def test_hubs_and_authorities_match_power_iteration(edges):
    adjacency = build_adjacency_matrix()
    hubs = np.ones(len(NODES))
    for _ in range(3):
        authorities = hubs @ adjacency
        hubs = adjacency @ authorities
    scores = zip(NODES, hubs / hubs.sum(), authorities / authorities.sum(), strict=True)
    expected = {
        node: pytest.approx(tuple(node_scores)) for node, *node_scores in scores
    }
    assert (
        collect_by_key(
            centrality.hubs_and_authorities(edges(GRAPH_EDGES), iterations=3)
        )
        == expected
    )


def test_degree_distribution(edges):
    assert rows(profiles.degree_distribution(edges(TOY_EDGES))) == [
        *[("in", 1, 3, 1.0), ("in", 2, 1, 0.4), ("in", 3, 1, 0.2)],
        *[
            ("out", 0, 1, 1.0),
            ("out", 1, 1, 0.8),
            ("out", 2, 2, 0.6),
            ("out", 3, 1, 0.2),
        ],
        *[
            ("out_with_backlinks", *row)
            for row in ((1, 1, 1.0), (2, 2, 0.8), (3, 2, 0.4))
        ],
    ]


def test_self_loop_is_not_counted_as_mutual_follow(edges):
    pairs = [(1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (4, 1)]
    assert collect_by_key(profiles.node_profiles(edges(pairs))) == {
        1: (2, 1, 1, "inner"),
        2: (2, 3, 1, "inner"),
        3: (1, 0, 0, "sink"),
        4: (0, 1, 0, "unfollowed"),
    }


def test_edge_file_audit_reports_counts_per_file(table):
    assert collect_by_key(profiles.edge_file_audit(table(LINES, "edge_lines"))) == {
        "a": (5, 2, 3, 2, 1, 1),
        "b": (1, 0, None, 1, 0, 0),
        "c": (1, 1, 7, 0, 0, 0),
    }


def test_counts_invalid_lines_by_reason(table):
    actual = rows(profiles.invalid_line_reasons(table(LINES, "edge_lines")))
    assert actual == [("a", "one_field", 2, 3), ("c", "blank", 1, 7)]
