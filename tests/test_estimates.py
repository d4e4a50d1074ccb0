import random
from itertools import count, islice, pairwise

import pytest

from linkrank.analytics import centrality
from tests import brute_force
from tests.support import collect_by_key, make_irregular_graph, rows, shuffles_of


@pytest.fixture(scope="module")
def network():
    return make_irregular_graph(20, n_nodes=900, n_edges=2500)


@pytest.fixture(scope="module")
def audiences(network):
    followers = brute_force.build_adjacency(brute_force.reverse_edges(network))
    return {
        node: brute_force.bfs_distances(followers, node)
        for node in brute_force.get_nodes(network)
    }


@pytest.fixture(scope="module")
def raw_rows():
    rng = random.Random(21)
    dst_ids = [int(rng.paretovariate(0.2)) % 10**9 for _ in range(80_000)]
    return [(rng.randrange(30_000), dst) for dst in dst_ids] + [(5, 5)] * 1000


def test_converged_ranks_are_within_one_percent_of_fixed_point(edges, network):
    reachable_cycle = [
        (9, 2001),
        (2001, 2002),
        (2002, 2003),
        (2003, 2004),
        (2004, 2001),
    ]
    pairs = brute_force.with_backlinks(network + reachable_cycle)
    active_nodes = brute_force.get_nodes(pairs)
    while active_nodes != (
        successors := {dst for src, dst in pairs if src in active_nodes}
    ):
        active_nodes = successors
    actual = collect_by_key(
        centrality.converged_ranks(edges(network + reachable_cycle))
    )
    assert actual == pytest.approx(
        brute_force.solve_ranks(pairs, active_nodes), rel=0.01
    )


def test_random_walks_estimate_rank_of_every_node(edges, network):
    exact = brute_force.solve_ranks(
        brute_force.with_backlinks(network), brute_force.get_nodes(network)
    )
    estimated = collect_by_key(centrality.random_walk_rank(edges(network)))
    assert estimated.keys() == exact.keys() and min(estimated.values()) > 0
    assert sum(abs(estimated[node] - exact[node]) for node in exact) <= 0.05 * len(
        exact
    )
    assert exact[0] > 50 and estimated[0] == pytest.approx(exact[0], rel=0.1)


def test_random_walks_include_small_contributions_from_long_merging_paths(edges):
    ids, pairs = count(2), [(0, 1), (1, 1)]
    for _ in range(60):
        shared_path = list(islice(ids, 22))
        pairs += pairwise([*shared_path, 0])
        for _ in range(25):
            pairs += pairwise([*islice(ids, 15), shared_path[0]])
    estimated = collect_by_key(
        centrality.random_walk_rank(edges(pairs)).filter("node < 2")
    )
    assert estimated == pytest.approx({0: 82.3, 1: 467.4}, rel=0.25)


def test_random_walks_depend_on_seed_but_not_on_row_order_or_partitioning(
    edges, request, monkeypatch
):
    def estimate_ranks(pairs, seed):
        return rows(centrality.random_walk_rank(edges(pairs), 4, seed, reset=0.6))

    baseline = estimate_ranks(make_irregular_graph(22), seed=1)
    request.getfixturevalue("small_hubs")
    monkeypatch.setattr(centrality, "MAX_WINDOW_ROWS", 5)
    assert (
        estimate_ranks(make_irregular_graph(22)[::-1], seed=1)
        == baseline
        != estimate_ranks(make_irregular_graph(22), seed=2)
    )


def test_converged_ranks_iterations_do_not_shuffle_one_row_per_node(edges):
    cycle = pairwise([*range(2_000), 0])
    tail = pairwise([*range(-8, 0), -1])
    with shuffles_of((edges_df := edges([*cycle, *tail])).sparkSession) as shuffles:
        actual = collect_by_key(centrality.converged_ranks(edges_df, reset=0.9))
    assert actual == pytest.approx(dict.fromkeys(range(-1, 2_000), 1), rel=0.01)
    assert sum(n_rows for n_rows, _ in shuffles) < 12 * 2_000
