import random
from itertools import combinations, pairwise

import pytest

from linkrank.analytics import cohesion, components, profiles, reach, topics
from linkrank.operators.blocks import Blocks
from linkrank.operators.graph import Graph
from linkrank.plans import chains
from tests import brute_force
from tests.support import (
    collect_by_key,
    make_irregular_graph,
    rows,
    make_random_graph,
    shuffles_of,
)

pytestmark = pytest.mark.usefixtures("small_hubs", "no_broadcasts")


def make_shuffled_chain(start: int, length: int) -> list[tuple[int, int]]:
    return list(
        pairwise(random.Random(start).sample(range(start, start + length), length))
    )


@pytest.fixture
def graph_sizes(monkeypatch):
    """Record the size of the graph used to compute each iteration's state."""
    sizes = []
    original_save = Graph.save
    original_step = Blocks.step

    def spy_save(graph, state, **metrics):
        sizes.append(graph.size)
        return original_save(graph, state, **metrics)

    def spy_step(blocks, *args, **metrics):
        sizes.append(blocks._graph.size)
        return original_step(blocks, *args, **metrics)

    monkeypatch.setattr(Graph, "save", spy_save)
    monkeypatch.setattr(Blocks, "step", spy_step)
    return sizes


def test_weak_components_on_disconnected_graph_with_long_chain(edges):
    pairs = make_irregular_graph(6) + make_shuffled_chain(1000, 200)
    neighbours = brute_force.build_undirected_adjacency(pairs)
    reachable = {
        node: brute_force.bfs_distances(neighbours, node) for node in neighbours
    }
    expected = {
        node: (min(component), len(component)) for node, component in reachable.items()
    }
    assert collect_by_key(components.weak_components(edges(pairs))) == expected


def test_strong_components_on_sparse_graph_with_chained_cycles(edges):
    cycles = [
        pair
        for n in range(100, 112, 2)
        for pair in ((n, n + 1), (n + 1, n), (n, n + 2))
    ]
    pairs = make_irregular_graph(7, n_edges=35) + cycles + [(112, 112)]
    actual = components.strong_components(edges(pairs))
    assert collect_by_key(actual) == brute_force.strong_components(pairs)


def test_shortcutting_converges_in_few_steps_on_long_cycle(edges, monkeypatch):
    monkeypatch.setattr(components, "STEPS_BEFORE_SHORTCUTS", 2)
    calls, gather = [], components.gather
    monkeypatch.setattr(
        components, "gather", lambda *args: calls.append(1) or gather(*args)
    )
    chain = make_shuffled_chain(1000, 150)
    cycle = [*chain, (chain[-1][1], chain[0][0])]
    actual = collect_by_key(components.strong_components(edges(cycle)))
    assert actual == dict.fromkeys(range(1000, 1150), (1000, 150, True))
    assert len(calls) < 30


@pytest.mark.parametrize("attached", [False, True])
def test_strong_components_trim_long_chain_in_few_steps(edges, monkeypatch, attached):
    calls = []
    gather = components.gather
    join = chains.salted_join
    monkeypatch.setattr(
        components, "gather", lambda *args: calls.append(1) or gather(*args)
    )
    monkeypatch.setattr(
        chains, "salted_join", lambda *a, **k: calls.append(1) or join(*a, **k)
    )
    pairs = make_shuffled_chain(1000, 150)
    if attached:
        pairs += [(1, pairs[0][0]), *make_irregular_graph(7)]
    actual = components.strong_components(edges(pairs))
    assert collect_by_key(actual) == brute_force.strong_components(pairs)
    assert len(calls) < 30


@pytest.mark.parametrize("max_steps", [1, 16])
def test_giant_component_contraction_shrinks_graph_and_preserves_results(
    edges, graph_sizes, monkeypatch, max_steps
):
    monkeypatch.setattr(components, "MIN_EDGES_TO_FOLD", 1)
    monkeypatch.setattr("linkrank.analytics.giant.MAX_STEPS", max_steps)
    pairs = make_irregular_graph(7)
    actual = components.strong_components(edges(pairs))
    assert collect_by_key(actual) == brute_force.strong_components(pairs)
    assert (
        max_steps == 1
        or sorted({size.n_edges for size in graph_sizes})[-2] < len(pairs) / 2
    )


def test_triangle_counts_ignore_direction_duplicates_and_self_loops(edges):
    pairs = make_irregular_graph(8, n_edges=200)
    neighbours = brute_force.build_undirected_adjacency(pairs)
    expected = {}
    for node, adjacent in neighbours.items():
        closed = [b in neighbours[a] for a, b in combinations(adjacent, 2)]
        expected[node] = (
            len(adjacent),
            sum(closed),
            pytest.approx(sum(closed) / (len(closed) or 1)),
        )
    assert collect_by_key(cohesion.triangle_counts(edges(pairs + pairs))) == expected


@pytest.mark.parametrize(
    "pairs",
    [
        make_irregular_graph(9),
        make_irregular_graph(10, n_edges=300),
        list(combinations(range(9), 2)),
    ],
)
def test_core_numbers_match_brute_force_peeling(edges, pairs):
    assert collect_by_key(
        cohesion.core_numbers(edges(pairs))
    ) == brute_force.core_numbers(pairs)


def test_core_numbers_prune_converged_nodes_on_long_chain(edges, graph_sizes):
    chain = make_shuffled_chain(1000, 150)
    pairs = [
        *make_irregular_graph(10, n_nodes=400, n_edges=4000),
        (1, chain[0][0]),
        *chain,
    ]
    assert collect_by_key(
        cohesion.core_numbers(edges(pairs))
    ) == brute_force.core_numbers(pairs)
    assert len(graph_sizes) < 50 and max(graph_sizes[-1][:2]) <= 150


def test_core_estimate_updates_avoid_shuffling_one_row_per_edge(spark):
    with shuffles_of(spark) as shuffles:
        cohesion.core_numbers(make_random_graph(spark, 200, 100))
    assert sum(n_rows for n_rows, _ in shuffles) < 3 * 200 * 100


@pytest.fixture
def leaders(table, monkeypatch):
    monkeypatch.setattr(topics, "TOPICS_PER_ROW", 2)
    seeds = {"chess": [0, 1], "Chess ": [1], "música": [7, 9, -61]}
    seed_rows = [
        (topic, node)
        for topic, nodes in seeds.items()
        for node in [*nodes, *nodes, 555]
    ]
    return seeds, table(
        [*seed_rows, ("kites", 555), (None, 1), ("chess", None)], "topic_leaders"
    )


def brute_force_nearest_seeds(pairs, seeds) -> list[tuple]:
    adjacency = brute_force.build_adjacency(pairs)
    expected = []
    for node in brute_force.get_nodes(pairs):
        distances = brute_force.bfs_distances(adjacency, node)
        for topic, topic_seeds in seeds.items():
            candidates = sorted(
                (distances[seed], seed) for seed in topic_seeds if seed in distances
            )
            expected += [(topic, node, *nearest) for nearest in candidates[:1]]
    return sorted(expected)


@pytest.mark.parametrize("steps_per_pass", [1, 8])
def test_hop_distances_break_ties_by_smallest_seed_id(
    edges, leaders, monkeypatch, steps_per_pass
):
    monkeypatch.setattr(topics, "STEPS_PER_PASS", steps_per_pass)
    pairs, (seeds, seeds_df) = make_irregular_graph(12), leaders
    assert rows(
        topics.seed_hop_distances(edges(pairs), seeds_df)
    ) == brute_force_nearest_seeds(pairs, seeds)


def test_hop_distances_prune_converged_nodes_on_long_chains(
    edges, leaders, graph_sizes
):
    (seeds, seeds_df), long_chain, short_chain = (
        leaders,
        make_shuffled_chain(1000, 150),
        make_shuffled_chain(2000, 40),
    )
    connecting_edges = [
        (long_chain[-1][1], 1),
        (short_chain[-1][1], 7),
        (long_chain[50][0], short_chain[0][0]),
    ]
    pairs = (
        make_irregular_graph(12, n_nodes=400, n_edges=3000)
        + long_chain
        + short_chain
        + connecting_edges
    )
    assert rows(
        topics.seed_hop_distances(edges(pairs), seeds_df)
    ) == brute_force_nearest_seeds(pairs, seeds)
    assert len(graph_sizes) < 20 and max(graph_sizes[-1][:2]) < 200


def test_ranks_sum_to_one_per_topic(edges, leaders):
    seeds, seeds_df = leaders
    ranks = topics.topic_rank(edges(make_irregular_graph(13)), seeds_df, iterations=3)
    assert collect_by_key(ranks.groupBy("topic").sum("rank")) == pytest.approx(
        dict.fromkeys(seeds, 1.0)
    )


def test_audience_overlap_includes_pairs_without_shared_followers(edges):
    pairs = [(10, 1), (11, 1), (11, 2), (12, 2), (13, -3), (14, -3), (15, 4)]
    actual = profiles.audience_overlap(edges(pairs), k=3)
    assert rows(actual) == [(-3, 1, 0, 0.0), (-3, 2, 0, 0.0), (1, 2, 1, 1 / 3)]
    assert rows(profiles.audience_overlap(edges([(1, 2)]))) == []


def test_widest_reach_greedily_selects_accounts_with_most_new_followers(edges):
    followers = {1: [10, 11, 12], 2: [10, 11, 12], 3: [10, 11, 13], 4: [4, 1]}
    pairs = [
        (follower, node)
        for node, follower_ids in followers.items()
        for follower in follower_ids
    ]
    actual = rows(reach.widest_reach_accounts(edges(pairs)))
    assert actual == [(1, 1, 3, 3, 3), (2, 4, 2, 2, 5), (3, 3, 3, 1, 6)]
