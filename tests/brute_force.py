"""Brute-force reference implementations of the graph algorithms, on sets of ``(src, dst)``."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def get_nodes(edges) -> set[int]:
    return {node for edge in edges for node in edge}


def build_adjacency(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(edges) -> set[tuple[int, int]]:
    return {(dst, src) for src, dst in edges}


def build_undirected_adjacency(edges) -> dict[int, set[int]]:
    adjacency = build_adjacency({*edges, *reverse_edges(edges)})
    return {node: neighbors - {node} for node, neighbors in adjacency.items()}


def with_backlinks(edges) -> set[tuple[int, int]]:
    followers = {src for src, _ in edges}
    return set(edges) | {(dst, src) for src, dst in edges if dst not in followers}


def rank_vectors(
    edges, backlinks=True, tolerance=30, max_iter=25, reset="0.15"
) -> list[dict]:
    """Return the initial rank vector and the one after each iteration, using exact arithmetic."""
    adjacency = build_adjacency(with_backlinks(edges) if backlinks else edges)
    reset = Fraction(str(reset))
    vectors = [dict.fromkeys(adjacency, Fraction(1))]
    while vectors[-1] and len(vectors) <= max_iter:
        old_ranks, new_ranks = vectors[-1], {}
        for src, rank in old_ranks.items():
            for dst in adjacency[src]:
                new_ranks[dst] = new_ranks.get(dst, reset) + (1 - reset) * rank / len(
                    adjacency[src]
                )
        vectors.append(new_ranks)
        if (
            max(
                abs(new_ranks.get(node, 0) - old_ranks.get(node, 0))
                for node in old_ranks | new_ranks
            )
            < tolerance
        ):
            break
    return [{node: float(rank) for node, rank in vector.items()} for vector in vectors]


def solve_ranks(edges, ranked_nodes) -> dict[int, float]:
    """Solve for the PageRank fixed point when exactly ``ranked_nodes`` have a rank."""
    index = {node: i for i, node in enumerate(ranked_nodes)}
    adjacency = build_adjacency(edges)
    coefficients = np.eye(len(index))
    for src, dst in edges:
        if src in index:
            coefficients[index[dst], index[src]] -= 0.85 / len(adjacency[src])
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15)), strict=True
        )
    )


def bfs_distances(adjacency: dict[int, set[int]], start: int) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def strong_components(edges) -> dict[int, tuple[int, int, bool]]:
    adjacency = build_adjacency(edges)
    distances = {node: bfs_distances(adjacency, node) for node in get_nodes(edges)}
    result = {}
    for node, reachable in distances.items():
        component = {other for other in reachable if node in distances[other]}
        result[node] = (
            min(component),
            len(component),
            bool(adjacency[node]) and component == set(reachable),
        )
    return result


def core_numbers(edges) -> dict[int, int]:
    remaining = build_undirected_adjacency(edges)
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].remove(node)
    return cores


def suggest_follows(edges, k: int) -> list[tuple[int, int, int, int]]:
    adjacency, result = build_adjacency(edges), []
    for node, followees in sorted(adjacency.items()):
        path_counts = Counter(
            candidate
            for followee in followees
            for candidate in adjacency[followee] - followees - {node}
        )
        top_k = sorted(path_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        result += [
            (node, position, *entry) for position, entry in enumerate(top_k, start=1)
        ]
    return result


def modularity(edges, community: dict[int, int]) -> float:
    volumes, internal_degree = Counter(), 0
    for node, neighbors in build_undirected_adjacency(edges).items():
        volumes[community[node]] += len(neighbors)
        internal_degree += sum(
            community[neighbor] == community[node] for neighbor in neighbors
        )
    total_volume = sum(volumes.values())
    return internal_degree / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def area_under_roc(positives, negatives) -> float:
    margins = np.subtract.outer(list(positives), list(negatives))
    return float((margins > 0).mean() + (margins == 0).mean() / 2)
