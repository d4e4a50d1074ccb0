"""Contract the giant strongly connected component into one node to reduce the graph's size."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.blocks import (
    Blocks,
    to_long_matrix,
    as_matrix,
    unpack_long_rows,
)
from linkrank.operators.edges import EDGE_COLUMNS
from linkrank.operators.graph import Graph
from linkrank.plans.adjacency import estimate_num_partitions
from linkrank.plans.checkpoints import materialize

# The search stops after MAX_STEPS, or once growth drops to MIN_GROWTH_RATIO. Members not found by
# then remain separate nodes in the contracted graph.
MAX_STEPS = 16
MIN_GROWTH_RATIO = 0.01

# Per-node bit flags: the two lowest bits record reachability from and to the pivot, and the next
# two record which of those were newly set in the latest step.
_DOWNSTREAM, _UPSTREAM, _BOTH = 1, 2, 3


class ContractedGraph(NamedTuple):
    """Distinct ``edges`` with the ``n_others`` nodes of ``others(node)`` merged into ``stand_in``.

    All merged nodes belong to one strongly connected component, and their representative
    ``stand_in`` has the smallest id among them.
    """

    edges: DataFrame
    stand_in: int
    others: DataFrame
    n_others: int


def contract_giant_component(graph: Graph) -> ContractedGraph:
    """Merge the best-connected node with nodes that both reach it and are reachable from it.

    Reachability is preserved. The graph must have at least one edge, and its cached edges are
    released as a side effect.
    """
    nodes = graph.nodes.dropna(subset="node")
    pivot = (
        nodes.orderBy(F.desc(F.least("in_degree", "out_degree")), "node").first().node
    )
    # Edges are traversed in both directions; only the forward direction carries a weight.
    with Blocks(
        graph, 8, weights=[F.lit(1)], backlinks=[F.lit(False), F.lit(True)]
    ) as blocks:
        bits = (
            F.when(F.col("node") == pivot, _BOTH << 2 | _BOTH)
            .otherwise(0)
            .alias("bits")
        )
        ckpt = blocks.start(
            graph.nodes.select("node", bits), lambda t: np.uint8(as_matrix(t))
        )
        metrics = {
            "new": F.expr("sum(figures[0])"),
            "members": F.expr("sum(figures[1])"),
        }
        for _ in range(MAX_STEPS):
            next_ckpt = blocks.step(
                ckpt.rows,
                _get_frontier_flags,
                _merge_flags,
                _update_reachability,
                _mask_by_direction,
                **metrics
            )
            ckpt = next_ckpt.replacing(ckpt)
            if ckpt.metrics["new"] <= MIN_GROWTH_RATIO * ckpt.metrics["members"]:
                break
        membership = blocks.nodes_with(
            ckpt.rows, {"inside": "boolean"}, _to_membership_column
        )
        membership = materialize(
            membership.select("node", "inside").dropna(),
            least=F.expr("min(if(inside, node, NULL))"),
            n=F.count_if("inside"),
        ).replacing(ckpt)

        representative = membership.metrics["least"]
        new_id = (
            F.when(F.col("inside"), representative)
            .otherwise(F.col("node"))
            .alias("name")
        )
        id_mapping = blocks.start(
            membership.rows.select("node", new_id), lambda t: to_long_matrix(t)[:, 1:]
        )
        packed_edges = blocks.sift(
            id_mapping.rows, lambda ids, _: ids, _to_label_counts, _relabel_edges
        )
        num_partitions = estimate_num_partitions(
            packed_edges.sparkSession, graph.size.n_edges, graph.size.n_nodes
        )
        edges = unpack_long_rows(packed_edges, EDGE_COLUMNS, "sent").distinct()
        edges = materialize(edges, num_partitions).replacing(id_mapping).rows
    merged_nodes = membership.rows.filter(
        F.col("inside") & (F.col("node") != representative)
    ).select("node")
    return ContractedGraph(
        edges, representative, merged_nodes, membership.metrics["n"] - 1
    )


def _get_frontier_flags(
    bits: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return bits[:, 0] > _BOTH, bits >> 2


def _mask_by_direction(sent: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sent & np.where(
        np.isnan(weights), np.uint8(_UPSTREAM), np.uint8(_DOWNSTREAM)
    )


def _merge_flags(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(bits, np.flatnonzero(np.diff(slots, prepend=-1)))


def _update_reachability(
    bits: np.ndarray, _: np.ndarray, positions: np.ndarray, received: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    frontier = np.zeros_like(bits)
    visited = bits & _BOTH
    frontier[positions] = received & ~visited[positions]
    visited |= frontier
    return frontier << 2 | visited, [
        np.count_nonzero(frontier),
        np.sum(visited == _BOTH),
    ]


def _to_membership_column(bits: np.ndarray, n_nodes: int) -> list[pa.Array]:
    return [pa.array(bits[:, 0] & _BOTH == _BOTH)]


def _to_label_counts(names: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pair each node id with a count of 1 if it was sent along a forward edge, otherwise 0."""
    return np.hstack([names, ~np.isnan(weights)])


def _relabel_edges(
    names: np.ndarray, positions: np.ndarray, received: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_forward = received[:, 1] > 0
    return (
        positions[is_forward],
        np.column_stack([received[:, 0], names[positions, 0]])[is_forward],
    )
