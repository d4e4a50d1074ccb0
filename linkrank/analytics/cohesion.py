"""Triangle counts and k-core decomposition. Edge direction and duplicate edges are ignored."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.analytics.components import weak_components
from linkrank.functions.numbers import null_to_zero
from linkrank.operators.blocks import Blocks, tally
from linkrank.operators.edges import EDGE_COLUMNS
from linkrank.operators.graph import Graph, NeighbourGraph
from linkrank.plans.adjacency import gather
from linkrank.plans.checkpoints import materialize
from linkrank.plans.skew import salted_join

TYPICAL_LIST_BYTES = 64

# A k-core pass prunes converged nodes after STEPS_PER_PASS steps with few estimate updates. While
# many estimates are still decreasing, hardly any node can be pruned, so the pass runs longer.
STEPS_PER_PASS = 8
MAX_STEPS_PER_PASS = 64
FEW_UPDATES_THRESHOLD = 100


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, n_neighbours, n_triangles, clustering)`` for every node.

    Edges are oriented from lower to higher degree. With m undirected edges, no adjacency list is
    then longer than ``sqrt(2 * m)``, and hubs have the shortest lists. Each triangle is found
    exactly once, by intersecting the lists of its two lower-degree vertices.
    """
    with NeighbourGraph(edges, value_bytes=TYPICAL_LIST_BYTES) as graph:
        oriented = graph.attach_both(graph.edges, graph.nodes).selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS node",
            "if(src_degree <= dst_degree, dst, src) AS higher",
        )
        adjacency = graph.save(
            oriented.groupBy("node").agg(F.collect_list("higher").alias("above"))
        )

        candidate_edges = adjacency.rows.filter("size(above) > 1").selectExpr(
            "node AS src", "explode(above) AS dst", "above AS above_src"
        )
        triangles = graph.attach(
            candidate_edges, adjacency.rows, "dst", bulky=True
        ).select(
            "src",
            "dst",
            F.explode(F.array_intersect("above_src", "above")).alias("apex"),
        )
        vertices = triangles.selectExpr(
            "explode(array(src, dst, apex)) AS node", "true AS corner"
        )
        counts = gather(graph.nodes, vertices, F.count("corner").alias("n_triangles"))
        counts = graph.save(counts.fillna(0, ["n_triangles"])).replacing(adjacency).rows
    max_triangles = F.col("degree") / 2 * (F.col("degree") - 1)
    clustering = null_to_zero(F.try_divide("n_triangles", max_triangles)).alias(
        "clustering"
    )
    return counts.select(
        "node", F.col("degree").alias("n_neighbours"), "n_triangles", clustering
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(node, core_number)``, the largest k such that the node is in the graph's k-core.

    Each node's estimate starts at its degree and is lowered to the largest k for which k neighbours
    have an estimate of at least k. This converges to the exact core number (Montresor, De
    Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013). Nodes store this neighbour
    count as ``support`` for each k up to their estimate, so only neighbours whose estimate
    decreased need to send messages.

    A decrease from a to b reduces support, and triggers further decreases, only at levels in
    ``(b, a]``. A node has therefore converged once no pending decrease covers its level, and the
    next pass runs on the subgraph induced by the unconverged nodes.
    """
    with NeighbourGraph(edges) as graph:
        # A k-core has more than k * k / 2 edges, which bounds the estimates and all arrays below.
        max_core = math.isqrt(2 * graph.size.n_edges)
        nodes = graph.nodes.selectExpr(
            "node", "0 AS before", f"int(least(degree, {max_core})) AS core"
        ).withColumn("support", F.expr("array_repeat(0L, core)"))
        nodes, remaining_edges = _run_core_pass(graph, nodes)
    estimates = [nodes]
    while remaining_edges is not None:
        with Graph(remaining_edges) as subgraph:
            nodes = subgraph.save(nodes.join(subgraph.nodes, "node", "left_semi")).rows
            # Check for cascades at exponentially growing intervals, as few graphs have long chains.
            if len(estimates) > 1 and len(estimates).bit_count() == 1:
                nodes = _cascade_decrements(subgraph, nodes)
            nodes, remaining_edges = _run_core_pass(subgraph, nodes)
        estimates.append(nodes)
    by_node = reduce(DataFrame.unionByName, estimates).groupBy("node")
    return by_node.agg(F.min("core").alias("core_number"))


def _run_core_pass(
    graph: Graph, nodes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Run one pass and return the updated nodes and the edges between unconverged nodes.

    The edges are ``None`` if all nodes have converged.
    """
    with Blocks(graph, 24, backlinks=[F.lit(True)]) as blocks:
        ckpt = blocks.start(
            nodes.select("node", "before", "core", "support"), _pack_state
        )
        n_low_update_steps = 0
        for _ in range(MAX_STEPS_PER_PASS):
            next_ckpt = blocks.step(
                ckpt.rows,
                _get_estimate_changes,
                tally,
                _apply_estimate_changes,
                n=F.expr("sum(figures[0])"),
            )
            ckpt, n_updated = next_ckpt.replacing(ckpt), next_ckpt.metrics["n"] or 0
            n_low_update_steps += n_updated <= FEW_UPDATES_THRESHOLD
            if not n_updated or n_low_update_steps >= STEPS_PER_PASS:
                break
        schema = {"before": "int", "core": "int", "support": "array<long>"}
        nodes = blocks.nodes_with(ckpt.rows, schema, _state_to_columns).select(
            "node", *schema
        )
        nodes = materialize(nodes).replacing(ckpt).rows
    if not n_updated:
        return nodes, None
    active_levels = nodes.filter("core < before").selectExpr(
        "explode(sequence(core + 1, before)) AS before"
    )
    unconverged = nodes.join(
        F.broadcast(active_levels.distinct()), "before", "left_semi"
    ).select("node")
    return (
        nodes,
        graph.save(
            graph.attach_both(graph.edges, unconverged).select(*EDGE_COLUMNS)
        ).rows,
    )


def _pack_state(nodes: pa.Table) -> np.ndarray:
    """Pack a block into one column: previous estimates, current estimates, then support counts."""
    arrays = nodes["before"], nodes["core"], nodes["support"].combine_chunks().flatten()
    return np.concatenate([array.to_numpy() for array in arrays], dtype=np.int64)[
        :, None
    ]


def _split_state(state: np.ndarray, n_nodes: int) -> list[np.ndarray]:
    return np.split(state.ravel(), [n_nodes, 2 * n_nodes])


def _state_to_columns(state: np.ndarray, n_nodes: int) -> list[pa.Array]:
    before, core, support = _split_state(state, n_nodes)
    support_lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(core)), pa.int32()), support
    )
    return [pa.array(before, pa.int32()), pa.array(core, pa.int32()), support_lists]


def _get_estimate_changes(
    state: np.ndarray, constants: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of changed nodes, and both estimates packed into a label with a count of 1."""
    before, core, _ = _split_state(state, len(constants))
    return before != core, np.column_stack([(before << 32) + core, np.ones_like(core)])


def _apply_estimate_changes(
    state: np.ndarray, constants: np.ndarray, positions: np.ndarray, falls: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Update support from the neighbours' estimate changes and keep levels with enough support."""
    _, core, support = _split_state(state, len(constants))
    labels, counts = falls.reshape(-1, 2).T
    offsets = np.cumsum(core) - core
    deltas = np.zeros(len(support) + 1, np.int64)
    for estimate, sign in zip(np.divmod(labels, 1 << 32), (1, -1)):
        np.add.at(
            deltas,
            offsets[positions] + np.minimum(estimate, core[positions]),
            sign * counts,
        )
    support = support + np.cumsum(deltas[:-1])
    node_indices = np.repeat(np.arange(len(core)), core)
    is_supported = support > np.arange(len(support)) - offsets[node_indices]
    new_core = np.bincount(node_indices[is_supported], minlength=len(core))
    return np.concatenate([core, new_core, support[is_supported]])[:, None], [
        np.sum(new_core < core)
    ]


def _cascade_decrements(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Apply in a single batch the decrements that would otherwise cascade node by node.

    A node with no surplus support is decremented as soon as a neighbour at the same level is. The
    decrement therefore spreads through the entire connected component of such nodes.
    """
    candidates = nodes.filter("core < before OR try_element_at(support, core) = core")
    triplets = graph.attach_both(graph.edges, candidates.select("node", "before"))
    components = weak_components(
        triplets.filter("src_before = dst_before").select(*EDGE_COLUMNS)
    )
    components = graph.save(components.select("node", "component")).rows
    affected_components = (
        components.join(nodes.filter("core < before"), "node")
        .select("component")
        .distinct()
    )
    affected_nodes = salted_join(
        components, affected_components, "component", max_rows=graph.size.n_nodes
    )
    new_core = F.expr("if(component IS NULL, core, least(core, before - 1))")
    updated = (
        nodes.join(affected_nodes, "node", "left")
        .withColumn("core", new_core)
        .drop("component")
    )
    return graph.save(updated.withColumn("support", F.slice("support", 1, "core"))).rows
