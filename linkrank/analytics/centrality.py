"""Centrality measures that complement the standard ranking."""

import math
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numbers import null_to_zero, seeded_hash, seeded_uniform
from linkrank.operators.blocks import Blocks, add_known
from linkrank.operators.edges import EDGE_COLUMNS, select_valid_edges, reverse_edges
from linkrank.operators.graph import Graph
from linkrank.operators.ranking import RankOptions, rank_variants
from linkrank.operators.ranks import DEFAULT_RESET, apply_damping
from linkrank.plans.adjacency import gather
from linkrank.plans.ordering import MAX_WINDOW_ROWS, with_positions

# Iterations after which converged_ranks extrapolates. Limited to a few so that plain power
# iteration still converges on graphs where extrapolation does not help.
EXTRAPOLATE_AFTER = (12, 24, 36)

# Random walk visit counts are compacted once this many step checkpoints have accumulated.
STEPS_PER_CONVERGENCE_CHECK = 16


def weighted_rank(rows: DataFrame, **options) -> DataFrame:
    """Return ``(node, rank)``, weighting each edge by its number of occurrences in ``rows``."""
    edges = select_valid_edges(rows).groupBy(*EDGE_COLUMNS).count()
    return rank_variants(
        edges, {"rank": RankOptions(weight="count", **options)}
    ).ranks()


def warm_start_rank(
    edges: DataFrame, previous_ranks: DataFrame, **options
) -> DataFrame:
    """Rank distinct edges starting from ``previous_ranks(node, rank)``.

    Returns ``(node, rank, iterations)``.
    """
    ranking = rank_variants(
        edges, {"rank": RankOptions(**options)}, start=previous_ranks
    )
    return ranking.ranks().withColumn("iterations", F.lit(ranking.progress().iteration))


def converged_ranks(
    edges: DataFrame, relative_error: float = 0.01, reset: float = DEFAULT_RESET
) -> DataFrame:
    """Return ``(node, rank)`` with backlinks, each rank within ``relative_error`` of its limit.

    The limit is the result of propagating an input of ``reset`` from every node, and the error is
    the result of propagating the latest residuals. Residuals below a fraction of ``reset``
    therefore bound the relative error of every rank by that fraction. Residuals below a fraction
    of the ranks themselves bound it by ``decay_horizon`` times that fraction, where
    ``decay_horizon`` is the number of iterations it takes even the graph's total rank to decay.
    Each tolerance gets half of ``relative_error``; the second avoids converging hubs to
    unnecessary precision. A node that loses its rank always exceeds both.

    The slowest error terms decay by a factor of ``1 - reset`` per iteration, with constant sign in
    closed components and alternating sign around sinks. Extrapolating over two iterations removes
    both kinds (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
    """
    if not (0 < relative_error < 1 and 0 < reset <= 1):
        raise ValueError("relative_error and reset must lie between 0 and 1")
    decay = (1 - reset) ** 2
    is_sink = F.col("out_degree") == 0
    fanout = F.when(is_sink, F.col("in_degree")).otherwise(F.col("out_degree"))

    def compute_contributions(values: np.ndarray, fanouts: np.ndarray) -> np.ndarray:
        return values[:, :1] / fanouts

    def update_ranks(iteration, decay_horizon, values, fanouts, positions, received):
        """Return the next state and the number of unconverged nodes.

        Column 0 holds the ranks for the next iteration. A second column holds the old ranks just
        before an extrapolation, or the unextrapolated new ranks when extrapolating.
        """
        old = values[:, 0]
        new = np.full(len(values), np.nan)
        new[positions] = apply_damping(received[:, 0], reset)
        tolerance = (
            relative_error / (2 + relative_error) * (reset + old / decay_horizon)
        )
        n_unconverged = np.count_nonzero(np.abs(np.nan_to_num(new) - old) > tolerance)
        columns = [new]
        if iteration in EXTRAPOLATE_AFTER:
            columns.insert(
                0, np.maximum(reset, (new - decay * values[:, -1]) / (1 - decay))
            )
        if iteration + 1 in EXTRAPOLATE_AFTER:
            columns.append(old)
        return np.column_stack(columns), [n_unconverged]

    total_unconverged = F.sum(F.col("figures")[0])
    with Graph(edges) as graph, Blocks(
        graph, 8, [fanout], backlinks=[is_sink]
    ) as blocks:
        decay_horizon = (math.log1p(graph.size.n_nodes / reset) + 2) / reset
        ckpt = blocks.start(graph.nodes.selectExpr("node", "1d AS rank"))
        for iteration in count(1):
            update = partial(update_ranks, iteration, decay_horizon)
            next_ckpt = blocks.step(
                ckpt.rows,
                compute_contributions,
                add_known,
                update,
                unsettled=total_unconverged,
            )
            ckpt = next_ckpt.replacing(ckpt)
            if not ckpt.metrics["unsettled"]:
                columns = (
                    ["extrapolated", "rank"]
                    if iteration in EXTRAPOLATE_AFTER
                    else ["rank"]
                )
                ranks = blocks.nodes_with(ckpt.rows, columns)
                return ranks.select("node", "rank").filter("rank IS NOT NULL")


def normalized_pagerank(
    edges: DataFrame,
    tolerance: float = 0.001,
    max_iter: int = 25,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """Compute standard PageRank over distinct edges, with ranks that sum to 1.

    Sink rank is redistributed uniformly across all nodes. Iteration stops when the L1 norm of the
    rank changes falls below ``tolerance``.
    """
    is_sink = F.col("out_degree") == 0
    received = F.sum("share").alias("received")
    with Graph(edges, n_sinks=F.count_if(is_sink)) as graph:
        adjacency = graph.adjacency(graph.edges)
        uniform = 1 / max(graph.size.n_nodes, 1)
        nodes = graph.nodes.select("node", "out_degree", F.lit(uniform).alias("rank"))
        sink_rank, ckpt = graph.metrics["n_sinks"] * uniform, None
        for _ in range(max_iter):
            contributions = nodes.filter(~is_sink).selectExpr(
                "node", "rank / out_degree AS share"
            )
            rank = uniform * (reset + (1 - reset) * sink_rank) + (
                1 - reset
            ) * null_to_zero("received")
            ckpt = graph.save(
                gather(nodes, adjacency.send(contributions), received),
                change=null_to_zero(F.sum(F.abs(rank - F.col("rank")))),
                sink_rank=null_to_zero(F.sum(F.when(is_sink, rank))),
            ).replacing(ckpt)
            nodes = ckpt.rows.select("node", "out_degree", rank.alias("rank"))
            sink_rank = ckpt.metrics["sink_rank"]
            if ckpt.metrics["change"] < tolerance:
                break
    return nodes.select("node", "rank")


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run Kleinberg's HITS on distinct edges and return ``(node, hub, authority)``.

    A good authority is followed by good hubs, and a good hub follows good authorities. Each score
    column sums to 1.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    score_sum = F.sum("score").alias("score")
    with Graph(edges) as graph:
        out_adjacency = graph.adjacency(graph.edges)
        in_adjacency = graph.adjacency(reverse_edges(graph.edges))
        # The updates are linear, so normalizing only at checkpoints gives the same result.
        hubs, ckpt = graph.nodes.select("node", F.lit(1.0).alias("score")), None
        for _ in range(iterations):
            raw_authorities = out_adjacency.send(hubs).groupBy("node").agg(score_sum)
            ckpt = graph.save(raw_authorities, total=F.sum("score")).replacing(ckpt)
            authorities = ckpt.rows.withColumn(
                "score", F.col("score") / ckpt.metrics["total"]
            )
            hubs = in_adjacency.send(authorities).groupBy("node").agg(score_sum)
        hubs_ckpt = graph.save(hubs, total=F.sum("score"))
    hubs = hubs_ckpt.rows.select(
        "node", (F.col("score") / hubs_ckpt.metrics["total"]).alias("hub")
    )
    scores = hubs.join(authorities.toDF("node", "authority"), "node", "full")
    return scores.fillna(0.0, ["hub", "authority"])


def random_walk_rank(
    edges: DataFrame,
    walks_per_node: int = 32,
    seed: int = 0,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """Estimate ``(node, rank)`` for all nodes from random walk visits over edges and backlinks.

    Walks at the same node are aggregated into a count, so even a hub is a single row. Continuing
    walks are distributed round-robin over the node's edges from a random offset, so each walk
    takes every edge with equal probability. All random draws are hashes of the seed, node and step.

    Every walk runs to termination, so the estimate is unbiased and more walks reduce its variance.
    Each step shuffles and writes only the nodes with active walks.
    """
    if walks_per_node < 1 or not 0 < reset <= 1:
        raise ValueError("walks_per_node and reset must be positive")
    edge_walks = F.expr(
        "(going_on + pmod(position + pmod(draw, fanout), fanout)) DIV fanout AS walks"
    )
    total_walks = F.sum("walks").alias("walks")

    with Graph(edges) as graph:
        adjacency = graph.adjacency(_index_edges_by_source(graph))
        initial_walks = graph.nodes.select(
            "node", F.lit(walks_per_node).cast("long").alias("walks")
        )
        visit_ckpts = [graph.save(initial_walks, n=F.count("*"))]
        for step in count():
            latest, all_terminated = visit_ckpts[-1], not visit_ckpts[-1].metrics["n"]
            if all_terminated or len(visit_ckpts) > STEPS_PER_CONVERGENCE_CHECK:
                to_compact = visit_ckpts if all_terminated else visit_ckpts[:-1]
                visits = reduce(DataFrame.union, (ckpt.rows for ckpt in to_compact))
                compacted = graph.save(
                    visits.groupBy("node").agg(total_walks)
                ).replacing(*to_compact)
                if all_terminated:
                    rank = reset * F.col("walks") / walks_per_node
                    return compacted.rows.select("node", rank.alias("rank"))
                visit_ckpts = [compacted, latest]
            rounding_noise = seeded_uniform(f"{seed}.{step}.end", "node")
            outgoing = latest.rows.select(
                "node",
                F.floor((1 - reset) * F.col("walks") + rounding_noise).alias(
                    "going_on"
                ),
                seeded_hash(f"{seed}.{step}.edge", "node").alias("draw"),
            )
            incoming = adjacency.send(outgoing.filter("going_on > 0")).select(
                "node", edge_walks
            )
            active_walks = incoming.filter("walks > 0").groupBy("node").agg(total_walks)
            visit_ckpts.append(graph.save(active_walks, n=F.count("*")))


def _index_edges_by_source(graph: Graph) -> DataFrame:
    """Return edges and backlinks with the source's ``fanout`` and a per-source ``position``."""
    edges = graph.attach(graph.with_backlinks(), graph.fanouts(), "src")
    position = F.row_number().over(Window.partitionBy("src").orderBy("dst"))
    if graph.metrics["max_degree"] <= MAX_WINDOW_ROWS:
        return edges.withColumn("position", position)
    edges = graph.save(edges).rows
    is_hub = F.col("fanout") > MAX_WINDOW_ROWS
    hub_edges = with_positions(edges.filter(is_hub), ["dst"], per=["src"])
    return edges.filter(~is_hub).withColumn("position", position).unionByName(hub_edges)
