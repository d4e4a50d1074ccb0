"""Personalized PageRank and hop distances relative to each topic's seed accounts.

The functions take distinct edges and ``topic_accounts(topic, node)``. A topic's seeds are its
listed accounts that exist in the graph. Topics are matched exactly and null topics are ignored.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import EDGE_COLUMNS, reverse_edges
from linkrank.operators.graph import Graph
from linkrank.operators.ranks import DEFAULT_RESET
from linkrank.plans.chains import resolve_chain_ends
from linkrank.plans.checkpoints import checkpoint, checkpoint_lookup_table
from linkrank.plans.ordering import with_positions
from linkrank.plans.skew import salted_join

TOPICS_PER_ROW = 8

# Number of BFS steps to run before pruning edges that can no longer improve a path.
STEPS_PER_PASS = 8

_BLOCK_NODE_KEY = ["block", "node"]
_TOPIC_NODE_KEY = ["topic", "node"]


def _seeds(graph: Graph, topic_accounts: DataFrame) -> DataFrame:
    distinct_accounts = topic_accounts.select(*_TOPIC_NODE_KEY).dropna().distinct()
    return checkpoint(
        graph.nodes.join(distinct_accounts, "node").select(*_TOPIC_NODE_KEY)
    ).rows


class _TopicLayout:
    """Pivots topics into columns, so that one message per edge covers a whole block of topics.

    Rows are keyed by ``(block, node)``. A topic's ``lane`` is its column index within the block.
    """

    def __init__(self, graph: Graph, topic_accounts: DataFrame):
        seeds = _seeds(graph, topic_accounts)
        seed_counts = seeds.groupBy("topic").agg(F.count("*").alias("n_seeds"))
        topic_index = with_positions(seed_counts, ["topic"]).selectExpr(
            "topic",
            "n_seeds",
            f"(position - 1) DIV {TOPICS_PER_ROW} AS block",
            f"int((position - 1) % {TOPICS_PER_ROW}) AS lane",
        )
        self._places = checkpoint_lookup_table(topic_index)
        n_topics = max(self._places.count(), 1)
        self.lanes = range(min(n_topics, TOPICS_PER_ROW))
        self.n_blocks = math.ceil(n_topics / TOPICS_PER_ROW)
        self._seeds = seeds.join(self._places, "topic")

    def seed_rows(self, **values: Column) -> DataFrame:
        """Return one row per block and seed, with ``<name>_<lane>`` set for the seed's topics."""
        columns = [
            F.max(F.when(F.col("lane") == lane, value)).alias(f"{name}_{lane}")
            for name, value in values.items()
            for lane in self.lanes
        ]
        return self._seeds.groupBy(*_BLOCK_NODE_KEY).agg(*columns)

    def by_topic(self, rows: DataFrame, *names: str) -> DataFrame:
        """Unpivot the non-null lanes into ``(topic, node, *names)``."""
        lane_structs = [
            F.struct(*(F.col(f"{n}_{lane}").alias(n) for n in names))
            for lane in self.lanes
        ]
        exploded = rows.select(
            *_BLOCK_NODE_KEY, F.posexplode(F.array(*lane_structs)).alias("lane", "cell")
        )
        non_null = exploded.filter(F.col("cell")[names[0]].isNotNull())
        return non_null.join(self._places, ["block", "lane"]).select(
            "topic", "node", "cell.*"
        )


def topic_rank(
    edges: DataFrame,
    topic_accounts: DataFrame,
    iterations: int = 10,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """Return ``(topic, node, rank)`` from PageRank with backlinks, resetting only to topic seeds.

    Each topic's ranks sum to 1. Nodes with zero rank for a topic are omitted.
    """
    with Graph(edges) as graph:
        layout = _TopicLayout(graph, topic_accounts)
        adjacency = graph.adjacency(
            graph.attach(graph.with_backlinks(), graph.fanouts(), "src")
        )
        rank_cols = [f"rank_{lane}" for lane in layout.lanes]
        contributions = [
            ((1 - reset) * F.col(name) / F.col("fanout")).alias(name)
            for name in rank_cols
        ]
        rank_sums = [F.sum(name).alias(name) for name in rank_cols]

        ranks, saved = (
            graph.save(layout.seed_rows(rank=1 / F.col("n_seeds"))).rows,
            None,
        )
        reset_ranks = ranks.withColumns(
            {name: reset * F.col(name) for name in rank_cols}
        )
        for _ in range(iterations):
            messages = adjacency.send(ranks, bulky=layout.n_blocks > 1).select(
                *_BLOCK_NODE_KEY, *contributions
            )
            saved = graph.save(
                messages.union(reset_ranks).groupBy(*_BLOCK_NODE_KEY).agg(*rank_sums)
            ).replacing(saved)
            ranks = saved.rows
    return layout.by_topic(ranks, "rank").filter("rank > 0")


def seed_hop_distances(edges: DataFrame, topic_accounts: DataFrame) -> DataFrame:
    """Return ``(topic, node, hops, nearest_seed)`` for each node's shortest follow path to a seed.

    Ties go to the smallest seed id. A breadth-first search (BFS) expands from the seeds to their
    followers, for all topics at once, until no path improves. Each step writes only its new
    frontier. Long searches continue on progressively smaller subgraphs, in which each chain of
    accounts with a single outgoing edge is contracted to one step.
    """
    with Graph(edges.withColumn("length", F.lit(1))) as graph:
        initial_path = F.struct(
            F.lit(0).alias("hops"), F.col("node").alias("nearest_seed")
        )
        seeds = _seeds(graph, topic_accounts).withColumn("way", initial_path)
        frontiers, next_pass = _run_bfs_pass(graph, seeds, seeds)
    while next_pass:
        remaining_edges, known_paths, frontier = next_pass
        with Graph(remaining_edges) as subgraph:
            new_frontiers, next_pass = _run_bfs_pass(subgraph, known_paths, frontier)
        frontiers += new_frontiers
    shortest_paths = _keep_shortest_paths(reduce(DataFrame.union, frontiers, seeds))
    return shortest_paths.select(*_TOPIC_NODE_KEY, "way.*")


def _run_bfs_pass(
    graph: Graph, known_paths: DataFrame, frontier: DataFrame
) -> tuple[list[DataFrame], tuple[DataFrame, DataFrame, DataFrame] | None]:
    """Run one BFS pass. Return each step's improved paths and the next pass's input, if any."""
    reverse_adjacency = graph.adjacency(reverse_edges(graph.edges))
    frontiers = []
    extended_path = (
        F.col("way").withField("hops", F.expr("way.hops + length")).alias("way")
    )
    for _ in range(STEPS_PER_PASS):
        candidates = _keep_shortest_paths(
            reverse_adjacency.send(frontier, bulky=True).select(
                *_TOPIC_NODE_KEY, extended_path
            )
        )
        for visited in (
            known_paths,
            *([reduce(DataFrame.union, frontiers)] if frontiers else []),
        ):
            existing_paths = visited.toDF("its_topic", "its_node", "its_way").hint(
                "merge"
            )
            is_dominated = F.expr(
                "topic = its_topic AND node = its_node AND its_way <= way"
            )
            candidates = candidates.join(existing_paths, is_dominated, "left_anti")
        improved = graph.save(candidates, n=F.count("*"))
        if not improved.metrics["n"]:
            return frontiers, None
        frontiers.append(frontier := improved.rows)
    return frontiers, (
        *_prune_settled(
            graph, reduce(DataFrame.union, frontiers, known_paths), frontier
        ),
        frontier,
    )


def _prune_settled(
    graph: Graph, known_paths: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges that the search still needs and the known paths of their source nodes.

    A path is final if it is no longer than the shortest path on its topic's frontier.
    """
    min_hops = checkpoint_lookup_table(
        frontier.groupBy("topic").agg(F.min("way.hops").alias("horizon"))
    )
    known_paths = graph.save(
        _keep_shortest_paths(known_paths).join(min_hops, "topic")
    ).rows
    final_counts = known_paths.filter("way.hops <= horizon").groupBy("node").count()
    settled = final_counts.filter(F.col("count") == min_hops.count())
    unsettled = graph.nodes.join(settled, "node", "left_anti").select("node")
    active_nodes = unsettled.union(frontier.select("node")).distinct()
    edges = graph.attach(
        graph.attach(graph.edges, unsettled, "src"), active_nodes, "dst"
    )
    edges = graph.save(edges.filter("src != dst").select(*EDGE_COLUMNS, "length")).rows

    followers = edges.groupBy("src").agg(
        F.count("*").alias("count"),
        F.min("dst").alias("dst"),
        F.min("length").alias("length"),
    )
    frontier_nodes = frontier.selectExpr("node AS src", "true AS has_news").distinct()
    followers = checkpoint(followers.join(frontier_nodes, "src", "left")).rows
    is_chain_node = F.expr("count = 1 AND has_news IS NULL")
    non_chain_edges = salted_join(
        edges, followers.filter(~is_chain_node), "src", "left_semi", followers
    )
    contracted_edges = checkpoint(
        non_chain_edges.unionByName(resolve_chain_ends(followers.filter(is_chain_node)))
    ).rows
    follower_paths = known_paths.join(
        followers.selectExpr("src AS node"), "node", "left_semi"
    )
    return (
        contracted_edges,
        checkpoint(follower_paths.select(*_TOPIC_NODE_KEY, "way")).rows,
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*_TOPIC_NODE_KEY).agg(F.min("way").alias("way"))
