"""Cached edges with precomputed statistics, for jobs that make many passes over a graph."""

from collections.abc import Sequence
from contextlib import ExitStack, closing
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import null_to_zero
from linkrank.operators.edges import (
    EDGE_COLUMNS,
    node_degrees,
    reverse_edges,
    summary_aggregates,
    undirected_pairs,
)
from linkrank.plans.adjacency import (
    Adjacency,
    find_hubs,
    choose_join_hint,
    estimate_num_partitions,
)
from linkrank.plans.checkpoints import Saved, cached, checkpoint, materialize


class GraphSize(NamedTuple):
    """Counts of a graph's nodes, distinct edges and required backlinks."""

    n_nodes: int
    n_edges: int
    n_backlinks: int


class Graph:
    """Distinct edges with their degrees, size and hubs. Use as a context manager.

    Exiting the context releases the caches; results stay readable. Jobs that send sketches or
    vectors along the edges should pass their size as ``value_bytes`` to get smaller partitions.

    Attributes:
        edges: the cached edges.
        nodes: ``node_degrees(edges, weights)``, checkpointed.
        degrees: the same table, left unchanged when a subclass replaces ``nodes`` with a projection.
        size: the counts of nodes, edges and backlinks.
        metrics: the values of the caller's named aggregates over ``nodes``.
        hubs: the high-degree nodes whose edges must be distributed across tasks to avoid skew.
    """

    def __init__(
        self,
        edges: DataFrame,
        weights: Sequence[str] = (),
        value_bytes: int = 0,
        **metrics: Column,
    ):
        degree = F.col("in_degree") + F.col("out_degree")
        metrics |= summary_aggregates() | {"max_degree": null_to_zero(F.max(degree))}
        with ExitStack() as caches:
            self._edge_cache = caches.enter_context(ExitStack())
            self.edges = self._edge_cache.enter_context(cached(edges))
            saved_degrees = self._measure(weights, metrics)
            self.nodes = self.degrees = saved_degrees.rows
            self.metrics = saved_degrees.metrics
            self.size = GraphSize(*(self.metrics[name] for name in GraphSize._fields))
            total_degree = 2 * self.size.n_edges
            self.hubs = find_hubs(
                self.nodes, degree, self.metrics["max_degree"], total_degree
            )
            self._partitions = estimate_num_partitions(
                edges.sparkSession, total_degree, self.size.n_nodes, value_bytes
            )
            self._caches = caches.pop_all()

    def attach(
        self, edges: DataFrame, values: DataFrame, endpoint: str, bulky: bool = False
    ) -> DataFrame:
        """Join ``values(node, ...)`` to edges of this graph on the given endpoint column."""
        endpoint_values = values.withColumnRenamed("node", endpoint)
        return self.hubs.join(edges, endpoint_values, endpoint, choose_join_hint(bulky))

    def attach_both(self, edges: DataFrame, values: DataFrame) -> DataFrame:
        """Join ``values(node, ...)`` on both endpoints, with the prefixes ``src_`` and ``dst_``."""
        for endpoint in EDGE_COLUMNS:
            renames = {
                name: f"{endpoint}_{name}" for name in values.columns if name != "node"
            }
            edges = self.attach(edges, values.withColumnsRenamed(renames), endpoint)
        return edges

    def with_backlinks(self) -> DataFrame:
        """Return the edges plus a backlink from every sink to each of its followers."""
        sinks = self.nodes.filter("out_degree = 0").select("node")
        return self.edges.unionByName(
            reverse_edges(self.attach(self.edges, sinks, "dst"))
        )

    def fanouts(self) -> DataFrame:
        """Return ``(node, fanout)``, the out-degree of every node in :meth:`with_backlinks`."""
        return self.nodes.selectExpr(
            "node", "if(out_degree = 0, in_degree, out_degree) AS fanout"
        )

    def adjacency(self, edges: DataFrame) -> Adjacency:
        """Build a message-passing adjacency from this graph's edges, in either or both directions."""
        return self._caches.enter_context(
            closing(Adjacency(edges, self.hubs, self._partitions))
        )

    def save(self, state: DataFrame, /, **metrics: Column) -> Saved:
        """Checkpoint iteration state, with shuffle partitions sized for this graph."""
        return checkpoint(state, self._partitions, **metrics)

    def release_edges(self) -> None:
        """Unpersist the cached edges early, once an adjacency has materialized its own copy."""
        self._edge_cache.close()

    def close(self) -> None:
        """Unpersist the cached edges and all adjacencies."""
        self._caches.close()

    def __enter__(self) -> "Graph":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def _measure(self, weights: Sequence[str], metrics: dict[str, Column]) -> Saved:
        # Each weight adds two columns, and wide rows are worth compressing.
        save = materialize if weights else checkpoint
        return save(node_degrees(self.edges, weights), **metrics)


class NeighbourGraph(Graph):
    """An undirected graph in which two distinct nodes are neighbours if either follows the other.

    ``edges`` contains each pair once, with ``src < dst``, and ``nodes`` is ``(node, degree)``. A
    node with only a self-loop is included with degree 0. Duplicate input edges are allowed.
    """

    def __init__(self, edges: DataFrame, value_bytes: int = 0):
        link_flag = (F.col("src") != F.col("dst")).cast("int")
        super().__init__(
            undirected_pairs(edges).withColumn("link", link_flag), ["link"], value_bytes
        )
        degree = null_to_zero("in_link") + null_to_zero("out_link")
        self.nodes = self.nodes.select("node", degree.alias("degree"))
        self.edges = self.edges.filter("link = 1").drop("link")
