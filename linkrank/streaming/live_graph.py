"""Incrementally maintain follower counts and backlinks from a stream of follows and unfollows.

Both jobs use the edge table of :mod:`linkrank.jobs.follow_merge` to determine which edges a batch
actually added or removed. They write only the rows affected by those changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.numbers import null_to_zero
from linkrank.jobs.follow_merge import apply_events, write_initial_edges
from linkrank.operators.edges import (
    EDGE_COLUMNS,
    explode_endpoints,
    join_edges_to_targets,
    node_degrees,
    reverse_edges,
)
from linkrank.plans.checkpoints import MAX_BROADCAST_ROWS, Saved, cached, checkpoint
from linkrank.sources.store import Commit, TableStore
from linkrank.streaming.runner import start_updates


def start_follower_counts(
    events: DataFrame, edges: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains :func:`follower_counts`, initialized from ``edges``."""
    if "counts" not in store.latest().tables:
        with store.commit() as commit:
            _write_initial_counts(commit, write_initial_edges(commit, edges))

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        _update_counts(commit, apply_events(commit, batch))

    return start_updates(events, store, process_batch, interval)


def follower_counts(store: TableStore) -> DataFrame:
    """Read ``(node, in_degree, out_degree, follower_change)``, with the change since the start."""
    return store.read("counts").drop("out_degree_before")


def start_backlink_upkeep(
    events: DataFrame, edges: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains :func:`read_current_backlinks` as the set of sinks changes."""
    if "backlinks" not in store.latest().tables:
        with store.commit() as commit:
            initial_edges = write_initial_edges(commit, edges)
            sinks = _write_initial_counts(commit, initial_edges).filter(
                "out_degree = 0"
            )
            _upsert_backlinks(
                commit,
                join_edges_to_targets(initial_edges, sinks).withColumn(
                    "due", F.lit(True)
                ),
            )
    return start_updates(events, store, _update_backlinks, interval)


def read_current_backlinks(store: TableStore) -> DataFrame:
    """Read the ``(src, dst)`` backlinks from every sink to each of its followers."""
    return store.read("backlinks").select(*EDGE_COLUMNS)


def _write_initial_counts(commit: Commit, edges: DataFrame) -> DataFrame:
    initial_cols = {
        "follower_change": F.lit(0).cast("long"),
        "out_degree_before": F.col("out_degree"),
    }
    return commit.upsert(
        "counts", node_degrees(edges).withColumns(initial_cols), ["node"]
    )


def _update_counts(commit: Commit, edge_changes: DataFrame) -> DataFrame:
    """Upsert and return the counts for both endpoints of each changed edge."""
    edge_delta = F.col("live").cast("int") - F.col("was_live").cast("int")
    degree_deltas = (
        explode_endpoints(edge_changes, "live", "was_live")
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("incoming"), edge_delta).otherwise(0)).alias("step_in"),
            F.sum(F.when(F.col("incoming"), 0).otherwise(edge_delta)).alias("step_out"),
        )
    )
    with cached(degree_deltas):
        counts = degree_deltas.join(
            commit.lookup("counts", degree_deltas), "node", "left"
        ).select(
            "node",
            (null_to_zero("in_degree") + F.col("step_in")).alias("in_degree"),
            (null_to_zero("out_degree") + F.col("step_out")).alias("out_degree"),
            (null_to_zero("follower_change") + F.col("step_in")).alias(
                "follower_change"
            ),
            null_to_zero("out_degree").alias("out_degree_before"),
        )
        return commit.upsert("counts", counts, ["node"])


def _update_backlinks(commit: Commit, batch: DataFrame) -> None:
    edge_changes = apply_events(commit, batch)
    accounts = _update_counts(commit, edge_changes)
    is_sink = F.col("out_degree") == 0
    was_sink = F.col("out_degree_before") == 0

    # Removing an edge deletes its backlink. Adding an edge to a node that stays a sink creates one.
    changed_sink_edges = join_edges_to_targets(
        edge_changes.filter("live != was_live"), accounts.filter(was_sink)
    )
    updates = changed_sink_edges.filter(is_sink | ~F.col("live")).select(
        *EDGE_COLUMNS, F.col("live").alias("due")
    )

    # When an account's sink status changes, add or delete the backlinks to all of its followers.
    sink_changes = accounts.filter((is_sink != was_sink) & (F.col("in_degree") > 0))
    sink_changes = checkpoint(
        sink_changes.select("node", "in_degree", is_sink.alias("due")), n=F.count("*")
    )
    if sink_changes.metrics["n"]:
        updates = updates.unionByName(
            _read_incoming_edges(commit, sink_changes).select(*EDGE_COLUMNS, "due")
        )
    _upsert_backlinks(commit, updates)


def _read_incoming_edges(commit: Commit, accounts: Saved) -> DataFrame:
    """Read the live edges into ``accounts``, which must have a row count metric ``n``.

    If the accounts are few enough to broadcast, the edges are filtered at scan time.
    """
    if accounts.metrics["n"] > MAX_BROADCAST_ROWS:
        return join_edges_to_targets(
            commit.read("edges").filter("live").select(*EDGE_COLUMNS), accounts.rows
        )
    targets = F.broadcast(accounts.rows.withColumnRenamed("node", "dst"))
    incoming_edges = commit.read(
        "edges", lambda rows: rows.join(targets, "dst", "left_semi")
    )
    return incoming_edges.filter("live").join(targets, "dst")


def _upsert_backlinks(commit: Commit, edges: DataFrame) -> None:
    """Upsert the backlinks of edges where ``due`` is true, and delete those of the others."""
    commit.upsert(
        "backlinks",
        reverse_edges(edges.select(*EDGE_COLUMNS, "due")),
        EDGE_COLUMNS,
        ~F.col("due"),
    )
