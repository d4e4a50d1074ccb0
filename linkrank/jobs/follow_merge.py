"""Merge follow and unfollow events into a stored edge table.

The table is ``edges(src, dst, event_time, event_id, live, was_live)``. It records the latest event
for each pair, and keeps an unfollowed pair as a tombstone row with ``live`` set to false. Stale,
late-arriving events are therefore ignored, and batches can be replayed or applied in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import EDGE_COLUMNS, distinct_edges
from linkrank.operators.events import invalid_events, last_events
from linkrank.plans.checkpoints import cached
from linkrank.sources.store import Commit, TableStore


def write_initial_edges(commit: Commit, edges: DataFrame) -> DataFrame:
    """Write ``(src, dst)`` rows to a new table as edges that predate any event, and return them."""
    default_columns = {
        "event_time": F.lit(None).cast("timestamp"),
        "event_id": F.lit(None).cast("long"),
        "live": F.lit(True),
        "was_live": F.lit(False),
    }
    return commit.upsert(
        "edges", distinct_edges(edges).withColumns(default_columns), EDGE_COLUMNS
    ).select(*EDGE_COLUMNS)


def apply_events(commit: Commit, events: DataFrame) -> DataFrame:
    """Upsert the pairs whose latest event is newer than the stored one, and return those rows.

    Invalid events are written to the ``quarantine`` table.
    """
    commit.upsert("quarantine", invalid_events(events), ["event_id"])
    event_order = F.struct("event_time", "event_id")
    is_newer = F.col("decided_by.event_time").isNull() | (
        event_order > F.col("decided_by")
    )
    with cached(last_events(events)) as incoming:
        stored = commit.lookup("edges", incoming)
        stored = stored.select(
            *EDGE_COLUMNS,
            event_order.alias("decided_by"),
            F.col("live").alias("was_live")
        )
        updates = (
            incoming.join(stored, EDGE_COLUMNS, "left")
            .filter(is_newer)
            .drop("decided_by")
        )
        return commit.upsert("edges", updates.fillna(False, ["was_live"]), EDGE_COLUMNS)


def init_follow_table(edges: DataFrame, store: TableStore) -> None:
    """Create the edge table from ``(src, dst)`` rows if it does not exist."""
    if "edges" not in store.latest().tables:
        with store.commit() as commit:
            write_initial_edges(commit, edges)


def merge_follow_changes(events: DataFrame, store: TableStore) -> None:
    """Merge one batch of events into the edge table."""
    with store.commit() as commit:
        apply_events(commit, events)


def read_current_edges(store: TableStore) -> DataFrame:
    """Return live edges as ``(src, dst, followed_at)``; the time is null if there was no event."""
    return (
        store.read("edges")
        .filter("live")
        .select(*EDGE_COLUMNS, F.col("event_time").alias("followed_at"))
    )
