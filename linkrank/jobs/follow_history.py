"""Follow history as an SCD Type 2 table, for point-in-time queries of the graph.

The table is ``history(src, dst, period_no, valid_from, valid_to)``, with one row for each period in
which ``src`` followed ``dst``. ``valid_from`` is inclusive, and null for an edge that predates the
change log. ``valid_to`` is exclusive, and null while the follow is active.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.edges import EDGE_COLUMNS, select_valid_edges
from linkrank.operators.events import invalid_events, valid_events
from linkrank.plans.checkpoints import checkpoint_lookup_table
from linkrank.plans.ordering import MAX_WINDOW_ROWS, with_positions
from linkrank.sources.store import TableStore

_EVENT_ORDER = ["event_time", "event_id"]


def write_follow_history(
    edges: DataFrame, events: DataFrame, store: TableStore
) -> DataFrame:
    """Write and return the history table. Invalid events go to the ``quarantine`` table."""
    with store.commit() as commit:
        commit.replace("quarantine", invalid_events(events))
        return commit.replace("history", build_follow_periods(edges, events))


def edges_as_of(store: TableStore, timestamp: datetime) -> DataFrame:
    """Return the ``(src, dst)`` edges that were active at ``timestamp``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return store.read("history").filter(has_started & not_ended).select(*EDGE_COLUMNS)


def build_follow_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Build follow periods from the initial ``(src, dst)`` rows and subsequent events.

    Each edge's events are ordered by time, then id. A follow opens a period unless one is already
    open, and an unfollow closes the open period. Zero-length periods are kept, and adjacent
    periods are not merged.
    """
    changes = valid_events(events).selectExpr(
        *EDGE_COLUMNS, *_EVENT_ORDER, "event_type = 'follow' AS live"
    )
    initial_edges = select_valid_edges(edges).withColumn("live", F.lit(True))
    change_log = changes.unionByName(initial_edges, allowMissingColumns=True)

    skewed_keys = checkpoint_lookup_table(
        change_log.groupBy(*EDGE_COLUMNS)
        .count()
        .filter(F.col("count") > MAX_WINDOW_ROWS)
    )
    transitions = _find_transitions(
        change_log.join(skewed_keys, EDGE_COLUMNS, "left_anti")
    )
    if not skewed_keys.isEmpty():
        transitions = transitions.unionByName(
            _find_skewed_transitions(
                change_log.join(skewed_keys, EDGE_COLUMNS, "left_semi")
            )
        )
    return transitions.groupBy(
        *EDGE_COLUMNS, F.expr("int((position + 1) DIV 2) AS period_no")
    ).agg(
        F.expr("max(event_time) FILTER (WHERE live) AS valid_from"),
        F.expr("max(event_time) FILTER (WHERE NOT live) AS valid_to"),
    )


def _find_transitions(change_log: DataFrame) -> DataFrame:
    """Return the rows that open or close a period, numbered per edge. Duplicates have no effect."""
    edge_window = Window.partitionBy(*EDGE_COLUMNS).orderBy(*_EVENT_ORDER)
    with_previous = change_log.withColumn(
        "was_live", F.lag("live", default=False).over(edge_window)
    )
    return with_previous.filter("live != was_live").withColumn(
        "position", F.row_number().over(edge_window)
    )


def _find_skewed_transitions(change_log: DataFrame) -> DataFrame:
    """Find transitions like ``_find_transitions``, spreading each edge's rows over many tasks."""
    numbered = with_positions(change_log.distinct(), _EVENT_ORDER, per=EDGE_COLUMNS)
    previous = numbered.selectExpr(
        *EDGE_COLUMNS, "position + 1 AS position", "live AS was_live"
    )
    transitions = numbered.join(previous, [*EDGE_COLUMNS, "position"], "left").filter(
        "live != (was_live IS TRUE)"
    )
    return with_positions(transitions.drop("position"), _EVENT_ORDER, per=EDGE_COLUMNS)
