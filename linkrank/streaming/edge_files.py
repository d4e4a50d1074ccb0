"""Streaming jobs over edge-list lines. Invalid lines are written to the ``quarantine`` table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.edges import EDGE_COLUMNS
from linkrank.operators.ranking import RankOptions, rank_variants
from linkrank.plans.checkpoints import cached
from linkrank.sources.edge_files import split_lines
from linkrank.sources.store import Commit, TableStore
from linkrank.streaming.runner import start_updates


def start_edge_ingest(
    lines: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates edges and inserts new ones into the ``edges`` table."""
    return start_updates(lines, store, _ingest, interval)


def start_rank_refresh(
    lines: DataFrame, store: TableStore, interval: str | None = None, **options
) -> StreamingQuery:
    """Start a query that ingests edges and recomputes ``ranks`` over all edges after each batch.

    Ranks are recomputed from scratch because a new edge can turn a sink into a non-sink, and its
    former backlinks must not affect the result. Batches without new edges leave ranks unchanged.
    """
    variants = {"rank": RankOptions(**options)}

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        new_edges = _ingest(commit, batch)
        if "ranks" not in commit.tables or not new_edges.isEmpty():
            commit.replace(
                "ranks", rank_variants(commit.read("edges"), variants).ranks()
            )

    return start_updates(lines, store, process_batch, interval)


def _ingest(commit: Commit, lines: DataFrame) -> DataFrame:
    with split_lines(lines) as (edges, invalid_lines), cached(
        edges.distinct()
    ) as distinct_edges:
        commit.append("quarantine", invalid_lines)
        return commit.insert_new("edges", distinct_edges, EDGE_COLUMNS)
