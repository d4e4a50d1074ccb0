"""Merge crawled edge files into a stored edge table.

The table is ``edges(src, dst, origin, first_file)``. A merge shuffles only the crawled edges,
is idempotent, and does not depend on the order of the files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import EDGE_COLUMNS, distinct_edges
from linkrank.plans.checkpoints import cached
from linkrank.sources.edge_files import split_lines
from linkrank.sources.store import TableStore


def init_crawl_table(edges: DataFrame, store: TableStore) -> None:
    """Create the table from ``(src, dst)`` rows with origin ``stored``, if it does not exist."""
    if "edges" in store.latest().tables:
        return
    lineage_cols = {"origin": F.lit("stored"), "first_file": F.lit(None).cast("string")}
    with store.commit() as commit:
        commit.upsert(
            "edges", distinct_edges(edges).withColumns(lineage_cols), EDGE_COLUMNS
        )


def merge_edge_files(lines: DataFrame, store: TableStore, strict: bool = False) -> None:
    """Upsert one batch of ``(file_name, line)`` rows into the table.

    New edges get origin ``crawled``, and matched ``stored`` edges become ``both``. ``first_file``
    is the smallest name among the files containing the edge. Invalid lines are written to
    ``quarantine`` with their counts.
    """
    with (
        split_lines(lines, strict, carry=["file_name"]) as (edges, invalid_lines),
        store.commit() as commit,
    ):
        quarantine_key = ["file_name", "line"]
        commit.upsert(
            "quarantine",
            invalid_lines.groupBy(*quarantine_key, "reason").count(),
            quarantine_key,
        )

        with cached(
            edges.groupBy(*EDGE_COLUMNS).agg(F.min("file_name").alias("file_name"))
        ) as crawled:
            commit.upsert(
                "edges",
                _get_upsert_rows(crawled, commit.lookup("edges", crawled)),
                EDGE_COLUMNS,
            )


def _get_upsert_rows(crawled: DataFrame, stored: DataFrame) -> DataFrame:
    joined = crawled.join(stored, EDGE_COLUMNS, "left")
    changed = joined.filter("first_file IS NULL OR file_name < first_file")
    origin = F.when(F.col("origin").isin("stored", "both"), "both").otherwise("crawled")
    return changed.select(
        *EDGE_COLUMNS, origin.alias("origin"), F.col("file_name").alias("first_file")
    )
