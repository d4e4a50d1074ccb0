"""Keep a stored rank table in sync with the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import select_valid_edges, select_invalid_edges
from linkrank.operators.ranking import rank_nodes
from linkrank.sources.store import TableStore
from linkrank.sources.tables import create_small_dataframe


def init_rank_table(ranks: DataFrame, store: TableStore) -> None:
    """Create the table ``ranks(node, rank)`` if it does not exist."""
    if "ranks" not in store.latest().tables:
        with store.commit() as commit:
            commit.replace("ranks", ranks.select("node", "rank"))


def refresh_ranks(
    edges: DataFrame, store: TableStore, strict: bool = False, **options
) -> DataFrame:
    """Compute ranks from ``(src, dst)`` rows and merge them into the ``ranks`` table.

    Saves and returns ``changes(node, change, old_rank, new_rank)``, where ``change`` is
    ``inserted``, ``updated`` or ``deleted``. Rows with a null endpoint go to ``quarantine``, or
    fail the job if ``strict`` is set. Readers see the old ranks until all three tables are written.
    """
    new_ranks = rank_nodes(select_valid_edges(edges, strict=strict), **options).toDF(
        "node", "new_rank"
    )
    change_type = (
        F.when(F.col("old_rank").isNull(), "inserted")
        .when(F.col("new_rank").isNull(), "deleted")
        .otherwise("updated")
    )
    with store.commit() as commit:
        commit.replace("quarantine", select_invalid_edges(edges))
        if "ranks" in commit.tables:
            old_ranks = commit.read("ranks")
        else:
            old_ranks = create_small_dataframe(
                store.spark, [], "node long, rank double"
            )
        merged = old_ranks.toDF("node", "old_rank").join(new_ranks, "node", "full")
        changes = commit.replace(
            "changes",
            merged.select("node", change_type.alias("change"), "old_rank", "new_rank"),
        )
        remaining = changes.filter(F.col("change") != "deleted")
        commit.replace(
            "ranks", remaining.select("node", F.col("new_rank").alias("rank"))
        )
    return changes
