"""Read and write job outputs: rank tables, sorted text reports and top-k comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.lines import parse_rank_line, format_rank_line
from linkrank.operators.ranks import rank_order
from linkrank.plans.ordering import number_rows_by_slice
from linkrank.sources.store import Commit, TableStore

# Spark pads part numbers to five digits, so file names beyond this limit would sort out of order.
MAX_REPORT_PARTS = 100_000


def format_report_lines(sorted_ranks: DataFrame) -> DataFrame:
    """Format each row as a ``(node, rank)`` text line, preserving row order."""
    return sorted_ranks.select(
        format_rank_line(F.col("node"), F.col("rank")).alias("value")
    )


def write_ranks(ranks: DataFrame, path: str, format: str = "parquet") -> TableStore:
    """Write a rank vector to the store at ``path``, replacing any previous one.

    The ``ranks`` table uses the given format and is omitted for ``"text"``. The text ``report``
    holds the same rows by descending rank, globally sorted when its files are read in name order.
    """
    store = TableStore(ranks.sparkSession, path)
    node_ranks = ranks.select("node", "rank")
    with store.commit() as commit:
        commit.drop("ranks")
        if format != "text":
            node_ranks = commit.replace("ranks", node_ranks, format)
        commit.replace(
            "report", format_report_lines(_sort_for_report(node_ranks)), "text"
        )
    return store


def _sort_for_report(ranks: DataFrame) -> DataFrame:
    sort_cols = rank_order()
    if (
        int(ranks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_REPORT_PARTS
    ):
        return ranks.orderBy(*sort_cols)
    return ranks.repartitionByRange(MAX_REPORT_PARTS, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def read_rank_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the text report in the store at ``path`` as ``(line_no, node, rank)``."""
    raw_lines = spark.read.text(TableStore(spark, path).latest().folders("report"))
    parsed_lines = raw_lines.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        parse_rank_line(F.col("value")).alias("fields"),
    )
    numbered_lines = number_rows_by_slice(parsed_lines, ["file", "block"])
    return numbered_lines.select(F.col("position").alias("line_no"), "fields.*")


def write_comparison(
    comparison: DataFrame, path: str, format: str = "parquet"
) -> TableStore:
    """Write the ``comparison`` table to the store at ``path``, partitioned by ``membership``.

    In ``"text"`` format, each partition lists only its nodes, one per line, highest-ranked first.
    """
    store = TableStore(comparison.sparkSession, path)
    with store.commit() as commit:
        replace_comparison(commit, comparison, format)
    return store


def replace_comparison(commit: Commit, comparison: DataFrame, format: str) -> DataFrame:
    """Like :func:`write_comparison`, but within an existing commit. Return the written rows."""
    if format == "text":
        position = F.coalesce("position_with", "position_without")
        sorted_df = comparison.orderBy("membership", position)
        comparison = sorted_df.selectExpr("string(node) AS value", "membership")
    return commit.replace("comparison", comparison, format, partition_by=["membership"])
