"""Helpers that read and prepare the input tables for the queries."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.edges import select_valid_edges
from linkrank.operators.scores import (
    deduplicate_scores,
    get_latest_run,
    get_latest_runs,
)
from linkrank.operators.tiles import distinct_pairs
from linkrank.plans.checkpoints import create_scratch_dir
from linkrank.sources.store import TableStore
from linkrank.sources.tables import read_table


def read_valid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored edges with non-null endpoints, including duplicates."""
    return select_valid_edges(read_table(spark, data_dir, "follow_edges"))


def read_distinct_edges(
    spark: SparkSession, data_dir: str, packed: bool = False
) -> DataFrame:
    """Read the deduplicated stored edges. Jobs that cache them can shuffle them ``packed``."""
    edges_df = read_valid_edges(spark, data_dir)
    return distinct_pairs(edges_df) if packed else edges_df.distinct()


def read_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(run_date, node, rank)`` for all stored runs."""
    return deduplicate_scores(read_table(spark, data_dir, "prior_scores"))


def read_latest_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(node, rank)`` for the latest stored run."""
    return get_latest_run(read_table(spark, data_dir, "prior_scores"))


def read_last_two_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read ``(node, rank)`` for the latest stored run and the previous one."""
    return get_latest_runs(read_table(spark, data_dir, "prior_scores"), 2)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store on shared storage that lasts until the application exits."""
    return TableStore(spark, create_scratch_dir(spark).path)
