"""Jobs that read edge-list text files and write rankings.

Each job writes invalid lines to the ``quarantine`` table of its output, or fails on them if
``strict`` is set. A rerun overwrites the previous output only after it completes.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.ranking import (
    Ranker,
    RankOptions,
    compare_backlinks,
    union_iterations,
)
from linkrank.operators.ranks import TOP_LIST_SIZE
from linkrank.sources.edge_files import read_lines, split_lines
from linkrank.sources.reports import replace_comparison, format_report_lines
from linkrank.sources.store import Commit, TableStore
from linkrank.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


@contextmanager
def _open_edges_and_output(
    spark: SparkSession, input_path: str, output_path: str, strict: bool
) -> Iterator[tuple[DataFrame, Commit]]:
    """Parse the files once, quarantine invalid lines, and yield the edges and the open commit."""
    with (
        split_lines(read_lines(spark, input_path), strict) as (edges, invalid_lines),
        TableStore(spark, output_path).commit() as output,
    ):
        output.replace("quarantine", invalid_lines)
        yield edges, output


def load_edge_list(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Save the valid lines as the typed table ``edges(src, dst)``, without deduplicating."""
    with _open_edges_and_output(spark, input_path, output_path, strict) as (
        edges,
        output,
    ):
        return output.replace("edges", edges)


def find_top_influencers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    tolerance: float = RankOptions.tolerance,
    max_iter: int = RankOptions.max_iter,
    backlinks: bool = True,
    reset: float = RankOptions.reset,
    k: int = TOP_LIST_SIZE,
    strict: bool = False,
    debug: bool = False,
) -> DataFrame:
    """Rank the accounts in edge-list files and return the top ``k`` as ``(position, node, rank)``.

    See :class:`RankOptions` for the first four options. The job writes these tables:

    * ``top``, and ``report`` with the same accounts as ordered ``(node, rank)`` text lines;
    * ``summary``: the counts of nodes, distinct edges and added backlinks;
    * ``trace``: the maximum rank change in each iteration;
    * ``history`` (``debug`` only): all ranks after every iteration, partitioned by iteration.
    """
    rank_options = RankOptions(backlinks, tolerance, max_iter, reset)
    with _open_edges_and_output(spark, input_path, output_path, strict) as (
        edges,
        output,
    ):
        with Ranker(edges.distinct(), {"rank": rank_options}) as ranker:
            size = ranker.graph.size
            size = size if rank_options.backlinks else size._replace(n_backlinks=0)
            log.info(
                "ranking %d nodes with %d distinct edges and %d added backlinks", *size
            )
            rankings = list(ranker.iterations(keep=debug))

        summary = create_small_dataframe(
            spark, [size], "n_nodes long, n_edges long, n_backlinks long"
        )
        output.replace("summary", summary.coalesce(1))
        output.replace("trace", rankings[-1].deltas().coalesce(1))
        output.drop("history")
        if debug:
            output.replace(
                "history", union_iterations(rankings), partition_by=["iteration"]
            )
        top = output.replace("top", rankings[-1].top(k=k))
        output.replace(
            "report", format_report_lines(top.orderBy("position").limit(k)), "text"
        )
    return top


def compare_rankings(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = TOP_LIST_SIZE,
    strict: bool = False,
    format: str = "parquet",
    **options,
) -> DataFrame:
    """Rank edge-list files with and without backlinks, and compare the two top-k lists.

    Saves and returns the ``comparison`` table, partitioned into its three groups. See
    :func:`linkrank.write_comparison` for the supported formats.
    """
    with _open_edges_and_output(spark, input_path, output_path, strict) as (
        edges,
        output,
    ):
        return replace_comparison(
            output, compare_backlinks(edges, k, **options), format
        )
