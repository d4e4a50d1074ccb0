"""Influence ranking for large follower graphs, built on PySpark.

This package exports the API for loading graphs, ranking nodes and publishing results. For more
functionality, see :mod:`linkrank.jobs`, :mod:`linkrank.streaming`, :mod:`linkrank.analytics` and
:mod:`linkrank.learning`.
"""

from linkrank.operators.edges import (
    add_backlinks,
    backlink_edges,
    distinct_edges,
    graph_nodes,
    graph_summary,
    out_degrees,
    reverse_edges,
    sink_nodes,
    transition_weights,
)
from linkrank.operators.ranking import (
    RankOptions,
    compare_backlinks,
    convergence_trace,
    rank_history,
    rank_nodes,
    rank_variants,
)
from linkrank.operators.ranks import (
    common_nodes,
    exclusive_nodes,
    initial_ranks,
    rank_changes,
    rank_contributions,
    rank_step,
    top_ranked,
)
from linkrank.sources.edge_files import parse_edges, read_edge_list
from linkrank.sources.reports import read_rank_report, write_comparison, write_ranks
from linkrank.sources.store import TableStore

__all__ = [
    "RankOptions",
    "TableStore",
    "add_backlinks",
    "backlink_edges",
    "common_nodes",
    "compare_backlinks",
    "convergence_trace",
    "distinct_edges",
    "exclusive_nodes",
    "graph_nodes",
    "graph_summary",
    "initial_ranks",
    "out_degrees",
    "parse_edges",
    "rank_changes",
    "rank_contributions",
    "rank_history",
    "rank_nodes",
    "rank_step",
    "rank_variants",
    "read_edge_list",
    "read_rank_report",
    "reverse_edges",
    "sink_nodes",
    "top_ranked",
    "transition_weights",
    "write_comparison",
    "write_ranks",
]
