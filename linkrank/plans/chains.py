"""Resolve chains of any length in a logarithmic number of iterations using pointer doubling."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.plans.adjacency import estimate_num_partitions
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.skew import salted_join


def resolve_chain_ends(edges: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Resolve each chain in ``edges(*per, src, dst, length)`` to its terminal node.

    Each node must have at most one outgoing edge per group. In the result, ``dst`` is the terminal
    node and ``length`` is the total path length. Nodes whose chain leads into a cycle are dropped.
    Each iteration only checkpoints the chains that were still unresolved.
    """
    columns = [*per, "src", "dst", "length"]
    unresolved_count = F.count_if("open")
    state = checkpoint(
        edges.select(*columns, F.lit(True).alias("open")), n=unresolved_count
    )
    resolved_dfs = [state.rows.limit(0)]
    while n_unresolved := state.metrics["n"]:
        unresolved = state.rows.filter("open")
        successors = reduce(DataFrame.union, resolved_dfs, unresolved)
        successors = successors.toDF(*per, "dst", "further", "more", "goes_on")
        extended = salted_join(
            unresolved, successors, [*per, "dst"], "left", max_rows=n_unresolved
        ).selectExpr(
            *per,
            "src",
            "coalesce(further, dst) AS dst",
            "length + coalesce(more, 0) AS length",
            "goes_on IS TRUE AS open",
        )
        state = checkpoint(
            extended,
            estimate_num_partitions(edges.sparkSession, n_unresolved, n_unresolved),
            n=unresolved_count,
        )
        resolved_dfs.append(state.rows.filter("NOT open"))
        if state.metrics["n"] == n_unresolved:
            break
    return reduce(DataFrame.union, resolved_dfs).select(*columns)
