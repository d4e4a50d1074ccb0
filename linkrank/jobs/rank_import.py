"""Import externally computed rank vectors and validate them against the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import rank_distance
from linkrank.operators.edges import distinct_edges
from linkrank.operators.graph import Graph
from linkrank.operators.ranking import RankOptions
from linkrank.operators.ranks import apply_damping
from linkrank.operators.scores import deduplicate_scores, is_valid_score
from linkrank.sources.store import TableStore


def import_ranks(
    scores: DataFrame,
    edges: DataFrame,
    store: TableStore,
    tolerance: float = RankOptions.tolerance,
    reset: float = RankOptions.reset,
) -> DataFrame:
    """Clean ``scores(node, score, run_date)``, then save and return a per-run ``report``.

    The table ``runs(run_date, node, rank)`` keeps each node's highest valid score. All other rows
    go to ``quarantine`` with a ``reason`` of ``invalid`` or ``repeat``. The report contains:

    * ``n_invalid``, ``n_repeats`` and ``n_kept``, which sum to the run's row count;
    * ``n_unknown``, the kept nodes not in the graph, and ``n_missing``, graph nodes with no score;
    * ``max_change``, the largest rank change of any graph node after one iteration with backlinks,
      and ``n_unsettled``, the number of nodes that would change by at least ``tolerance``.
    """
    scores = scores.select("run_date", "node", "score")
    with Graph(distinct_edges(edges)) as graph, store.commit() as commit:
        accepted = commit.replace("runs", deduplicate_scores(scores))
        reason = F.when(is_valid_score(), "repeat").otherwise("invalid")
        rejected = commit.replace(
            "quarantine", scores.exceptAll(accepted).withColumn("reason", reason)
        )

        outcomes = rejected.select("run_date", "reason").union(
            accepted.selectExpr("run_date", "NULL")
        )
        counts = outcomes.groupBy("run_date").agg(
            F.expr("count_if(reason = 'invalid') AS n_invalid"),
            F.expr("count_if(reason = 'repeat') AS n_repeats"),
            F.expr("count_if(reason IS NULL) AS n_kept"),
        )
        metrics = counts.join(
            _check_convergence(graph, accepted, tolerance, reset), "run_date", "left"
        )
        report = metrics.fillna(0).select(
            *counts.columns,
            (F.col("n_kept") - F.col("n_known")).alias("n_unknown"),
            (graph.size.n_nodes - F.col("n_known")).alias("n_missing"),
            "max_change",
            "n_unsettled",
        )
        return commit.replace("report", report)


def _check_convergence(
    graph: Graph, runs: DataFrame, tolerance: float, reset: float
) -> DataFrame:
    """Return ``(run_date, n_known, max_change, n_unsettled)`` using one edge join for all runs."""
    matched_ranks = graph.save(runs.join(graph.fanouts(), "node")).rows
    shares = matched_ranks.selectExpr("node", "run_date", "rank / fanout AS share")
    contributions = graph.attach(graph.with_backlinks(), shares, "src", bulky=True)
    combined = contributions.selectExpr("run_date", "dst AS node", "share").unionByName(
        matched_ranks, True
    )
    change = rank_distance(apply_damping(F.sum("share"), reset), F.max("rank"))
    node_changes = combined.groupBy("run_date", "node").agg(
        change.alias("change"), F.count("rank").alias("n")
    )
    return node_changes.groupBy("run_date").agg(
        F.sum("n").alias("n_known"),
        F.max("change").alias("max_change"),
        F.count_if(F.col("change") >= tolerance).alias("n_unsettled"),
    )
