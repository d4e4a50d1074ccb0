"""Greedy maximum coverage: select the accounts that together reach the most followers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.plans.adjacency import gather
from linkrank.sources.tables import create_small_dataframe


def widest_reach_accounts(edges: DataFrame, k: int = 10) -> DataFrame:
    """Select up to ``k`` accounts and return ``(position, node, n_followers, n_new, n_reached)``.

    Expects distinct edges. Each iteration selects the account with the most followers not yet
    reached, breaking ties by smallest id. Selection stops early when no account adds followers.
    Only newly reached followers send messages to the accounts they follow, so each edge carries
    at most one message.
    """
    best_candidate = F.min(
        F.struct((-F.col("n_new")).alias("negated"), "node", "n_followers", "n_new")
    )
    selected, n_reached = [], 0
    with Graph(edges) as graph:
        adjacency = graph.adjacency(graph.edges)
        initial_state = graph.nodes.selectExpr(
            "node", "in_degree AS n_followers", "in_degree AS n_new", "false AS reached"
        )
        saved = graph.save(initial_state, best=best_candidate)
        while (
            len(selected) < k and (account := saved.metrics["best"]) and account.n_new
        ):
            n_reached += account.n_new
            selected.append(
                (
                    len(selected) + 1,
                    account.node,
                    account.n_followers,
                    account.n_new,
                    n_reached,
                )
            )
            followers = graph.edges.filter(F.col("dst") == account.node).toDF(
                "node", "pick"
            )
            nodes = saved.rows.join(followers.hint("shuffle_hash"), "node", "left")
            messages = adjacency.send(
                nodes.filter("pick IS NOT NULL AND NOT reached").select("node")
            )
            state = gather(nodes, messages, F.count("*").alias("lost")).selectExpr(
                "node",
                "n_followers",
                "n_new - coalesce(lost, 0) AS n_new",
                "reached OR pick IS NOT NULL AS reached",
            )
            if len(selected) < k:
                saved = graph.save(state, best=best_candidate).replacing(saved)
    saved.discard()
    schema = "position int, node long, n_followers long, n_new long, n_reached long"
    return create_small_dataframe(edges.sparkSession, selected, schema)
