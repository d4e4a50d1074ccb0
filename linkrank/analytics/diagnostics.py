"""Why a ranking came out as it did. All functions take distinct edges."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import or_zero, power_of_two_floor
from linkrank.operators.graph import Graph
from linkrank.operators.ranking import (
    Ranker,
    Ranking,
    RankOptions,
    rank_both_ways,
    rank_variants,
)
from linkrank.operators.ranks import (
    TOP_LIST_SIZE,
    common_nodes,
    rank_changes,
    rank_contributions,
)
from linkrank.plans.adjacency import gather
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.ordering import top_rows
from linkrank.sources.tables import small_table


def dropped_nodes(edges: DataFrame, max_iter: int = 25) -> DataFrame:
    """``(backlinks, node, dropped_at)``: the iteration in which an account loses its rank.

    An account drops out once all its followers have, so it is enough to count them down; no rank
    is computed. Backlinks put each sink and its followers on a cycle, which saves them and all
    they lead to. Every other account drops out in the same iteration with and without backlinks.
    """
    with Graph(edges) as graph:
        links = graph.adjacency(graph.edges)
        sinks = graph.nodes.filter("out_degree = 0").select("node")
        into_sinks = graph.attach(graph.edges, sinks, "dst").withColumnRenamed(
            "src", "node"
        )
        state = gather(
            graph.nodes, into_sinks, F.count("dst").alias("sinks")
        ).selectExpr(
            "node",
            "in_degree AS followers_left",
            "out_degree = 0 OR sinks IS NOT NULL AS saved",
            "if(in_degree = 0, 1, NULL) AS dropped_at",
        )
        totals = [
            F.count("lost_at").alias("lost"),
            F.max("lost_at").alias("lost_at"),
            F.max("follower_saved").alias("follower_saved"),
        ]
        current = graph.save(state, last_drop=F.max("dropped_at"))
        for iteration in range(1, max_iter):
            if current.metrics["last_drop"] != iteration:
                break
            leaving = current.rows.filter(F.col("dropped_at") == iteration).selectExpr(
                "node", "dropped_at AS lost_at", "saved AS follower_saved"
            )
            state = gather(current.rows, links.send(leaving), *totals).selectExpr(
                "node",
                "followers_left - coalesce(lost, 0) AS followers_left",
                "saved OR follower_saved IS TRUE AS saved",
                "coalesce(dropped_at, if(followers_left = lost, lost_at + 1, NULL)) AS dropped_at",
            )
            current = graph.save(state, last_drop=F.max("dropped_at")).replacing(
                current
            )
    return current.rows.filter(F.col("dropped_at") <= max_iter).selectExpr(
        "explode(if(saved, array(false), array(false, true))) AS backlinks",
        "node",
        "dropped_at",
    )


def rank_mass_balance(edges: DataFrame, **options) -> DataFrame:
    """Ranked accounts, total rank and the rank of sinks in each iteration of both rankings."""
    trace = rank_both_ways(edges, **options).trace
    rows = [
        (backlinks, step.iteration, step.n_ranked, step.total_rank, step.sink_rank)
        for backlinks, steps in (
            (True, trace["rank_with"]),
            (False, trace["rank_without"]),
        )
        if steps[0].n_ranked
        for step in steps
    ]
    schema = "backlinks boolean, iteration int, n_ranked long, total_rank double, sink_rank double"
    return small_table(edges.sparkSession, rows, schema)


def backlink_rank_shift(edges: DataFrame, **options) -> DataFrame:
    """``(node, is_sink, rank_with, rank_without, gain)``: who profits from backlinks."""
    nodes = rank_both_ways(edges, **options).nodes
    return nodes.dropna("all", subset=["rank_with", "rank_without"]).select(
        "node",
        (F.col("out_degree") == 0).alias("is_sink"),
        "rank_with",
        "rank_without",
        F.try_divide("rank_with", "rank_without").alias("gain"),
    )


def tolerance_sweep(
    edges: DataFrame, tolerances: Sequence[float] = (30.0, 10.0, 1.0, 0.1), **options
) -> DataFrame:
    """What each stopping tolerance costs, and how far its result is from that of a full run.

    All of them are read off that one run, by keeping the ranks at which each would have stopped.
    """
    candidates = [
        RankOptions(tolerance=float(tolerance), **options) for tolerance in tolerances
    ]
    stops: dict[RankOptions, Ranking] = {}
    with Ranker(edges, {"rank": RankOptions(tolerance=0, **options)}) as ranker:
        for latest in ranker.iterations():
            for candidate in candidates:
                if candidate not in stops and latest.progress().is_final(candidate):
                    stops[candidate] = replace(
                        latest, nodes=checkpoint(latest.ranks()).rows
                    )

    rows = [
        (
            candidate.tolerance,
            stopped.progress().iteration,
            stopped.progress().converged(candidate),
            common_nodes(stopped.top(), latest.top()).count(),
            rank_changes(stopped.ranks(), latest.ranks())
            .agg(or_zero(F.sum("change")))
            .first()[0],
        )
        for candidate, stopped in stops.items()
        if ranker.graph.size.n_edges
    ]
    schema = (
        "stop_tolerance double, iterations int, converged boolean, "
        "top_ten_kept int, total_error double"
    )
    return small_table(edges.sparkSession, rows, schema)


def reset_sweep(
    edges: DataFrame,
    resets: Sequence[float] = (0.05, 0.15, 0.3, 0.5),
    k: int = TOP_LIST_SIZE,
    **options,
) -> DataFrame:
    """``(reset_term, position, node, rank, iterations)``: the top ``k`` under each reset term."""
    variants = {
        f"reset_{index}": RankOptions(reset=float(reset), **options)
        for index, reset in enumerate(resets)
    }
    ranking = rank_variants(edges, variants)
    runs = small_table(
        edges.sparkSession,
        [
            (name, each.reset, ranking.progress(name).iteration)
            for name, each in variants.items()
        ],
        "variant string, reset_term double, iterations int",
    )
    leaders = ranking.top_lists(k).join(runs, "variant")
    return leaders.select("reset_term", "position", "node", "rank", "iterations")


def rank_by_follower_band(edges: DataFrame, **options) -> DataFrame:
    """Rank statistics by audience size. A band is a power of two of followers, or 0."""
    nodes = rank_variants(edges, {"rank": RankOptions(**options)}).nodes
    return nodes.groupBy(power_of_two_floor(F.col("in_degree")).alias("band")).agg(
        F.count("*").alias("n_nodes"),
        F.count("rank").alias("n_ranked"),
        F.avg("rank").alias("mean_rank"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )


def top_contributors(edges: DataFrame, ranks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` followers that send each account the most rank, and their share of its intake."""
    received = rank_contributions(edges, ranks).toDF("follower", "node", "contribution")
    largest = top_rows(received, k, [F.desc("contribution"), "follower"], ["node"])
    totals = received.groupBy("node").agg(F.sum("contribution").alias("total"))
    share = F.try_divide("contribution", "total").alias("share")
    explained = largest.join(totals, "node")
    return explained.select("node", "position", "follower", "contribution", share)
