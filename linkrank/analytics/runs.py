"""Compare full rank vectors. ``runs`` is ``(run_date, node, rank)``, one row per run and node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.ranks import rank_order, top_ranked
from linkrank.plans.checkpoints import checkpoint_lookup_table, materialize
from linkrank.plans.ordering import with_positions


def rank_leaderboard(latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Return each account's latest position and the places gained since the previous run."""
    combined = latest.withColumn("is_latest", F.lit(True)).unionByName(
        previous.withColumn("is_latest", F.lit(False))
    )
    return (
        with_positions(combined, rank_order(), per=["is_latest"])
        .groupBy("node")
        .agg(
            F.expr("max(rank) FILTER (WHERE is_latest) AS rank"),
            F.expr("max(position) FILTER (WHERE is_latest) AS position"),
            F.expr("max(position) FILTER (WHERE NOT is_latest) AS previous_position"),
        )
        .filter("position IS NOT NULL")
        .withColumn("places_gained", F.col("previous_position") - F.col("position"))
    )


def rank_concentration(runs: DataFrame) -> DataFrame:
    """Return each run's Gini index and the share of rank held by its top ten and top 1%."""
    ranked = with_positions(runs, rank_order(), per=["run_date"])
    node_counts = checkpoint_lookup_table(
        ranked.groupBy("run_date").agg(F.count("*").alias("n_nodes"))
    )
    return (
        ranked.join(node_counts, "run_date")
        .groupBy("run_date", "n_nodes")
        .agg(
            F.expr("sum(rank) AS total_rank"),
            F.expr("sum(rank) FILTER (WHERE position <= 10) AS top_ten"),
            F.expr(
                "sum(rank) FILTER (WHERE position <= (n_nodes + 99) DIV 100) AS top_percent"
            ),
            F.expr("sum((n_nodes + 1 - 2 * position) / n_nodes * rank) AS imbalance"),
        )
        .selectExpr(
            "run_date",
            "n_nodes",
            "total_rank",
            "top_ten / total_rank AS top_ten_share",
            "top_percent / total_rank AS top_percent_share",
            "imbalance / total_rank AS gini",
        )
    )


def ranking_agreement(
    runs: DataFrame, depths: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Compare consecutive runs by common account count, top-N overlap and Spearman's rho."""
    runs = materialize(runs).rows
    # The unpartitioned window is safe because it holds only one row per date.
    previous_date = (
        F.lag("run_date").over(Window.orderBy("run_date")).alias("previous_date")
    )
    date_pairs = checkpoint_lookup_table(
        runs.select("run_date").distinct().select("*", previous_date).dropna()
    )

    top_nodes = _join_consecutive_runs(
        top_ranked(runs, max(depths), ["run_date"]), date_pairs, "position"
    )
    overlap_aggs = {
        f"overlap_{n}": F.count_if(F.greatest("newer", "older") <= n) for n in depths
    }
    top_overlaps = top_nodes.groupBy("run_date").agg(
        *(v.alias(name) for name, v in overlap_aggs.items())
    )
    correlations = _rank_correlation(_join_consecutive_runs(runs, date_pairs, "rank"))
    return (
        date_pairs.join(correlations, "run_date", "left")
        .join(top_overlaps, "run_date", "left")
        .fillna(0, ["n_common", *overlap_aggs])
        .select("run_date", "previous_date", "n_common", *overlap_aggs, "spearman")
    )


def _join_consecutive_runs(
    runs: DataFrame, date_pairs: DataFrame, value_col: str
) -> DataFrame:
    """Return ``(run_date, node, newer, older)`` for nodes in both a run and the previous run."""
    newer = runs.select("run_date", "node", value_col).toDF("run_date", "node", "newer")
    older = runs.select("run_date", "node", value_col).toDF(
        "previous_date", "node", "older"
    )
    joined = newer.join(date_pairs, "run_date").join(older, ["previous_date", "node"])
    return joined.drop("previous_date")


def _rank_correlation(paired_scores: DataFrame) -> DataFrame:
    """Return ``(run_date, n_common, spearman)``, giving tied scores their average position.

    Ties are numbered in both ascending and descending node order, and the two are averaged. This
    avoids shuffling a tie, which may cover most of a run, into a single partition.
    """
    scores = paired_scores.unpivot(
        ["run_date", "node"], ["newer", "older"], "side", "score"
    ).selectExpr("*", "posexplode(array(node, ~node)) AS (direction, tie_break)")
    positions = (
        with_positions(
            scores, ["score", "tie_break"], per=["run_date", "side", "direction"]
        )
        .groupBy("run_date", "node")
        .agg(
            F.expr("avg(position) FILTER (WHERE side = 'newer') AS x"),
            F.expr("avg(position) FILTER (WHERE side = 'older') AS y"),
        )
    )
    stddev_product = F.stddev_pop("x") * F.stddev_pop("y")
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return positions.groupBy("run_date").agg(
        F.count("*").alias("n_common"),
        F.when(has_variance, F.try_divide(F.covar_pop("x", "y"), stddev_product)).alias(
            "spearman"
        ),
    )
