"""Validation and deduplication of raw scores from previous runs, ``scores(node, score, run_date)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_score() -> Column:
    """Check for a non-null node and a finite, positive score. Spark sorts NaN above infinity."""
    return (
        F.col("node").isNotNull()
        & (F.col("score") > 0)
        & (F.col("score") < float("inf"))
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_valid_score())


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return ``(run_date, node, rank)`` with the highest valid score per run and node."""
    return (
        _filter_valid_scores(scores)
        .groupBy("run_date", "node")
        .agg(F.max("score").alias("rank"))
    )


def get_latest_runs(scores: DataFrame, n_runs: int) -> list[DataFrame]:
    """Return ``(node, rank)`` for the latest ``n_runs`` runs, newest first. Missing runs are empty.

    The run dates are collected first so that each run's filter is pushed down to the scan.
    """
    run_dates = (
        _filter_valid_scores(scores)
        .select("run_date")
        .distinct()
        .orderBy(F.desc("run_date"))
        .take(n_runs)
    )
    run_filters = [F.col("run_date") == row.run_date for row in run_dates]
    run_filters += [F.lit(False)] * (n_runs - len(run_dates))
    return [
        deduplicate_scores(scores.filter(condition)).drop("run_date")
        for condition in run_filters
    ]


def get_latest_run(scores: DataFrame) -> DataFrame:
    """Return ``(node, rank)`` for the latest run."""
    return get_latest_runs(scores, 1)[0]
