"""The append-only ``follows`` log, which stores the follows a streaming job has processed.

The log is partitioned by UTC event day. A batch reads only the partitions its events affect, so a
late event requires reading its own days but none of those in between. Times are in
microseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.times import day_number
from linkrank.plans.checkpoints import MAX_BROADCAST_ROWS, cached, checkpoint
from linkrank.plans.skew import salted_join
from linkrank.sources.store import Commit


def insert_new_follows(commit: Commit, follows: DataFrame) -> DataFrame:
    """Append and return the follows not yet in the log, with the commit number as ``batch``."""
    metadata_cols = {"batch": F.lit(commit.number), "day": day_number(F.col("micros"))}
    with cached(follows.withColumns(metadata_cols)) as new_follows:
        if "follows" in commit.tables:
            existing_follows = read_matching_follows(
                commit, new_follows.select("event_id", "day")
            )
            new_follows = new_follows.join(existing_follows, "event_id", "left_anti")
        return commit.append("follows", new_follows, partition="day")


def read_matching_follows(commit: Commit, keys: DataFrame) -> DataFrame:
    """Read the stored follows that match a row of ``keys`` on ``day`` and all its other columns.

    Uses a broadcast semi join, or a salted join if there are too many keys to broadcast.
    """
    saved_keys = checkpoint(keys, n=F.count("*"), days=F.collect_set("day"))
    follows = commit.read_partitions("follows", saved_keys.metrics["days"])
    follows_with_day = follows.withColumn("day", day_number(F.col("micros")))
    if saved_keys.metrics["n"] > MAX_BROADCAST_ROWS:
        return salted_join(
            follows_with_day, saved_keys.rows, keys.columns, "left_semi"
        ).drop("day")
    return follows_with_day.join(
        F.broadcast(saved_keys.rows), keys.columns, "left_semi"
    ).drop("day")


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per ``day`` from the day of ``start`` to the day of ``end``, inclusive."""
    return F.explode(F.sequence(day_number(start), day_number(end))).alias("day")
