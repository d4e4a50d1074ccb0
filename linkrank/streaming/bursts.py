"""Detect follow bursts: following many accounts in quick succession to attract follow-backs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.times import MINUTE, slot_start
from linkrank.operators.events import distinct_follows
from linkrank.plans.checkpoints import checkpoint, materialize
from linkrank.plans.skew import salted_join
from linkrank.sources.store import Commit, TableStore
from linkrank.streaming.follow_log import (
    explode_days,
    insert_new_follows,
    read_matching_follows,
)
from linkrank.streaming.runner import start_updates

_BURST_KEY = ["src", "first_at"]


def start_follow_bursts(
    events: DataFrame,
    store: TableStore,
    interval: str | None = None,
    max_gap: int = 10 * MINUTE,
    min_follows: int = 20,
) -> StreamingQuery:
    """Start a query that maintains ``bursts(src, first_at, last_at, n_follows, n_accounts)``.

    A burst is a session of at least ``min_follows`` follows. An account's consecutive follows
    share a session if they are at most ``max_gap`` microseconds apart. A late follow may extend a
    session or merge two, in which case the superseded rows are deleted.
    """

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        new_follows = insert_new_follows(commit, distinct_follows(batch))
        follows, burst_slots = _find_updated_bursts(
            commit, new_follows, max_gap, min_follows
        )
        burst_follows = salted_join(
            follows, burst_slots, ["src", "slot"], key_counts=burst_slots
        )
        sessions = burst_follows.groupBy(*_BURST_KEY, "last_at", "n_follows")
        bursts = sessions.agg(F.count_distinct("dst").alias("n_accounts"))
        if "bursts" in commit.tables:
            bursts = bursts.unionByName(
                _find_superseded_bursts(commit, burst_slots), allowMissingColumns=True
            )
        commit.upsert("bursts", bursts, _BURST_KEY, delete=F.col("n_follows").isNull())

    return start_updates(events, store, process_batch, interval)


def _find_updated_bursts(
    commit: Commit, new_follows: DataFrame, max_gap: int, min_follows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored follows near the new ones, and the slots of bursts with a new follow.

    The days read initially fully cover any session too short to be a burst. If a burst may extend
    into a day not yet read for its account, the range is widened to three times the burst's length.
    """
    search_radius = min_follows * max_gap
    account_days = new_follows.select(
        "src",
        explode_days(F.col("micros") - search_radius, F.col("micros") + search_radius),
    )
    start = F.unix_micros("first_at") - max_gap
    end = F.unix_micros("last_at") + max_gap
    while True:
        follows = read_matching_follows(commit, account_days.distinct())
        follows = checkpoint(
            follows.withColumn("slot", slot_start(F.col("micros"), max_gap))
        ).rows
        is_updated_burst = (F.col("n_follows") >= min_follows) & (
            F.col("last_batch") == commit.number
        )
        burst_slots = materialize(
            _sessionize_slots(follows, max_gap, commit.number).filter(is_updated_burst)
        ).rows
        sessions = burst_slots.select("src", "first_at", "last_at").distinct()
        if (
            sessions.select("src", explode_days(start, end))
            .subtract(account_days)
            .isEmpty()
        ):
            return follows, burst_slots
        account_days = account_days.union(
            sessions.select("src", explode_days(2 * start - end, 2 * end - start))
        )


def _sessionize_slots(
    follows: DataFrame, max_gap: int, current_batch: int
) -> DataFrame:
    """Aggregate follows to one row per account and time slot, and attach each slot's session.

    A slot is ``max_gap`` long, so all of its follows share a session. The window functions thus
    process at most one row per slot, regardless of how many follows an account generates.
    """
    slots = follows.groupBy("src", "slot").agg(
        F.min("micros").alias("first"),
        F.max("micros").alias("last"),
        F.count("*").alias("count"),
        F.max("batch").alias("batch"),
        F.min(F.when(F.col("batch") < current_batch, F.col("micros"))).alias(
            "first_before"
        ),
    )
    account_window = Window.partitionBy("src").orderBy("slot")
    is_session_start = F.col("first") - F.lag("last").over(account_window) > max_gap
    session_window = Window.partitionBy("src", "session")
    return (
        slots.withColumn("starts_anew", is_session_start)
        .withColumn("session", F.count_if("starts_anew").over(account_window))
        .select(
            "src",
            "slot",
            "count",
            F.timestamp_micros("first_before").alias("first_before"),
            F.timestamp_micros(F.min("first").over(session_window)).alias("first_at"),
            F.timestamp_micros(F.max("last").over(session_window)).alias("last_at"),
            F.sum("count").over(session_window).alias("n_follows"),
            F.max("batch").over(session_window).alias("last_batch"),
        )
    )


def _find_superseded_bursts(commit: Commit, slots: DataFrame) -> DataFrame:
    """Return the keys of stored bursts that are now part of a session with an earlier start.

    Such a burst starts at the follow that was the earliest in its slot before this batch.
    """
    candidate_keys = slots.filter("first_before > first_at").selectExpr(
        "src", "first_before AS first_at"
    )
    return commit.lookup("bursts", candidate_keys).select(*_BURST_KEY)
