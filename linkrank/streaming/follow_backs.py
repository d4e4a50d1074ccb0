"""Detect follow-backs: follows that are reciprocated within a time limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.times import DAY, slot_start
from linkrank.operators.edges import reverse_edges
from linkrank.operators.events import distinct_follows
from linkrank.plans.checkpoints import cached
from linkrank.plans.skew import blocked_join
from linkrank.sources.store import Commit, TableStore
from linkrank.streaming.follow_log import (
    explode_days,
    insert_new_follows,
    read_matching_follows,
)
from linkrank.streaming.runner import start_updates


def start_follow_backs(
    events: DataFrame, store: TableStore, interval: str | None = None, within: int = DAY
) -> StreamingQuery:
    """Start a query that appends to ``follow_backs(event_id, answer_id, src, dst, delay_micros)``.

    A follow-back (``answer_id``) is a follow in the opposite direction at most ``within``
    microseconds later. A match is written once both events have arrived, in either order.
    """

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        new_follows = insert_new_follows(
            commit, distinct_follows(batch).filter("src != dst")
        )
        days = explode_days(F.col("micros") - within, F.col("micros") + within)
        reverse_keys = reverse_edges(new_follows.select("src", "dst", days))
        with cached(
            read_matching_follows(commit, reverse_keys.distinct())
        ) as stored_follows:
            commit.append(
                "follow_backs", _match_follow_backs(new_follows, stored_follows, within)
            )

    return start_updates(events, store, process_batch, interval)


def _match_follow_backs(
    new_follows: DataFrame, stored_follows: DataFrame, within: int
) -> DataFrame:
    """Match new follows to reciprocal ones in ``stored_follows``, which includes this batch.

    The join key includes a time slot, so only follows in the same or adjacent slots are compared.
    """
    slot = slot_start(F.col("micros"), within)
    event = F.struct("micros", "event_id", "src", "dst", "batch")
    candidate_slots = F.explode(F.array(slot - within, slot, slot + within))
    new_events = new_follows.select(
        "src", "dst", candidate_slots.alias("slot"), event.alias("ours")
    )
    reverse_events = stored_follows.select("dst", "src", slot, event).toDF(
        "src", "dst", "slot", "theirs"
    )
    # Two follows from this batch match twice; deduplicate by keeping the earlier follow's match.
    pairs = blocked_join(new_events, reverse_events, ["src", "dst", "slot"]).filter(
        "theirs.batch < ours.batch OR ours < theirs"
    )
    follow = F.least("ours", "theirs")
    follow_back = F.greatest("ours", "theirs")
    return pairs.select(
        follow.event_id.alias("event_id"),
        follow_back.event_id.alias("answer_id"),
        follow.src.alias("src"),
        follow.dst.alias("dst"),
        (follow_back.micros - follow.micros).alias("delay_micros"),
    ).filter(F.col("delay_micros") <= within)
