"""Accounts that are gaining followers fast, seen between two rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.times import DAY, HOUR, day_number, slot_start
from linkrank.operators.events import valid_follows
from linkrank.plans.checkpoints import lookup_table
from linkrank.plans.ordering import top_rows
from linkrank.sources.store import Commit, TableStore
from linkrank.streaming.follow_log import each_day
from linkrank.streaming.runner import start_updates


def start_trending_accounts(
    events: DataFrame,
    store: TableStore,
    interval: str | None = None,
    k: int = 10,
    slide: int = 6 * HOUR,
    slides_per_window: int = 4,
    max_delay: int = DAY,
) -> StreamingQuery:
    """Keep ``trending(window_start, position, node, new_followers)`` for sliding windows.

    A follow that was logged more than ``max_delay`` after it happened goes to the table ``late``
    instead. That depends on the event alone, unlike a watermark, which one fast clock can push
    ahead. A batch recomputes the windows it touches. Durations are in microseconds.
    """
    reach = slide * (slides_per_window - 1)
    is_late = F.unix_micros("logged_at") - F.unix_micros("event_time") > max_delay
    slot = slot_start(F.unix_micros("event_time"), slide).alias("slot")
    starts = F.sequence(F.col("slot") - reach, F.col("slot"), F.lit(slide))
    windows = F.explode(starts).alias("start")

    def update(commit: Commit, batch: DataFrame) -> None:
        follows = valid_follows(batch)
        commit.upsert("late", follows.filter(is_late).distinct(), ["event_id"])
        on_time = follows.filter(~is_late).select(slot, "src", "dst").distinct()
        dated = on_time.withColumn("day", day_number(F.col("slot")))
        touched = lookup_table(
            commit.append("follows", dated, "day").select(windows).distinct()
        )
        days = touched.select(
            each_day(F.col("start"), F.col("start") + reach)
        ).distinct()
        counts = (
            commit.read_partitions("follows", [row.day for row in days.collect()])
            .select(windows, "src", F.col("dst").alias("node"))
            .join(touched, "start", "left_semi")
            .groupBy(F.timestamp_micros("start").alias("window_start"), "node")
            .agg(F.count_distinct("src").alias("new_followers"))
        )
        leaders = top_rows(
            counts, k, [F.desc("new_followers"), "node"], ["window_start"]
        )
        key = ["window_start", "position"]
        commit.upsert("trending", leaders.select(*key, "node", "new_followers"), key)

    return start_updates(events, store, update, interval)
