"""Queries that backfill the streaming jobs by replaying the input tables in batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.times import DAY, HOUR, MINUTE
from linkrank.queries import sql
from linkrank.queries.inputs import read_valid_edges, create_scratch_store
from linkrank.queries.sql import CHANGES, CURRENT_EDGES, EDGES, LINE_EDGES
from linkrank.sources.replay import replay_events, replay_lines
from linkrank.sources.tables import read_table
from linkrank.streaming import bursts, edge_files, follow_backs, live_graph, trending

REPLAY_BATCHES = 3


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawled lines incrementally and return the resulting edge table."""
    lines = read_table(spark, data_dir, "edge_lines")
    store = create_scratch_store(spark)
    replay_lines(
        lines, partial(edge_files.start_edge_ingest, store=store), REPLAY_BATCHES
    )
    return store.read("edges")


STREAM_EDGE_INGEST_SQL = f"WITH {LINE_EDGES} SELECT src, dst FROM edges"


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crawled lines in two batches and return the final published rank table."""
    lines = read_table(spark, data_dir, "edge_lines")
    store = create_scratch_store(spark)
    replay_lines(
        lines, partial(edge_files.start_rank_refresh, store=store), n_batches=2
    )
    return store.read("ranks")


STREAM_RANK_REFRESH_SQL = (
    f"WITH RECURSIVE {LINE_EDGES}, {sql.ranking()} SELECT * FROM ranks"
)


def stream_backlink_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlink table after applying all follow and unfollow events."""
    events = read_table(spark, data_dir, "follow_events")
    store = create_scratch_store(spark)
    start_query = partial(
        live_graph.start_backlink_upkeep,
        edges=read_valid_edges(spark, data_dir),
        store=store,
    )
    replay_events(events, start_query, REPLAY_BATCHES)
    return live_graph.read_current_backlinks(store)


STREAM_BACKLINK_UPKEEP_SQL = f"""
WITH {EDGES}, {CHANGES}, {CURRENT_EDGES} {sql.build_backlinks_sql("current_edges")}"""


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's follower and following counts after the last event."""
    events = read_table(spark, data_dir, "follow_events")
    store = create_scratch_store(spark)
    start_query = partial(
        live_graph.start_follower_counts,
        edges=read_valid_edges(spark, data_dir),
        store=store,
    )
    replay_events(events, start_query, REPLAY_BATCHES)
    return live_graph.follower_counts(store)


STREAM_FOLLOWER_COUNTS_SQL = f"""
WITH {EDGES}, {CHANGES}, {CURRENT_EDGES},
nodes AS (SELECT unnest([src, dst]) AS node FROM edges UNION SELECT unnest([src, dst]) FROM changes)
SELECT *, in_degree - (SELECT count(*) FROM edges WHERE dst = node) AS follower_change
FROM (SELECT node, (SELECT count(*) FROM current_edges WHERE dst = node) AS in_degree,
             (SELECT count(*) FROM current_edges WHERE src = node) AS out_degree
      FROM nodes)"""


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the most new followers in each sliding 24-hour window."""
    events = read_table(spark, data_dir, "follow_events")
    store = create_scratch_store(spark)
    replay_events(
        events, partial(trending.start_trending_accounts, store=store), REPLAY_BATCHES
    )
    return store.read("trending")


STREAM_TRENDING_ACCOUNTS_SQL = f"""
WITH {CHANGES},
on_time AS (
    SELECT *, unnest(range(4)) AS slides_back FROM follows WHERE logged_micros - micros <= {DAY}),
counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(micros - slides_back * {6 * HOUR}))
               AS window_start,
           dst AS node, count(DISTINCT src) AS new_followers
    FROM on_time GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY new_followers DESC, node)::INT
           AS position,
       node, new_followers
FROM counts QUALIFY position <= 10"""


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of 20 or more follows, a common form of rank manipulation."""
    events = read_table(spark, data_dir, "follow_events")
    store = create_scratch_store(spark)
    replay_events(
        events, partial(bursts.start_follow_bursts, store=store), REPLAY_BATCHES
    )
    return store.read("bursts")


STREAM_FOLLOW_BURSTS_SQL = f"""
WITH {CHANGES},
gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY src ORDER BY micros, event_id) AS gap
    FROM follows),
sessions AS (
    SELECT *, count(*) FILTER (gap > {10 * MINUTE})
                  OVER (PARTITION BY src ORDER BY micros, event_id) AS session
    FROM gaps)
SELECT src, make_timestamp(min(micros)) AS first_at, make_timestamp(max(micros)) AS last_at,
       count(*) AS n_follows, count(DISTINCT dst) AS n_accounts
FROM sessions GROUP BY src, session HAVING count(*) >= 20"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follows that were reciprocated within a day."""
    events = read_table(spark, data_dir, "follow_events")
    store = create_scratch_store(spark)
    replay_events(
        events, partial(follow_backs.start_follow_backs, store=store), REPLAY_BATCHES
    )
    return store.read("follow_backs")


STREAM_FOLLOW_BACKS_SQL = f"""
WITH {CHANGES}
SELECT a.event_id, b.event_id AS answer_id, a.src, a.dst, b.micros - a.micros AS delay_micros
FROM follows a JOIN follows b ON a.src = b.dst AND a.dst = b.src
WHERE a.src <> a.dst AND (a.micros, a.event_id) < (b.micros, b.event_id)
  AND b.micros - a.micros <= {DAY}"""
