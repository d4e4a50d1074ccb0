"""Ranking queries on the stored edge table, with diagnostics and algorithm variants."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.analytics import centrality, diagnostics, scenarios, topics
from linkrank.operators import ranking
from linkrank.queries import sql
from linkrank.queries.inputs import (
    read_valid_edges,
    read_distinct_edges,
    read_latest_ranks,
)
from linkrank.queries.sql import BOTH_RANKINGS, CHANGES, DEGREES, EDGES, RUNS, SEEDS
from linkrank.sources.tables import read_table


def rank_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rank, using sink backlinks and the default stopping criteria."""
    return ranking.rank_nodes(read_valid_edges(spark, data_dir))


RANK_NODES_SQL = f"WITH RECURSIVE {EDGES}, {sql.ranking()} SELECT node, rank FROM ranks"


def rank_without_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks without backlinks, so rank that reaches a sink is not redistributed."""
    return ranking.rank_nodes(read_valid_edges(spark, data_dir), backlinks=False)


RANK_WITHOUT_BACKLINKS_SQL = f"""
WITH RECURSIVE {EDGES}, {sql.ranking(backlinks=False)} SELECT node, rank FROM ranks"""


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rank change in each iteration, to track convergence."""
    return ranking.convergence_trace(read_valid_edges(spark, data_dir))


CONVERGENCE_TRACE_SQL = f"""
WITH RECURSIVE {EDGES}, {sql.ranking()}
SELECT iteration, delta FROM ranks_trace WHERE iteration <= (FROM ranks_stop)"""


def dropped_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes dropped for receiving no contributions, and the iteration of each drop."""
    return diagnostics.dropped_nodes(read_distinct_edges(spark, data_dir))


DROPPED_NODES_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {BOTH_RANKINGS},
ranked AS (
    SELECT true AS backlinks, node, iteration FROM repaired_steps
    UNION ALL SELECT false, node, iteration FROM plain_steps)
SELECT backlinks, node, max(iteration) + 1 AS dropped_at FROM ranked
GROUP BY backlinks, node HAVING max(iteration) < 25"""


def rank_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and sink rank mass per iteration, with and without backlinks."""
    return diagnostics.rank_mass_balance(
        read_distinct_edges(spark, data_dir, packed=True)
    )


RANK_MASS_BALANCE_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {BOTH_RANKINGS},
iterations AS (
    SELECT true AS backlinks, unnest(range(iteration + 1))::INT AS iteration FROM repaired_stop
    UNION ALL SELECT false, unnest(range(iteration + 1))::INT FROM plain_stop),
ranked AS (
    SELECT true AS backlinks, * FROM repaired_steps UNION ALL SELECT false, * FROM plain_steps)
SELECT backlinks, iteration, count(rank) AS n_ranked, coalesce(sum(rank), 0) AS total_rank,
       coalesce(sum(rank) FILTER (out_degree = 0), 0) AS sink_rank
FROM iterations LEFT JOIN ranked USING (backlinks, iteration) LEFT JOIN degrees USING (node)
GROUP BY backlinks, iteration"""


def backlink_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's rank with and without backlinks, and the ratio of the two."""
    return diagnostics.backlink_rank_shift(
        read_distinct_edges(spark, data_dir, packed=True)
    )


BACKLINK_RANK_SHIFT_SQL = f"""
WITH RECURSIVE {EDGES}, {BOTH_RANKINGS}
SELECT node, node NOT IN (SELECT src FROM edges) AS is_sink, repaired.rank AS rank_with,
       plain.rank AS rank_without, repaired.rank / plain.rank AS gain
FROM repaired FULL JOIN plain USING (node)"""


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare iteration count and error across four convergence tolerances, for tuning."""
    return diagnostics.tolerance_sweep(
        read_distinct_edges(spark, data_dir, packed=True)
    )


TOLERANCE_SWEEP_SQL = f"""
WITH RECURSIVE {EDGES}, {sql.ranking(tolerance=0)},
stops AS (
    SELECT t::DOUBLE AS stop_tolerance, min(iteration) AS iteration, bool_or(delta < t) AS converged
    FROM (VALUES (30), (10), (1), (0.1)) candidates(t)
    JOIN ranks_trace ON delta < t OR iteration = 25 GROUP BY t),
stopped AS (
    SELECT *, row_number() OVER (PARTITION BY stop_tolerance ORDER BY round(rank, 9) DESC, node)
               AS place
    FROM stops JOIN ranks_steps USING (iteration))
SELECT stop_tolerance, iteration AS iterations, converged,
       (count(position) FILTER (place <= 10))::INT AS top_ten_kept,
       sum(abs(stopped.rank - coalesce(ranks.rank, 0))) AS total_error
FROM stopped LEFT JOIN ranks USING (node) LEFT JOIN ranks_top USING (node)
GROUP BY stop_tolerance, iteration, converged"""


def reset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes for four reset probabilities, as a sensitivity analysis."""
    return diagnostics.reset_sweep(read_distinct_edges(spark, data_dir, packed=True))


RESET_SWEEP_SQL = " UNION ALL ".join(
    f"""(WITH RECURSIVE {EDGES}, {sql.ranking(reset=reset)}
    SELECT {reset}::DOUBLE AS reset_term, *, (FROM ranks_stop) AS iterations FROM ranks_top)"""
    for reset in (0.05, 0.15, 0.3, 0.5)
)


def rank_by_follower_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rank statistics by follower-count band."""
    return diagnostics.rank_by_follower_band(
        read_distinct_edges(spark, data_dir, packed=True)
    )


RANK_BY_FOLLOWER_BAND_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {sql.ranking()}
SELECT floor(pow(2, floor(log2(in_degree + 0.5))))::BIGINT AS band, count(*) AS n_nodes,
       count(rank) AS n_ranked, avg(rank) AS mean_rank, min(rank) AS min_rank, max(rank) AS max_rank
FROM degrees LEFT JOIN ranks USING (node) GROUP BY band"""


def weekly_top_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top ten at the end of each week from the base graph and its change log."""
    events = read_table(spark, data_dir, "follow_events")
    return scenarios.weekly_top_ranks(read_valid_edges(spark, data_dir), events)


WEEKLY_TOP_RANKS_SQL = f"""
WITH RECURSIVE {EDGES}, {CHANGES},
dated AS (
    SELECT src, dst, live, micros, event_id, date_trunc('week', make_timestamp(micros))::DATE AS day
    FROM changes
    UNION ALL SELECT src, dst, true, NULL, NULL, NULL FROM edges),
decided AS (
    SELECT week_start, src, dst, live
    FROM (SELECT DISTINCT day AS week_start FROM dated WHERE day IS NOT NULL)
    JOIN dated ON day IS NULL OR day <= week_start
    QUALIFY 1 = row_number() OVER (
        PARTITION BY week_start, src, dst ORDER BY micros DESC NULLS LAST, event_id DESC)),
graphs AS (SELECT week_start, src, dst FROM decided WHERE live),
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY week_start, src) AS total
    FROM (FROM graphs UNION ALL SELECT week_start, dst, src FROM graphs e
          ANTI JOIN graphs o ON o.week_start = e.week_start AND o.src = e.dst)),
steps(iteration, week_start, src, rank) AS (
    SELECT DISTINCT 0, week_start, src, 1::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, week_start, dst, 0.15 + 0.85 * sum(rank / total)
    FROM steps JOIN links USING (week_start, src) WHERE iteration < 25
    GROUP BY iteration, week_start, dst),
deltas AS (
    SELECT a.week_start, a.iteration + 1 AS iteration,
           max(abs(a.rank - coalesce(b.rank, 0))) AS delta
    FROM steps a LEFT JOIN steps b
        ON a.week_start = b.week_start AND a.src = b.src AND b.iteration = a.iteration + 1
    GROUP BY a.week_start, a.iteration),
stops AS (
    SELECT week_start, min(iteration) AS iteration FROM deltas WHERE delta < 30 OR iteration = 25
    GROUP BY week_start)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY round(rank, 9) DESC, src)::INT
           AS position,
       src AS node, rank
FROM steps JOIN stops USING (week_start, iteration) QUALIFY position <= 10"""


def spam_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's rank before and after removing accounts flagged as spam."""
    reviews = read_table(spark, data_dir, "account_reviews")
    return scenarios.spam_removal_impact(read_distinct_edges(spark, data_dir), reviews)


SPAM_REMOVAL_IMPACT_SQL = f"""
WITH RECURSIVE {EDGES},
spam AS (
    SELECT node FROM account_reviews WHERE node IS NOT NULL AND is_spam IS NOT NULL
    GROUP BY node HAVING last(is_spam ORDER BY reviewed_at, review_id)),
clean AS (SELECT * FROM edges WHERE src NOT IN (FROM spam) AND dst NOT IN (FROM spam)),
{sql.ranking("whole")}, {sql.ranking("cleaned", "clean")}
SELECT node, node IN (FROM spam) AS removed, whole.rank AS rank_before, cleaned.rank AS rank_after
FROM whole FULL JOIN cleaned USING (node)"""


def rank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current ranks, warm-started from the latest stored run."""
    return centrality.warm_start_rank(
        read_distinct_edges(spark, data_dir), read_latest_ranks(spark, data_dir)
    )


RANK_WARM_START_SQL = f"""
WITH RECURSIVE {EDGES}, {RUNS},
{sql.ranking(start="coalesce((SELECT rank FROM latest WHERE node = src), 1)")}
SELECT node, rank, (FROM ranks_stop) AS iterations FROM ranks"""


def weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks with each edge weighted by its number of occurrences."""
    return centrality.weighted_rank(read_table(spark, data_dir, "follow_edges"))


WEIGHTED_RANK_SQL = f"""
WITH RECURSIVE edges AS (
    SELECT src, dst, count(*) AS n_rows FROM follow_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
{sql.ranking(weight="n_rows")}
SELECT node, rank FROM ranks"""


def converged_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks to 1% relative error, including small ranks the default tolerance ignores."""
    return centrality.converged_ranks(read_distinct_edges(spark, data_dir))


def normalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard normalized PageRank, for comparison with other graphs and tools."""
    return centrality.normalized_pagerank(read_distinct_edges(spark, data_dir))


NORMALIZED_PAGERANK_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES},
steps(iteration, node, out_degree, rank, earlier) AS (
    SELECT 0, node, out_degree, 1 / count(*) OVER (), 0::DOUBLE FROM degrees
    UNION ALL
    SELECT iteration + 1, node, out_degree,
           0.85 * coalesce(received, 0)
               + (0.15 + 0.85 * sum(if(out_degree = 0, rank, 0)) OVER ()) / count(*) OVER (),
           rank
    FROM steps LEFT JOIN (
        SELECT dst AS node, sum(rank / out_degree) AS received
        FROM steps JOIN edges ON src = node GROUP BY dst) USING (node)
    WHERE iteration < 25 QUALIFY sum(abs(rank - earlier)) OVER () >= 0.001)
SELECT node, rank FROM steps QUALIFY iteration = max(iteration) OVER ()"""


def topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each topic, seeded with the topic's leaders."""
    leaders = read_table(spark, data_dir, "topic_leaders")
    return topics.topic_rank(read_distinct_edges(spark, data_dir), leaders)


TOPIC_RANK_SQL = f"""
WITH RECURSIVE {EDGES}, {SEEDS},
links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY src) AS total
    FROM (FROM edges UNION ALL {sql.build_backlinks_sql("edges")})),
starts AS (SELECT topic, node, 1 / count(*) OVER (PARTITION BY topic) AS rank FROM seeds),
steps(iteration, topic, node, rank) AS (
    SELECT 0, * FROM starts
    UNION ALL
    SELECT iteration + 1, topic, node, sum(part)
    FROM (SELECT iteration, topic, dst AS node, 0.85 * rank / total AS part
          FROM steps JOIN links ON src = node
          UNION ALL
          SELECT iteration, topic, node, 0.15 * starts.rank
          FROM steps JOIN starts USING (topic, node))
    WHERE iteration < 10 GROUP BY iteration, topic, node)
SELECT topic, node, rank FROM steps WHERE iteration = 10"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each account."""
    return centrality.hubs_and_authorities(read_distinct_edges(spark, data_dir))


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES},
links AS MATERIALIZED (SELECT 0 AS turn, * FROM edges UNION ALL SELECT 1, dst, src FROM edges),
steps(step, node, score) AS (
    SELECT 0, node, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM steps JOIN links ON src = node AND turn = step % 2 WHERE step < 20 GROUP BY step, dst)
SELECT node, coalesce(max(score) FILTER (step = 20), 0) AS hub,
       coalesce(max(score) FILTER (step = 19), 0) AS authority
FROM steps GROUP BY node"""
