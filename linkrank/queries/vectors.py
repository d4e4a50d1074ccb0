"""Single-step operations on rank vectors, and comparisons between stored runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.analytics import diagnostics, runs
from linkrank.operators import ranks
from linkrank.queries.inputs import (
    read_all_runs,
    read_valid_edges,
    read_distinct_edges,
    read_last_two_runs,
    read_latest_ranks,
)
from linkrank.queries.sql import CONTRIBUTIONS, EDGES, RUNS


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial rank vector: 1 for each account with an outgoing edge."""
    return ranks.initial_ranks(read_valid_edges(spark, data_dir))


INITIAL_RANKS_SQL = (
    f"WITH {EDGES} SELECT DISTINCT src AS node, 1::DOUBLE AS rank FROM edges"
)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's rank contribution from the latest stored ranks."""
    return ranks.rank_contributions(
        read_distinct_edges(spark, data_dir), read_latest_ranks(spark, data_dir)
    )


RANK_CONTRIBUTIONS_SQL = (
    f"WITH {EDGES}, {RUNS}, {CONTRIBUTIONS} SELECT * FROM contributions"
)


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one damped PageRank iteration to the latest stored ranks."""
    return ranks.rank_step(
        read_distinct_edges(spark, data_dir), read_latest_ranks(spark, data_dir)
    )


RANK_STEP_SQL = f"""
WITH {EDGES}, {RUNS}, {CONTRIBUTIONS}
SELECT dst AS node, 0.15 + 0.85 * sum(contribution) AS rank FROM contributions GROUP BY dst"""


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three followers that contribute the most rank to each account."""
    return diagnostics.top_contributors(
        read_distinct_edges(spark, data_dir), read_latest_ranks(spark, data_dir)
    )


TOP_CONTRIBUTORS_SQL = f"""
WITH {EDGES}, {RUNS}, {CONTRIBUTIONS}
SELECT dst AS node,
       row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src)::INT AS position,
       src AS follower, contribution,
       contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM contributions QUALIFY position <= 3"""


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's absolute rank change between the last two stored runs."""
    return ranks.rank_changes(*read_last_two_runs(spark, data_dir))


RANK_CHANGES_SQL = f"""
WITH {RUNS}
SELECT node, abs(coalesce(latest.rank, 0) - coalesce(previous.rank, 0)) AS change
FROM latest FULL JOIN previous USING (node)"""


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts of the latest stored run."""
    return ranks.top_ranked(read_latest_ranks(spark, data_dir))


TOP_RANKED_SQL = f"""
WITH {RUNS} SELECT position::INT AS position, node, rank FROM latest WHERE position <= 10"""


def common_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that are in the top ten in both of the last two runs."""
    latest, previous = map(ranks.top_ranked, read_last_two_runs(spark, data_dir))
    return ranks.common_nodes(latest, previous)


COMMON_NODES_SQL = f"""
WITH {RUNS}
SELECT latest.position::INT AS position, node FROM latest JOIN previous USING (node)
WHERE latest.position <= 10 AND previous.position <= 10"""


def exclusive_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that entered (``latest``) or left (``previous``) the top ten."""
    latest, previous = map(ranks.top_ranked, read_last_two_runs(spark, data_dir))
    latest_only = ranks.exclusive_nodes(latest, previous).select(
        F.lit("latest").alias("side"), "*"
    )
    return latest_only.union(
        ranks.exclusive_nodes(previous, latest).select(F.lit("previous"), "*")
    )


EXCLUSIVE_NODES_SQL = f"""
WITH {RUNS}
SELECT if(age = 1, 'latest', 'previous') AS side, position::INT AS position, node
FROM runs WHERE age <= 2 AND position <= 10 QUALIFY count(*) OVER (PARTITION BY node) = 1"""


def rank_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's overall position and its change since the previous run."""
    return runs.rank_leaderboard(*read_last_two_runs(spark, data_dir))


RANK_LEADERBOARD_SQL = f"""
WITH {RUNS}
SELECT node, latest.rank, latest.position, previous.position AS previous_position,
       previous.position - latest.position AS places_gained
FROM latest LEFT JOIN previous USING (node)"""


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top accounts' share of rank and the Gini coefficient for each stored run."""
    return runs.rank_concentration(read_all_runs(spark, data_dir))


RANK_CONCENTRATION_SQL = f"""
WITH {RUNS}
SELECT run_date, n AS n_nodes, sum(rank) AS total_rank,
       sum(rank) FILTER (position <= 10) / sum(rank) AS top_ten_share,
       sum(rank) FILTER (position <= ceil(n / 100)) / sum(rank) AS top_percent_share,
       2 * sum((n + 1 - position) * rank) / (n * sum(rank)) - (n + 1) / n AS gini
FROM (SELECT *, count(*) OVER (PARTITION BY run_date) AS n FROM runs) GROUP BY run_date, n"""


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive runs by top-k overlap and Spearman correlation over shared accounts."""
    return runs.ranking_agreement(read_all_runs(spark, data_dir))


RANKING_AGREEMENT_SQL = f"""
WITH {RUNS},
dates AS (SELECT DISTINCT run_date, age FROM runs),
shared AS (
    SELECT a.age, greatest(a.position, b.position) AS depth,
           rank() OVER (PARTITION BY a.age ORDER BY a.rank)
               + (count(*) OVER (PARTITION BY a.age, a.rank) - 1) / 2 AS x,
           rank() OVER (PARTITION BY a.age ORDER BY b.rank)
               + (count(*) OVER (PARTITION BY a.age, b.rank) - 1) / 2 AS y
    FROM runs a JOIN runs b ON a.node = b.node AND b.age = a.age + 1)
SELECT newer.run_date, older.run_date AS previous_date, count(x) AS n_common,
       count(*) FILTER (depth <= 10) AS overlap_10, count(*) FILTER (depth <= 100) AS overlap_100,
       count(*) FILTER (depth <= 1000) AS overlap_1000,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
FROM dates newer JOIN dates older ON older.age = newer.age + 1
LEFT JOIN shared ON shared.age = newer.age
GROUP BY newer.run_date, older.run_date"""
