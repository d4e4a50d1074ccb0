"""Structural queries on the follow graph: connected components, clustering and distances."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.analytics import cohesion, components, groups, reach, suggestions, topics
from linkrank.queries.inputs import read_valid_edges, read_distinct_edges
from linkrank.queries.sql import DEGREES, EDGES, NEIGHBOURS, SEEDS
from linkrank.sources.tables import read_table


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, between which no rank can propagate."""
    return components.weak_components(read_valid_edges(spark, data_dir))


WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES}, {NEIGHBOURS},
steps(node, label, changed) AS (
    SELECT node, node, true FROM degrees
    UNION ALL
    SELECT node, least(label, offer), offer < label
    FROM steps LEFT JOIN (
        SELECT dst AS node, min(label) AS offer FROM steps JOIN neighbours ON src = node
        GROUP BY dst) USING (node)
    QUALIFY bool_or(changed) OVER ())
SELECT node, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM steps GROUP BY node"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, including closed ones that backlinks do not fix."""
    return components.strong_components(read_distinct_edges(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total rank and the top account of each closed component."""
    return groups.rank_traps(read_distinct_edges(spark, data_dir))


def seed_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the nearest leader of each topic."""
    leaders = read_table(spark, data_dir, "topic_leaders")
    return topics.seed_hop_distances(read_distinct_edges(spark, data_dir), leaders)


SEED_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {EDGES}, {SEEDS},
steps(step, topic, node, hops, seed) AS (
    SELECT 0, topic, node, 0, node FROM seeds
    UNION ALL
    SELECT step + 1, topic, node, min(hops), arg_min(seed, (hops, seed))
    FROM (FROM steps
          UNION ALL SELECT step, topic, src, hops + 1, seed FROM steps JOIN edges ON dst = node
          WHERE hops = step)
    GROUP BY step, topic, node QUALIFY max(min(hops)) OVER () > step)
SELECT topic, node, hops, seed AS nearest_seed FROM steps WHERE hops = step"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle counts and clustering coefficients, to tell link farms from mass follows."""
    return cohesion.triangle_counts(read_valid_edges(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {EDGES}, {DEGREES}, {NEIGHBOURS},
sizes AS (
    SELECT node, count(dst) AS k FROM degrees LEFT JOIN neighbours ON src = node GROUP BY node),
upward AS MATERIALIZED (
    SELECT src, dst FROM neighbours JOIN sizes a ON a.node = src JOIN sizes b ON b.node = dst
    WHERE (a.k, src) < (b.k, dst)),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS node
    FROM upward a JOIN upward b ON a.dst = b.src JOIN upward c ON c.src = a.src AND c.dst = b.dst)
SELECT node, k AS n_neighbours, count(corners.node) AS n_triangles,
       if(k < 2, 0, 2 * n_triangles / (k * (k - 1))) AS clustering
FROM sizes LEFT JOIN corners USING (node) GROUP BY node, k"""


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number, which throwaway followers cannot inflate."""
    return cohesion.core_numbers(read_valid_edges(spark, data_dir))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new accounts per account, ordered by the number of two-hop paths."""
    return suggestions.follow_suggestions(read_distinct_edges(spark, data_dir))


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {EDGES},
paths AS (
    SELECT a.src, b.dst, count(*) AS n_paths FROM edges a JOIN edges b ON a.dst = b.src
    WHERE a.src <> b.dst GROUP BY a.src, b.dst)
SELECT src AS node,
       row_number() OVER (PARTITION BY src ORDER BY n_paths DESC, dst)::INT AS position,
       dst AS candidate, n_paths
FROM paths ANTI JOIN edges USING (src, dst) QUALIFY position <= 5"""


def widest_reach_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten accounts for a campaign by greedy maximum coverage of followers."""
    return reach.widest_reach_accounts(read_distinct_edges(spark, data_dir))


WIDEST_REACH_ACCOUNTS_SQL = f"""
WITH RECURSIVE {EDGES}, {DEGREES},
picks(chosen, n_new) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL
    (SELECT list_append(chosen, dst), count(*) FROM picks, edges
     WHERE len(chosen) < 10
       AND src NOT IN (SELECT src FROM picks, edges WHERE list_contains(chosen, dst))
     GROUP BY chosen, dst ORDER BY count(*) DESC, dst LIMIT 1))
SELECT len(chosen)::INT AS position, node, in_degree AS n_followers, n_new,
       sum(n_new) OVER (ORDER BY len(chosen))::BIGINT AS n_reached
FROM picks JOIN degrees ON node = chosen[-1]"""
