"""Queries that clean, repair and profile the edges."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.analytics import profiles
from linkrank.operators import edges
from linkrank.queries.inputs import read_valid_edges, read_distinct_edges
from linkrank.queries.sql import DEGREES, EDGES, PARSED_LINES, build_backlinks_sql
from linkrank.sources import edge_files
from linkrank.sources.tables import read_table


def parse_edges(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Validate each crawled line and extract the follower and followee IDs from valid ones."""
    parsed_df = edge_files.parse_edges(
        read_table(spark, data_dir, "edge_lines"), strict
    )
    return parsed_df.select("line_id", "is_valid", "src", "dst")


PARSE_EDGES_SQL = f"WITH {PARSED_LINES} SELECT line_id, is_valid, src, dst FROM parsed"


def distinct_edges(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the valid, deduplicated edges of the stored edge table."""
    return edges.distinct_edges(
        read_table(spark, data_dir, "follow_edges"), strict=strict
    )


DISTINCT_EDGES_SQL = f"WITH {EDGES} SELECT src, dst FROM edges"


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse each edge to produce the "is followed by" graph."""
    return edges.reverse_edges(read_distinct_edges(spark, data_dir))


REVERSE_EDGES_SQL = f"WITH {EDGES} SELECT dst AS src, src AS dst FROM edges"


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that is the source or destination of an edge."""
    return edges.graph_nodes(read_valid_edges(spark, data_dir))


GRAPH_NODES_SQL = (
    f"WITH {EDGES} SELECT src AS node FROM edges UNION SELECT dst FROM edges"
)


def sink_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sinks (dangling nodes): accounts that have followers but follow nobody."""
    return edges.sink_nodes(read_valid_edges(spark, data_dir))


SINK_NODES_SQL = (
    f"WITH {EDGES} SELECT dst AS node FROM edges EXCEPT SELECT src FROM edges"
)


def backlink_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlinks from each sink to its followers."""
    return edges.backlink_edges(read_distinct_edges(spark, data_dir))


BACKLINK_EDGES_SQL = f"WITH {EDGES} {build_backlinks_sql('edges')}"


def add_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph used for ranking: all edges plus backlinks."""
    return edges.add_backlinks(read_distinct_edges(spark, data_dir))


ADD_BACKLINKS_SQL = (
    f"WITH {EDGES} SELECT src, dst FROM edges UNION ALL {build_backlinks_sql('edges')}"
)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many accounts each account follows."""
    return edges.out_degrees(read_distinct_edges(spark, data_dir))


OUT_DEGREES_SQL = (
    f"WITH {EDGES} SELECT src AS node, count(*) AS out_degree FROM edges GROUP BY src"
)


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition weight (1 / source out-degree) of each edge and backlink."""
    return edges.transition_weights(
        read_distinct_edges(spark, data_dir), backlinks=True
    )


TRANSITION_WEIGHTS_SQL = f"""
SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS weight FROM ({ADD_BACKLINKS_SQL})"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes, distinct edges and backlinks."""
    return edges.graph_summary(read_distinct_edges(spark, data_dir))


GRAPH_SUMMARY_SQL = f"""
WITH {EDGES}, {DEGREES}
SELECT (SELECT count(*) FROM degrees) AS n_nodes, (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM ({build_backlinks_sql("edges")})) AS n_backlinks"""


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which crawled files would fail a strict load and how many edges each contributes."""
    return profiles.edge_file_audit(read_table(spark, data_dir, "edge_lines"))


EDGE_FILE_AUDIT_SQL = f"""
WITH {PARSED_LINES},
spread AS (SELECT *, count(DISTINCT file_name) OVER (PARTITION BY src, dst) AS n_files FROM parsed)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_invalid,
       min(line_id) FILTER (NOT is_valid) AS first_invalid_id,
       count(DISTINCT (src, dst)) FILTER (is_valid) AS n_edges,
       count(DISTINCT src) FILTER (src = dst) AS n_self_loops,
       count(DISTINCT (src, dst)) FILTER (is_valid AND n_files = 1) AS n_exclusive
FROM spread GROUP BY file_name"""


def invalid_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by file and reason, so upstream producers know what to fix."""
    return profiles.invalid_line_reasons(read_table(spark, data_dir, "edge_lines"))


INVALID_LINE_REASONS_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name,
       CASE WHEN list_max(field) = '' THEN 'blank'
            WHEN field[1] = '' THEN 'indented'
            WHEN field[1] LIKE '#%' THEN 'comment'
            WHEN coalesce(field[2], '') = '' THEN 'one_field'
            WHEN field[1] SIMILAR TO '[+-]?[0-9]+' AND field[2] SIMILAR TO '[+-]?[0-9]+'
                THEN 'out_of_range'
            ELSE 'not_integers' END AS reason,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed JOIN fields USING (line_id, file_name) WHERE NOT is_valid GROUP BY ALL"""


def node_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's in-degree, out-degree, mutual follow count and role in the graph."""
    return profiles.node_profiles(read_valid_edges(spark, data_dir))


NODE_PROFILES_SQL = f"""
WITH {EDGES}, {DEGREES},
mutual AS (SELECT src, dst FROM edges WHERE src <> dst INTERSECT SELECT dst, src FROM edges)
SELECT node, in_degree, out_degree, (SELECT count(*) FROM mutual WHERE src = node) AS n_mutual,
       CASE WHEN out_degree = 0 THEN 'sink' WHEN in_degree = 0 THEN 'unfollowed' ELSE 'inner' END
           AS node_role
FROM degrees"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distributions before and after adding backlinks."""
    return profiles.degree_distribution(read_distinct_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGES}, {DEGREES},
kinds AS (
    SELECT 'in' AS kind, in_degree AS degree FROM degrees
    UNION ALL SELECT 'out', out_degree FROM degrees
    UNION ALL SELECT 'out_with_backlinks', if(out_degree = 0, in_degree, out_degree) FROM degrees)
SELECT DISTINCT kind, degree, count(*) OVER (PARTITION BY kind, degree) AS n_nodes,
       cume_dist() OVER (PARTITION BY kind ORDER BY degree DESC) AS share_at_least
FROM kinds"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise follower overlap and Jaccard similarity for the 20 most-followed accounts."""
    return profiles.audience_overlap(read_distinct_edges(spark, data_dir))


AUDIENCE_OVERLAP_SQL = f"""
WITH {EDGES},
leaders AS (
    SELECT dst AS node, list(src) AS audience FROM edges GROUP BY dst
    ORDER BY count(*) DESC, dst LIMIT 20)
SELECT a.node AS node_a, b.node AS node_b, len(list_intersect(a.audience, b.audience)) AS n_shared,
       n_shared / list_unique(a.audience || b.audience) AS jaccard
FROM leaders a JOIN leaders b ON a.node < b.node"""
