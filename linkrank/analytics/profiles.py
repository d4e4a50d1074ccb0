"""Profiling of the input files and the graph structure. Graph functions expect distinct edges."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.lines import classify_line_error
from linkrank.functions.numbers import member_bit_mask, null_to_zero
from linkrank.operators.edges import (
    EDGE_COLUMNS,
    most_followed,
    node_degrees,
    neighbour_relations,
)
from linkrank.plans.checkpoints import materialize
from linkrank.sources.edge_files import parse_edges
from linkrank.sources.tables import create_small_dataframe


def edge_file_audit(lines: DataFrame) -> DataFrame:
    """Count the invalid lines and edges of each file in ``lines(line_id, file_name, line)``.

    ``n_edges`` counts distinct edges, and ``n_exclusive`` counts those found in no other file.
    """
    # Invalid lines have null endpoints, so they form a single group per file.
    edge_counts = (
        parse_edges(lines)
        .groupBy("file_name", *EDGE_COLUMNS)
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
    )
    edge_counts = materialize(edge_counts).rows
    is_invalid = F.col("src").isNull()
    file_stats = edge_counts.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        null_to_zero(F.sum(F.when(is_invalid, F.col("n_lines")))).alias("n_invalid"),
        F.min(F.when(is_invalid, F.col("first_id"))).alias("first_invalid_id"),
        F.count("src").alias("n_edges"),
        F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops"),
    )
    exclusive_counts = (
        edge_counts.filter(~is_invalid)
        .groupBy(*EDGE_COLUMNS)
        .agg(F.count("*").alias("n_files"), F.min("file_name").alias("file_name"))
        .filter("n_files = 1")
        .groupBy("file_name")
        .agg(F.count("*").alias("n_exclusive"))
    )
    return file_stats.join(exclusive_counts, "file_name", "left").fillna(
        0, ["n_exclusive"]
    )


def invalid_line_reasons(lines: DataFrame) -> DataFrame:
    """Summarize invalid lines as ``(file_name, reason, n_lines, first_line_id)``."""
    invalid_lines = parse_edges(lines).filter("NOT is_valid")
    by_reason = invalid_lines.groupBy(
        "file_name", classify_line_error(F.col("line")).alias("reason")
    )
    return by_reason.agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def node_profiles(edges: DataFrame) -> DataFrame:
    """Return ``(node, in_degree, out_degree, n_mutual, node_role)``, ignoring duplicate edges."""
    by_node = neighbour_relations(edges).groupBy("node")
    counts = by_node.agg(
        F.count_if("followed_by").alias("in_degree"),
        F.count_if("follows").alias("out_degree"),
        F.count_if(F.expr("follows AND followed_by AND node != other")).alias(
            "n_mutual"
        ),
    )
    role = (
        F.when(F.col("out_degree") == 0, "sink")
        .when(F.col("in_degree") == 0, "unfollowed")
        .otherwise("inner")
    )
    return counts.withColumn("node_role", role)


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return the degree distribution as ``(kind, degree, n_nodes, share_at_least)``.

    ``kind`` is ``in``, ``out`` or ``out_with_backlinks``.
    """
    degrees = node_degrees(edges).selectExpr(
        "in_degree AS `in`",
        "out_degree AS out",
        "if(out_degree = 0, in_degree, out_degree) AS out_with_backlinks",
    )
    unpivoted = degrees.unpivot([], degrees.columns, "kind", "degree")
    counts = unpivoted.groupBy("kind", "degree").agg(F.count("*").alias("n_nodes"))
    # Window partitions stay small: m edges give at most 2 * sqrt(m) distinct degrees per kind.
    kind_window = Window.partitionBy("kind")
    cumulative_count = F.sum("n_nodes").over(kind_window.orderBy(F.desc("degree")))
    return counts.withColumn(
        "share_at_least", cumulative_count / F.sum("n_nodes").over(kind_window)
    )


def audience_overlap(edges: DataFrame, k: int = 20) -> DataFrame:
    """Return ``(node_a, node_b, n_shared, jaccard)`` for all pairs of the top ``k`` accounts.

    Accounts are ranked by follower count. Each follower is encoded as a bit mask of the top
    accounts it follows, and followers are counted per mask, which avoids a self-join.
    """
    if not 0 <= k <= 64:
        raise ValueError("at most 64 accounts can be compared")
    top_accounts = sorted(most_followed(edges, k).take(k))
    if len(top_accounts) < 2:
        schema = "node_a long, node_b long, n_shared long, jaccard double"
        return create_small_dataframe(edges.sparkSession, [], schema)

    top_ids = [account.node for account in top_accounts]
    mask_counts = (
        edges.filter(F.col("dst").isin(top_ids))
        .groupBy("src")
        .agg(F.bit_or(member_bit_mask(F.col("dst"), top_ids)).alias("mask"))
        .groupBy("mask")
        .count()
    )
    pair_structs = ", ".join(
        f"struct({a.node}L, {b.node}L, {a.in_degree + b.in_degree}L, {bit_a}, {bit_b})"
        for (bit_a, a), (bit_b, b) in combinations(enumerate(top_accounts), 2)
    )
    explode_pairs = (
        f"inline(array({pair_structs})) AS (node_a, node_b, total, bit_a, bit_b)"
    )
    follows_both = F.expr("getbit(mask, bit_a) * getbit(mask, bit_b)")
    return (
        mask_counts.selectExpr("*", explode_pairs)
        .groupBy("node_a", "node_b", "total")
        .agg(F.sum(follows_both * F.col("count")).alias("n_shared"))
        .selectExpr(
            "node_a", "node_b", "n_shared", "n_shared / (total - n_shared) AS jaccard"
        )
    )
