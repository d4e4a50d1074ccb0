"""Lazy operators on ``edges(src, dst)``, where ``src`` follows ``dst``.

:func:`distinct_edges` is the entry point; the other operators expect its output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.checks import expand_struct_once, require_endpoints
from linkrank.functions.numbers import null_to_zero
from linkrank.plans.skew import salted_join

EDGE_COLUMNS = ["src", "dst"]


def select_valid_edges(
    df: DataFrame, src: str = "src", dst: str = "dst", strict: bool = False
) -> DataFrame:
    """Return ``(src, dst)`` rows with no null endpoint. If ``strict``, a null fails the job."""
    pairs = df.select(
        F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst")
    )
    if not strict:
        return pairs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    error_message = F.format_string("edge with a null end: (%s, %s)", *EDGE_COLUMNS)
    return pairs.select(
        expand_struct_once(require_endpoints(F.struct(*EDGE_COLUMNS), error_message))
    )


def select_invalid_edges(df: DataFrame) -> DataFrame:
    """Return the rows with a null endpoint, which :func:`select_valid_edges` drops."""
    return df.filter(F.col("src").isNull() | F.col("dst").isNull())


def distinct_edges(
    df: DataFrame,
    src: str = "src",
    dst: str = "dst",
    strict: bool = False,
    collapse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the deduplicated edges of any table with two id columns, keeping self-loops.

    If given, ``collapse`` deduplicates the valid rows in place of ``distinct()``.
    """
    pairs = select_valid_edges(df, src, dst, strict)
    return collapse(pairs) if collapse else pairs.distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving any other columns."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each edge into two ``(node, incoming, *extra_cols)`` rows, one per endpoint."""
    return edges.select(
        F.expr("stack(2, src, false, dst, true) AS (node, incoming)"), *extra_cols
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Return every distinct ``node`` that is an edge endpoint. Duplicate edges are allowed."""
    return explode_endpoints(edges).select("node").distinct()


def node_degrees(edges: DataFrame, weights: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, in_degree, out_degree)`` for every node.

    Each column ``w`` in ``weights`` adds the sums ``in_w`` and ``out_w``, which are null if the
    node has no edges in that direction.
    """
    directions = {"in": F.col("incoming"), "out": ~F.col("incoming")}
    degrees = [
        F.count_if(condition).alias(f"{direction}_degree")
        for direction, condition in directions.items()
    ]
    totals = [
        F.sum(F.when(condition, F.col(weight))).alias(f"{direction}_{weight}")
        for weight in weights
        for direction, condition in directions.items()
    ]
    return explode_endpoints(edges, *weights).groupBy("node").agg(*degrees, *totals)


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, out_degree)`` for every node with an outgoing edge."""
    return edges.groupBy("src").count().toDF("node", "out_degree")


def most_followed(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``(node, in_degree)`` rows by in-degree, breaking ties by lowest id."""
    in_degrees = edges.groupBy("dst").count().toDF("node", "in_degree")
    return in_degrees.orderBy(F.desc("in_degree"), "node").limit(k)


def sink_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with incoming but no outgoing edges. Duplicate edges are allowed."""
    return node_degrees(edges).filter(F.col("out_degree") == 0).select("node")


def join_edges_to_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner-join edges to ``targets(node, in_degree, ...)`` on their destination node."""
    targets = targets.withColumnRenamed("node", "dst")
    follower_counts = targets.select("dst", F.col("in_degree").alias("count"))
    return salted_join(edges, targets, "dst", key_counts=follower_counts)


def backlink_edges(edges: DataFrame) -> DataFrame:
    """Return an edge from every sink to each of its followers."""
    # Reading both degrees here lets the join and its hot-key detection share one aggregation.
    sinks = node_degrees(edges).filter("out_degree = 0 AND in_degree > 0")
    return reverse_edges(join_edges_to_targets(edges, sinks)).select(*EDGE_COLUMNS)


def add_backlinks(edges: DataFrame) -> DataFrame:
    """Union the edges with their backlinks, giving a graph with the same nodes and no sinks."""
    return edges.unionByName(backlink_edges(edges))


def transition_weights(edges: DataFrame, backlinks: bool = False) -> DataFrame:
    """Return ``(src, dst, weight)``, where ``weight`` is the edge's fraction of its source's rank.

    With ``backlinks``, compute the weights for ``add_backlinks(edges)`` using a single join.
    """
    if not backlinks:
        degrees = edges.groupBy("src").count()
        edges_with_degree = salted_join(edges, degrees, "src", key_counts=degrees)
        return edges_with_degree.selectExpr(*EDGE_COLUMNS, "1 / count AS weight")

    links = edges.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, is_reversed)"
    )
    degrees = node_degrees(edges).withColumnRenamed("node", "src")
    link_counts = degrees.selectExpr("src", "in_degree + out_degree AS count")
    return (
        salted_join(links, degrees, "src", key_counts=link_counts)
        .filter("NOT is_reversed OR out_degree = 0")
        .selectExpr(
            *EDGE_COLUMNS, "1 / if(is_reversed, in_degree, out_degree) AS weight"
        )
    )


def summary_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions over :func:`node_degrees` used by :func:`graph_summary`."""
    return {
        "n_nodes": F.count("*"),
        "n_edges": null_to_zero(F.sum("out_degree")),
        "n_backlinks": null_to_zero(
            F.sum(F.when(F.col("out_degree") == 0, F.col("in_degree")))
        ),
    }


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row ``(n_nodes, n_edges, n_backlinks)``; ``n_edges`` excludes backlinks."""
    counts = [count.alias(name) for name, count in summary_aggregates().items()]
    return node_degrees(edges).agg(*counts)


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Return one row with ``src <= dst`` for each pair of nodes linked in either direction."""
    low = F.least("src", "dst")
    high = F.greatest("src", "dst")
    return edges.select(low.alias("src"), high.alias("dst")).distinct()


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, dropping self-loops. Other columns are copied to both."""
    extra_cols = [name for name in pairs.columns if name not in ("src", "dst")]
    endpoints = F.expr("stack(2, src, dst, dst, src) AS (src, dst)")
    return pairs.filter(F.col("src") != F.col("dst")).select(endpoints, *extra_cols)


def neighbour_relations(edges: DataFrame) -> DataFrame:
    """Return one ``(node, other, follows, followed_by)`` row per node and neighbour.

    Mutual follows are detected in one aggregation, without a join. Duplicate edges are allowed.
    """
    pairs = edges.groupBy(
        F.least(*EDGE_COLUMNS).alias("low"), F.greatest(*EDGE_COLUMNS).alias("high")
    ).agg(
        F.max(F.col("src") <= F.col("dst")).alias("up"),
        F.max(F.col("src") >= F.col("dst")).alias("down"),
    )
    relations = pairs.selectExpr(
        "stack(2, low, high, up, down, true, high, low, down, up, low != high)"
        " AS (node, other, follows, followed_by, is_first)"
    )
    return relations.filter("is_first").drop("is_first")
