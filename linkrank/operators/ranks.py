"""Lazy operators on rank vectors, ``ranks(node, rank)``, and on their top lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.ordering import top_rows
from linkrank.plans.skew import salted_join

DEFAULT_RESET = 0.15
TOP_LIST_SIZE = 10

# Computed ranks that are equal on paper can differ in their last bits, depending on the order in
# which contributions were added. Comparing this many significant digits keeps such ties ties.
COMPUTED_DIGITS = 11


def damped(received: Column, reset: float = DEFAULT_RESET) -> Column:
    """The rank of a node that received the given total. Nothing received (null) gives no rank."""
    return reset + (1 - reset) * received


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1 for every node that follows someone. Repeated edges do no harm."""
    return (
        edges.select(F.col("src").alias("node"))
        .distinct()
        .withColumn("rank", F.lit(1.0))
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: what each edge with a ranked source carries.

    A source's rank is split evenly over its edges, or by their ``weight`` if the edges are
    transition weights.
    """
    sources = ranks.select(F.col("node").alias("src"), "rank")
    if "weight" in edges.columns:
        sent = salted_join(edges, sources, "src")
        contribution = F.col("rank") * F.col("weight")
    else:
        degrees = edges.groupBy("src").count()
        sent = salted_join(
            edges, degrees.join(sources, "src"), "src", key_counts=degrees
        )
        contribution = F.col("rank") / F.col("count")
    return sent.select("src", "dst", contribution.alias("contribution"))


def rank_step(
    edges: DataFrame, ranks: DataFrame, reset: float = DEFAULT_RESET
) -> DataFrame:
    """One damped update of a rank vector. A node that receives nothing gets no row."""
    received = rank_contributions(edges, ranks).groupBy(F.col("dst").alias("node"))
    return received.agg(damped(F.sum("contribution"), reset).alias("rank"))


def rank_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """``(node, change)``: how far each rank moved, a missing rank counting as 0."""
    signed = new.select("node", "rank").union(old.select("node", -F.col("rank")))
    return signed.groupBy("node").agg(F.abs(F.sum("rank")).alias("change"))


def comparable_rank(digits: int | None) -> Column:
    """The ``rank`` column as a sort key: exact, or rounded to so many digits.

    Ranks below 1 keep as many decimals as 1 does.
    """
    if digits is None:
        return F.col("rank")
    scale = F.pow(10.0, digits - 1 - F.floor(F.log10(F.greatest("rank", F.lit(1.0)))))
    return F.rint(F.col("rank") * scale) / scale


def rank_order(digits: int | None = None) -> list[Column]:
    """Highest rank first, ties by smaller node."""
    return [comparable_rank(digits).desc(), F.asc("node")]


def top_ranked(
    ranks: DataFrame,
    k: int = TOP_LIST_SIZE,
    per: Sequence[str] = (),
    digits: int | None = None,
) -> DataFrame:
    """``(*per, position, node, rank)``: the ``k`` highest ranks, overall or in each group."""
    return top_rows(ranks, k, rank_order(digits), per).select(
        *per, "position", "node", "rank"
    )


def common_nodes(top: DataFrame, other: DataFrame) -> DataFrame:
    """``(position, node)`` for the entries of a top list whose node is on the other one too."""
    return top.join(other, "node", "left_semi").select("position", "node")


def exclusive_nodes(top: DataFrame, other: DataFrame) -> DataFrame:
    """``(position, node)`` for the entries of a top list whose node is not on the other one."""
    return top.join(other, "node", "left_anti").select("position", "node")


def compare_top_lists(
    with_backlinks: DataFrame, without_backlinks: DataFrame
) -> DataFrame:
    """``(node, membership, position_with, position_without)`` for the nodes of two top lists."""
    first = with_backlinks.select("node", F.col("position").alias("position_with"))
    second = without_backlinks.select(
        "node", F.col("position").alias("position_without")
    )
    membership = (
        F.when(F.col("position_without").isNull(), "only_with")
        .when(F.col("position_with").isNull(), "only_without")
        .otherwise("common")
    )
    return first.join(second, "node", "full").select(
        "node", membership.alias("membership"), "position_with", "position_without"
    )
