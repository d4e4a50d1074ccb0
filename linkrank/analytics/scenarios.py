"""Rank graph variants, encoded as weight columns of one edge table, in a shared iteration loop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.numbers import any_of, single_bit_mask, null_to_zero
from linkrank.functions.times import week_start
from linkrank.operators.edges import EDGE_COLUMNS, select_valid_edges
from linkrank.operators.events import outcome, valid_events
from linkrank.operators.ranking import RankOptions, rank_variants
from linkrank.operators.ranks import TOP_LIST_SIZE
from linkrank.operators.tiles import sum_by_edge
from linkrank.operators.verdicts import get_latest_verdicts
from linkrank.plans.checkpoints import MAX_BROADCAST_ROWS, materialize
from linkrank.plans.skew import salted_join
from linkrank.sources.tables import create_small_dataframe

WEEKS_PER_LOOP = 6


def weekly_top_ranks(
    edges: DataFrame, events: DataFrame, k: int = TOP_LIST_SIZE, **options
) -> DataFrame:
    """Return the top ``k`` nodes at the end of each UTC week that has events.

    The result is ``(week_start, position, node, rank)``. ``edges`` is the graph before the first
    event and may contain duplicates.
    """
    spark = edges.sparkSession
    changes = valid_events(events).withColumn("week", week_start(F.col("event_time")))
    # Safe to collect: there are at most 53 dates per year of the event log.
    weeks = sorted(row.week for row in changes.select("week").distinct().collect())

    top_ranks = create_small_dataframe(
        spark, [], "week_start int, position int, node long, rank double"
    )
    for offset in range(0, len(weeks), WEEKS_PER_LOOP):
        batch = {
            f"week_{n}": week
            for n, week in enumerate(weeks[offset : offset + WEEKS_PER_LOOP])
        }
        variants = {name: RankOptions(weight=name, **options) for name in batch}
        ranking = rank_variants(
            _build_weekly_snapshots(edges, changes, batch), variants
        )
        week_starts = create_small_dataframe(
            spark, batch.items(), "variant string, week_start int"
        )
        top_ranks = top_ranks.unionByName(
            ranking.top_lists(k).join(week_starts, "variant").drop("variant")
        )
    return top_ranks.withColumn("week_start", F.date_from_unix_date("week_start"))


def _build_weekly_snapshots(
    edges: DataFrame, changes: DataFrame, weeks: dict[str, int]
) -> DataFrame:
    """Return distinct edges with a column per week: 1 if the edge exists at week end, else null."""
    first_week = min(weeks.values())
    last_week = max(weeks.values())
    batch_changes = changes.filter(f"week <= {last_week}").withColumn(
        "week", F.greatest("week", F.lit(first_week))
    )
    weekly_states = batch_changes.groupBy(*EDGE_COLUMNS, "week").agg(
        F.max(outcome()).live.alias("live")
    )
    change_exprs = (
        f"if(week = {week}, if(live, 1, -1), 0) AS {name}"
        for name, week in weeks.items()
    )
    initial_edges = select_valid_edges(edges).selectExpr(
        "*", "1", *(f"0 AS {name}" for name in weeks)
    )
    edge_changes = weekly_states.selectExpr(
        *EDGE_COLUMNS, "0 AS at_start", *change_exprs
    ).union(initial_edges)

    exists, snapshot_cols = F.col("at_start") > 0, []
    for name in sorted(weeks, key=weeks.get):
        exists = F.when(F.col(name) == 0, exists).otherwise(F.col(name) > 0)
        snapshot_cols.append(F.when(exists, 1).alias(name))
    totals = sum_by_edge(edge_changes, edges.count() + batch_changes.count())
    return totals.select(*EDGE_COLUMNS, *snapshot_cols).dropna(
        "all", subset=list(weeks)
    )


def spam_removal_impact(edges: DataFrame, reviews: DataFrame, **options) -> DataFrame:
    """Rank the graph with and without spam accounts.

    Expects distinct edges and returns ``(node, removed, rank_before, rank_after)``.
    """
    spam_nodes = (
        get_latest_verdicts(reviews).filter("is_spam").select("node", "is_spam")
    )
    spam_nodes = materialize(spam_nodes).rows
    candidate_edges, clean_edges = _split_by_bloom_filter(
        edges.select(*EDGE_COLUMNS), spam_nodes
    )
    flagged = candidate_edges
    for endpoint in EDGE_COLUMNS:
        key_counts = candidate_edges.groupBy(endpoint).count()
        flagged = salted_join(
            flagged,
            spam_nodes.toDF(endpoint, f"spam_{endpoint}"),
            endpoint,
            "left",
            key_counts,
        )
    flagged = flagged.withColumn(
        "clean", F.when(F.coalesce("spam_src", "spam_dst").isNull(), 1)
    )
    flagged = flagged.select(*EDGE_COLUMNS, "clean").union(
        clean_edges.withColumn("clean", F.lit(1))
    )

    variants = {
        "rank_before": RankOptions(**options),
        "rank_after": RankOptions(weight="clean", **options),
    }
    ranked = rank_variants(flagged, variants).nodes.dropna("all", subset=list(variants))
    is_removed = F.col("is_spam").isNotNull().alias("removed")
    return ranked.join(spam_nodes, "node", "left").select("node", is_removed, *variants)


def _split_by_bloom_filter(
    edges: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split edges into those that may have an endpoint in ``nodes`` and those that cannot.

    Each node sets one bit in a Bloom filter small enough to broadcast, so edges are not shuffled.
    """

    def word_index(node_col: str) -> Column:
        return F.pmod(
            F.xxhash64(F.col(node_col).cast("long")), F.lit(MAX_BROADCAST_ROWS)
        )

    def bit_mask(node_col: str) -> Column:
        return single_bit_mask(F.pmod(F.hash(F.col(node_col).cast("long")), F.lit(64)))

    bloom_filter = nodes.groupBy(word_index("node")).agg(F.bit_or(bit_mask("node")))
    bloom_filter = materialize(bloom_filter.toDF("word", "bits")).rows
    for endpoint in EDGE_COLUMNS:
        lookup = F.broadcast(bloom_filter.toDF("word", f"{endpoint}_bits"))
        edges = edges.withColumn("word", word_index(endpoint)).join(
            lookup, "word", "left"
        )
    may_match = any_of(
        null_to_zero(f"{endpoint}_bits").bitwiseAND(bit_mask(endpoint)) != 0
        for endpoint in EDGE_COLUMNS
    )
    return edges.filter(may_match).select(*EDGE_COLUMNS), edges.filter(
        ~may_match
    ).select(*EDGE_COLUMNS)
