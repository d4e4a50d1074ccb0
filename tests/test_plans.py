"""Scalability tests: partition balance, bounded plans, pushdown and storage cleanup."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import linkrank
from linkrank.operators.graph import Graph
from linkrank.plans import checkpoints
from linkrank.plans.adjacency import estimate_num_partitions
from linkrank.plans.chains import resolve_chain_ends
from linkrank.plans.checkpoints import checkpoint, materialize
from linkrank.plans.ordering import select_top_k, with_positions
from linkrank.plans.sessions import with_fixed_partitions
from linkrank.plans.skew import Hubs, blocked_join, salted_join
from linkrank.queries import edges as edge_queries
from linkrank.queries import vectors as vector_queries
from linkrank.sources.filesystem import temporary_folders
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    TOY_EDGES,
    collect_by_key,
    get_executed_plan,
    rows,
)


@pytest.fixture(autouse=True)
def rdds_in_the_test_session(spark, monkeypatch):
    """Bind ``RDD.toDF`` to the test session.

    PySpark rebinds it when an earlier test creates a Python UDF or a streaming query.
    """
    monkeypatch.setattr(
        RDD, "toDF", lambda rdd, schema: spark.createDataFrame(rdd, schema)
    )


def largest_partition_share(df) -> float:
    sizes = collect_by_key(df.groupBy(F.spark_partition_id()).count()).values()
    return max(sizes) / sum(sizes)


def local_path(folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, table, no_broadcasts, small_hubs, how):
    skewed = spark.range(300).selectExpr(
        "id", "nullif(if(id < 200, id % 3, id), 2) AS key"
    )
    lookup = table(
        [(0, "a"), (0, "b"), (250, "c"), (999, "d"), (None, "e")], "key long, v string"
    )
    salted = salted_join(skewed, lookup, "key", how)
    assert rows(salted) == rows(skewed.join(lookup, "key", how))


def test_hub_join_handles_extreme_ids(table):
    ids = table([(LONG_MIN,), (LONG_MAX,), (0,)], "node long")
    hubs = Hubs.above(ids, F.expr("if(node = 0, 1, 3)"), threshold=1)
    assert rows(hubs.join(ids, ids, "node")) == rows(ids)


def test_hub_replication_is_proportional_to_degree(spark):
    nodes = spark.range(1000).toDF("node")
    degree = F.expr(
        "CASE WHEN node = 0 THEN 500000 WHEN node <= 300 THEN 150 ELSE 1 END"
    )
    replica_counts = (
        Hubs.above(nodes, degree, threshold=100)
        .repeat(nodes, "node")
        .groupBy("node")
        .count()
    )
    assert collect_by_key(replica_counts.toDF("node", "n").groupBy("n").count()) == {
        5000: 1,
        2: 300,
        1: 699,
    }


def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, settings, monkeypatch
):
    monkeypatch.setattr("linkrank.plans.skew.ROWS_PER_SALT", 100)
    settings("spark.sql.adaptive.enabled", "false")
    skewed = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined = salted_join(skewed, skewed.groupBy("key").count(), "key")
    assert largest_partition_share(joined) < 0.2


def test_blocked_join_spreads_key_skewed_on_both_sides(
    spark, no_broadcasts, settings, small_hubs
):
    settings("spark.sql.adaptive.enabled", "false")
    left = spark.range(150).selectExpr("if(id < 120, id DIV 100, id) AS key", "id AS a")
    right = spark.range(140).selectExpr(
        "if(id < 80, 0, nullif(id, 81)) AS key", "id AS b"
    )
    joined = blocked_join(left, right, ["key"])
    assert rows(joined) == rows(left.join(right, "key"))
    assert largest_partition_share(joined) < 0.2


def test_hub_edges_are_balanced_across_partitions_and_not_reshuffled(spark):
    skewed_edges = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS src", "id AS dst"
    )
    with Graph(skewed_edges) as graph:
        adjacency = graph.adjacency(graph.edges)
        num_partitions = estimate_num_partitions(spark, 400_000)
        raw_messages = adjacency.send(graph.nodes.select("node", "out_degree"))
        messages = with_fixed_partitions(raw_messages, num_partitions)
        assert messages.count() == 200_000
        assert largest_partition_share(messages) < 2 / num_partitions
        plan_above_cache = get_executed_plan(messages).partition("InMemoryTableScan")[0]
    assert "Exchange" not in plan_above_cache


def test_resolve_chain_ends_finds_terminal_nodes_and_excludes_cycles(table, small_hubs):
    chain = [(n, n - 1, 2) for n in range(1, 41)] + [(100 + n, 7, 1) for n in range(9)]
    cycles = [(-1, -2, 1), (-2, -3, 1), (-3, -1, 1), (-4, -1, 1), (-5, -5, 1)]
    expected = [(n, 0, 2 * n) for n in range(1, 41)] + [
        (100 + n, 0, 15) for n in range(9)
    ]
    assert (
        rows(
            resolve_chain_ends(table(chain + cycles, "src long, dst long, length int"))
        )
        == expected
    )


def test_partition_count_scales_with_graph_size(spark):
    assert estimate_num_partitions(spark, 0) == 2
    assert 10**12 / estimate_num_partitions(spark, 10**12) <= 16_000_000
    assert 10**11 / estimate_num_partitions(spark, 10**12, n_keys=10**11) <= 1_000_000
    assert (
        10**12 / estimate_num_partitions(spark, 10**9, value_bytes=1000) <= 128_000_000
    )


def test_positions_are_consecutive_across_partitions_and_restart_per_group(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(2000).selectExpr("id", "if(id < 1500, NULL, id DIV 100) AS team")
    numbered_df = with_positions(df, [F.desc("id")], per=["team"])
    expected = {n: 1500 - n if n < 1500 else 100 - n % 100 for n in range(2000)}
    assert collect_by_key(numbered_df.select("id", "position")) == expected


def test_top_k_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 3 AS team", "-id AS score")
    assert "TakeOrderedAndProject" in get_executed_plan(select_top_k(df, 5, ["score"]))
    assert "row_number(), 5, Partial" in get_executed_plan(
        select_top_k(df, 5, ["score"], ["team"])
    )


def test_checkpoint_size_estimate_stays_bounded_across_self_joins(spark):
    state = checkpoint(spark.range(10))
    for _ in range(12):
        joined = state.rows.join(state.rows.selectExpr("9 - id AS id"), "id")
        state = checkpoint(joined, 2, total=F.sum("id")).replacing(state)
        estimate = (
            state.rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert int(estimate).bit_length() <= checkpoints.MAX_ESTIMATE_BITS
        assert state.metrics == {"total": 45}


def test_ranking_leaves_no_caches_config_changes_or_stale_checkpoints(spark, edges):
    checkpoints.get_checkpoint_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    original_conf = spark.conf.getAll
    original_files = set(checkpoint_dir.iterdir())
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    ranks = linkrank.rank_nodes(edges(TOY_EDGES), tolerance=0, max_iter=6)
    assert spark.conf.getAll == original_conf
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert len(set(checkpoint_dir.iterdir()) - original_files) == 2
    assert "Join" not in get_executed_plan(ranks)


def test_ranking_does_not_expose_config_changes_to_other_threads(spark, edges):
    original_conf = spark.conf.getAll
    conf_matches = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            linkrank.rank_nodes, edges(TOY_EDGES), tolerance=0, max_iter=6
        )
        while not future.done():
            conf_matches.append(spark.conf.getAll == original_conf)
    assert conf_matches and all(conf_matches)
    assert future.result().sparkSession is spark
    assert spark.sparkContext.emptyRDD().toDF("n int").sparkSession is spark


def test_checkpoint_uses_current_session_config(spark, settings):
    SparkSession.builder.config("spark.executor.memory", "1g").getOrCreate()
    for zone in ("Europe/Oslo", "Asia/Tokyo"):
        settings("spark.sql.session.timeZone", zone)
        assert rows(
            checkpoint(spark.sql("SELECT current_timezone() AS zone"), 2).rows
        ) == [(zone,)]


def test_temporary_folders_deletes_only_folders_created_in_context(spark):
    outside = materialize(spark.range(3))
    with temporary_folders():
        inside = [save(spark.range(3)) for save in (materialize, checkpoint)]
        assert all(local_path(saved.folder).exists() for saved in inside)
    assert not any(local_path(saved.folder).exists() for saved in inside)
    assert outside.rows.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [
        edge_queries.parse_edges,
        edge_queries.transition_weights,
        edge_queries.graph_summary,
        edge_queries.audience_overlap,
        vector_queries.rank_step,
        vector_queries.top_contributors,
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(spark, data_root, query):
    plan = get_executed_plan(query(spark, str(data_root / "sf0.001")))
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_run_date_filter_is_pushed_down_to_scan(spark, data_root, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(
        vector_queries.top_ranked(spark, str(data_root / "sf0.001"))
    )
    assert "EqualTo(run_date," in plan.partition("PushedFilters")[2]
