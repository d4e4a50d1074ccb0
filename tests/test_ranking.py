from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import linkrank
from linkrank import RankOptions, rank_variants
from linkrank.analytics import centrality, diagnostics, scenarios
from linkrank.jobs.rank_refresh import refresh_ranks
from linkrank.operators.ranking import Ranker, rank_with_and_without_backlinks
from linkrank.plans import checkpoints
from tests import brute_force
from tests.support import (
    TOY_EDGES,
    at_minute,
    collect_by_key,
    make_event,
    make_irregular_graph,
    rows,
    make_random_graph,
    shuffles_of,
)

TAIL_INTO_CYCLE = [(1, 2), (2, 3), (3, 4), (4, 3)]
CHAIN = [(1, 2), (2, 3)]
SMALL_EDGES = st.tuples(st.integers(-2, 6), st.integers(-2, 9))


@pytest.fixture
def run(edges):
    return lambda pairs, **options: rank_variants(
        edges(pairs), {"rank": RankOptions(**options)}
    )


def test_toy_graph_ranks_for_each_stopping_criterion(edges):
    expected = {
        (True, 30, 25): (
            1,
            [0.858333333, 0.858333333, 0.858333333, 1.708333333, 0.716666667],
        ),
        (True, 0, 2): (
            2,
            [0.697777778, 0.998819444, 0.998819444, 1.427361111, 0.877222222],
        ),
        (True, 0.001, 25): (
            21,
            [0.770292544, 0.916007184, 0.916007184, 1.549287223, 0.848405866],
        ),
        (True, 0, 25): (
            25,
            [0.770215258, 0.916146062, 0.916146062, 1.549047325, 0.848445294],
        ),
        (False, 30, 25): (1, [0.858333333, 0.575, 0.575, 1.708333333, 0.433333333]),
        (False, 0, 2): (
            2,
            [0.497083333, 0.514791667, 0.514791667, 0.985833333, 0.312916667],
        ),
        (False, 0.001, 25): (
            11,
            [0.331387445, 0.290955516, 0.290955516, 0.578916856, 0.232509804],
        ),
        (False, 0, 25): (
            25,
            [0.331132831, 0.290731457, 0.290731457, 0.578254576, 0.232373915],
        ),
    }
    variants = {
        f"variant_{n}": RankOptions(*options) for n, options in enumerate(expected)
    }
    ranking = rank_variants(edges(TOY_EDGES), variants)
    for name, (iterations, ranks) in zip(variants, expected.values(), strict=True):
        assert ranking.progress(name).iteration == iterations
        assert collect_by_key(ranking.ranks(name)) == pytest.approx(
            dict(enumerate(ranks, 1)), abs=1e-9
        )


def test_ignores_duplicate_edges_and_null_endpoints(edges):
    raw_df = edges([(1, 1), (1, 2), (1, 2), (2, 1), (3, 3), (2, None), (None, 3)])
    assert collect_by_key(linkrank.rank_nodes(raw_df)) == pytest.approx(
        {1: 1.425, 2: 0.575, 3: 1.0}
    )


def test_keeps_iterating_when_delta_equals_tolerance(run):
    ranking = run(TAIL_INTO_CYCLE, tolerance=1.0)
    assert ranking.progress().iteration == 3
    assert collect_by_key(ranking.ranks()) == pytest.approx({3: 1.614125, 4: 1.7225})


def test_history_includes_initial_ranks_and_every_iteration(edges):
    history = rows(linkrank.rank_history(edges(CHAIN), tolerance=0, max_iter=2))
    assert {
        (iteration, node): rank for iteration, node, rank in history
    } == pytest.approx(
        {
            (0, 1): 1,
            (0, 2): 1,
            (0, 3): 1,
            (1, 2): 1.85,
            (1, 3): 1,
            (2, 2): 1,
            (2, 3): 1.7225,
        }
    )


def test_chain_without_backlinks_returns_empty_ranks(run):
    ranking = run(CHAIN, backlinks=False, tolerance=0)
    assert rows(ranking.ranks()) == []
    assert rows(ranking.deltas()) == [(1, 1.0), (2, 1.0), (3, 1.0)]


def test_first_delta_of_sink_without_backlinks_equals_its_rank(edges):
    trace_df = linkrank.convergence_trace(edges(TOY_EDGES), backlinks=False)
    assert collect_by_key(trace_df) == pytest.approx({1: 1.708333333})


def test_complete_graph_converges_in_one_iteration(run):
    ranking = run([(a, b) for a in range(3) for b in range(3) if a != b], tolerance=0.5)
    assert rows(ranking.deltas()) == [(1, 0.0)]


def test_hub_salting_preserves_star_graph_ranks(edges, small_hubs, no_broadcasts):
    with Ranker(
        edges([(leaf, 0) for leaf in range(1, 101)]), {"rank": RankOptions()}
    ) as ranker:
        assert list(collect_by_key(ranker.graph.hubs.salts)) == [0]
        *_, ranking = ranker.iterations()
    assert ranking.progress().iteration == 8
    expected = {0: 34.091849902} | dict.fromkeys(range(1, 101), 0.669081501)
    assert collect_by_key(ranking.ranks()) == pytest.approx(expected, abs=1e-9)
    assert [node for _, node, _ in rows(ranking.top())] == list(range(10))


def test_zero_iterations_returns_initial_ranks(run):
    assert collect_by_key(run(CHAIN, max_iter=0, backlinks=False).ranks()) == {
        1: 1.0,
        2: 1.0,
    }


@pytest.mark.parametrize(
    "options",
    [{"tolerance": -1}, {"tolerance": float("nan")}, {"max_iter": -1}, {"reset": 1.5}],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        RankOptions(**options)


def test_rejects_reserved_column_name_as_variant_name(edges):
    with pytest.raises(ValueError, match="cannot name"):
        rank_variants(edges(TOY_EDGES), {"node": RankOptions()})


def test_orders_graph_has_expected_top_nodes(spark, data_root):
    orders_df = spark.read.parquet(str(data_root / "sf0.01" / "orders.parquet"))
    edges_df = orders_df.filter("o_custkey % 7 != 0").selectExpr(
        "o_custkey AS src",
        "o_orderkey % (1 + if(o_orderkey % 3 = 0, o_custkey % 40, 2 * o_custkey)) AS dst",
    )
    assert rows(linkrank.graph_summary(edges_df.distinct())) == [(2219, 11_921, 3008)]
    ranking = rank_with_and_without_backlinks(edges_df.distinct())
    for name, n_ranked, max_rank, top_nodes in [
        ("rank_with", 2216, 63.424029, [0, 3, 6, 1, 2, 4, 9, 5, 12, 7]),
        ("rank_without", 2094, 41.205749, [0, 3, 1, 6, 4, 2, 5, 9, 12, 11]),
    ]:
        top_rows = rows(ranking.top(name))
        assert (ranking.progress(name).iteration, ranking.progress(name).n_ranked) == (
            2,
            n_ranked,
        )
        assert ([node for _, node, _ in top_rows], top_rows[0][2]) == (
            top_nodes,
            pytest.approx(max_rank),
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(SMALL_EDGES, st.booleans(), min_size=5))
def test_variants_ranked_together_match_separate_brute_force_runs(table, edge_flags):
    edges_df = table(
        [
            (*pair, 1 if in_subgraph else None)
            for pair, in_subgraph in edge_flags.items()
        ],
        "src long, dst long, kept int",
    )
    variants = {
        "usual": RankOptions(tolerance=0.777, max_iter=4),
        "as_given": RankOptions(backlinks=False, tolerance=0, max_iter=3, reset=0.4),
        "part": RankOptions(tolerance=0, max_iter=2, weight="kept"),
    }
    ranking = rank_variants(edges_df, variants)
    for name, options in variants.items():
        pairs = {
            pair
            for pair, in_subgraph in edge_flags.items()
            if in_subgraph or not options.weight
        }
        expected = brute_force.rank_vectors(
            pairs, options.backlinks, options.tolerance, options.max_iter, options.reset
        )
        assert collect_by_key(ranking.ranks(name)) == pytest.approx(expected[-1])
        assert [step.n_ranked for step in ranking.trace[name]] == list(
            map(len, expected)
        )


def test_ranking_recovers_from_lost_cache_and_shuffle_output(spark, edges):
    pairs = make_irregular_graph(3)
    spark_env = spark.sparkContext._jsc.sc().env()
    with Ranker(edges(pairs), {"rank": RankOptions(tolerance=0, max_iter=4)}) as ranker:
        for ranking in ranker.iterations():
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    expected = brute_force.rank_vectors(pairs, tolerance=0, max_iter=4)[-1]
    assert collect_by_key(ranking.ranks()) == pytest.approx(expected)


def count_checkpoints(job, edges_df, *args, max_iter: int) -> int:
    spy_options = {"autospec": True, "side_effect": type(edges_df).checkpoint}
    with mock.patch.object(
        type(edges_df), "checkpoint", **spy_options
    ) as checkpoint_spy:
        job(edges_df, *args, tolerance=0, max_iter=max_iter)
    return checkpoint_spy.call_count


@pytest.mark.parametrize(
    "job",
    [
        diagnostics.reset_sweep,
        diagnostics.rank_mass_balance,
        linkrank.compare_backlinks,
        linkrank.convergence_trace,
        diagnostics.rank_by_follower_band,
    ],
)
def test_extra_iterations_add_no_checkpoints(edges, job):
    short_run_count, long_run_count = (
        count_checkpoints(job, edges(TOY_EDGES), max_iter=n) for n in (1, 3)
    )
    assert short_run_count == long_run_count > 0


def test_extra_refresh_iterations_add_no_checkpoints(edges, store):
    short_run_count, long_run_count = (
        count_checkpoints(refresh_ranks, edges(TOY_EDGES), store, max_iter=n)
        for n in (1, 3)
    )
    assert short_run_count == long_run_count > 0


@pytest.fixture
def many_edges(spark, monkeypatch):
    """Return an edge list, with duplicates, large enough to be shuffled in packed batches."""
    monkeypatch.setattr("linkrank.operators.tiles.EDGES_AT_ONCE", 10_000)
    pairs = rows(make_random_graph(spark, 500, 60)) + make_irregular_graph(44)
    return pairs + pairs[::3]


def test_compare_backlinks_avoids_per_edge_shuffle(spark, edges, many_edges):
    with shuffles_of(spark) as shuffles:
        actual = collect_by_key(
            linkrank.compare_backlinks(edges([*many_edges, (1, None)]), max_iter=1)
        )
    assert sum(n_rows for n_rows, _ in shuffles) < len(many_edges) / 4
    for column_index, backlinks in ((1, True), (2, False)):
        ranks = brute_force.rank_vectors(set(many_edges), backlinks, max_iter=1)[-1]
        top_nodes = sorted(ranks, key=lambda node: (-ranks[node], node))[:10]
        node_by_position = {
            row[column_index]: node for node, row in actual.items() if row[column_index]
        }
        assert node_by_position == dict(enumerate(top_nodes, 1))


def test_refresh_avoids_per_edge_shuffle(spark, edges, many_edges, store):
    with shuffles_of(spark) as shuffles:
        refresh_ranks(edges([*many_edges, (1, None)]), store, max_iter=1)
    assert sum(n_rows for n_rows, _ in shuffles) < len(many_edges) / 4
    expected = brute_force.rank_vectors(set(many_edges), max_iter=1)[-1]
    assert collect_by_key(store.read("ranks")) == pytest.approx(expected, rel=1e-12)
    assert rows(store.read("quarantine")) == [(1, None)]


def test_cached_ranks_are_replicated(spark):
    cached = checkpoints.hold(spark.range(3))
    assert cached.rdd.getStorageLevel().replication() == 2
    cached.discard()


def test_recomputes_ranks_after_cache_loss(run, monkeypatch):
    states = []

    def hold_with_cache_loss(ranks_df, **metrics):
        states.append(checkpoints.hold(ranks_df, **metrics))
        if len(states) in (3, 5):
            states[-1].rdd.unpersist(True)
        return states[-1]

    monkeypatch.setattr("linkrank.operators.ranking.hold", hold_with_cache_loss)
    monkeypatch.setattr("linkrank.operators.ranking.ITERATIONS_PER_CHECKPOINT", 2)
    ranking = run(TOY_EDGES, tolerance=0, max_iter=5)
    assert len(states) == 6
    assert [step.iteration for step in ranking.trace["rank"]] == [0, 1, 2, 3, 4, 5]
    expected = brute_force.rank_vectors(TOY_EDGES, tolerance=0, max_iter=5)[-1]
    assert collect_by_key(ranking.ranks()) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("n_variants", [1, 4])
def test_iteration_shuffles_only_preaggregated_values(spark, n_variants):
    variants = {
        f"v{n}": RankOptions(tolerance=0, reset=0.1 + n / 10) for n in range(n_variants)
    }
    with Ranker(make_random_graph(spark, 20_000, 6), variants) as ranker:
        iterations = ranker.iterations()
        assert [next(iterations).progress("v0").iteration for _ in range(2)] == [0, 1]
        with shuffles_of(spark) as shuffles:
            next(iterations)
    assert len(shuffles) == 1 and shuffles[0][1] < 20_000 * 16 * n_variants


def test_extra_partitions_do_not_increase_shuffle_size(spark, monkeypatch):
    monkeypatch.setattr("linkrank.operators.blocks.MIN_PARTITION_BYTES", 10_000)
    monkeypatch.setattr("linkrank.operators.blocks.MAX_PARTITION_BYTES", 40_000)
    flagged_df = make_random_graph(spark, 20_000, 6).selectExpr(
        "*", "if(src % 9 = 0, NULL, 1) AS kept"
    )
    variants = {
        "whole": RankOptions(tolerance=0),
        "part": RankOptions(tolerance=0, weight="kept"),
    }
    with Ranker(flagged_df, variants) as ranker:
        iterations = ranker.iterations()
        assert [next(iterations).progress("part").iteration for _ in range(4)] == [
            0,
            1,
            2,
            3,
        ]
        with shuffles_of(spark) as shuffles:
            ranking = next(iterations)
    assert len(shuffles) == 1 and shuffles[0][1] < 20_000 * 16 * len(variants)
    for name, edges_df in (("whole", flagged_df), ("part", flagged_df.dropna())):
        vectors = brute_force.rank_vectors(
            rows(edges_df.drop("kept")), tolerance=0, max_iter=4
        )
        assert collect_by_key(ranking.ranks(name)) == pytest.approx(
            vectors[-1], rel=1e-12
        )


def test_partitioning_multiple_graphs_avoids_per_edge_shuffle(spark):
    flagged_df = make_random_graph(spark, 500, 40).selectExpr(
        "*", "if(src % 3 = 0, NULL, 1) AS kept"
    )
    variants = {
        "whole": RankOptions(backlinks=False),
        "part": RankOptions(weight="kept"),
    }
    with Ranker(flagged_df, variants) as ranker, shuffles_of(spark) as shuffles:
        list(ranker.iterations())
    assert 0 < sum(n_rows for n_rows, _ in shuffles) < ranker.graph.size.n_edges / 4


def test_weight_aggregation_avoids_per_node_shuffle(spark):
    weighted_edges = checkpoints.materialize(
        make_random_graph(spark, 5_000, 4).selectExpr("*", "2 AS n")
    )
    variants = {"rank": RankOptions(weight="n")}
    with shuffles_of(spark) as shuffles, Ranker(
        weighted_edges.rows, variants
    ) as ranker:
        assert ranker.graph.size.n_nodes == 5_000
    assert sum(n_rows for n_rows, _ in shuffles) < 500


def test_partitioning_initial_ranks_avoids_per_node_shuffle(spark):
    with Ranker(
        make_random_graph(spark, 5_000, 1), {"rank": RankOptions(max_iter=1)}
    ) as ranker:
        first_run = ranker.run()
        with shuffles_of(spark) as shuffles:
            second_run = ranker.run()
    assert sum(n_rows for n_rows, _ in shuffles) < 500
    assert collect_by_key(second_run.deltas()) == pytest.approx(
        collect_by_key(first_run.deltas())
    )


def test_joining_ranks_to_follower_counts_avoids_per_node_shuffle(spark):
    ring_df = spark.range(5_000).selectExpr("id AS src", "(id + 1) % 5000 AS dst")
    bands_df = diagnostics.rank_by_follower_band(ring_df)
    with shuffles_of(spark) as shuffles:
        assert rows(bands_df) == [(1, 5_000, 5_000, 1.0, 1.0, 1.0)]
    assert sum(n_rows for n_rows, _ in shuffles) < 500


def test_compare_backlinks_labels_top_nodes_of_both_rankings(edges):
    pairs = (
        [(follower, 1) for follower in range(10, 14)]
        + [(1, 2), (2, 1)]
        + [(3, sink) for sink in range(20, 23)]
    )
    assert collect_by_key(linkrank.compare_backlinks(edges(pairs), k=2)) == {
        1: ("common", 1, 1),
        2: ("only_without", None, 2),
        3: ("only_with", 2, None),
    }


def test_dropped_nodes_match_brute_force(edges):
    pairs = (
        make_irregular_graph(4) + [(n, n + 1) for n in range(100, 106)] + [(106, 106)]
    )
    expected = []
    for backlinks in (False, True):
        vectors = brute_force.rank_vectors(pairs, backlinks, tolerance=0, max_iter=4)
        for node in sorted(brute_force.get_nodes(pairs)):
            unranked_iterations = [n for n in range(1, 5) if node not in vectors[n]]
            expected += [(backlinks, node, n) for n in unranked_iterations[:1]]
    assert rows(diagnostics.dropped_nodes(edges(pairs), max_iter=4)) == expected


def test_mass_balance_ends_with_zeros_when_no_ranked_nodes_remain(edges):
    balance_df = diagnostics.rank_mass_balance(edges(CHAIN), tolerance=0, max_iter=4)
    assert rows(balance_df.filter("NOT backlinks").drop("backlinks")) == [
        (0, 2, 2.0, 0.0),
        (1, 2, 2.0, 1.0),
        (2, 1, 1.0, 1.0),
        (3, 0, 0.0, 0.0),
    ]


def test_backlink_inherits_weight_of_original_edge(edges):
    ranks_df = centrality.weighted_rank(edges([(1, 3)] * 3 + [(2, 3), (2, None)]))
    assert collect_by_key(ranks_df) == pytest.approx({1: 0.7875, 2: 0.3625, 3: 1.85})


def test_warm_start_defaults_missing_ranks_to_one_and_ignores_unknown_nodes(
    edges, table
):
    prior_ranks_df = table([(1, 5.0), (77, 1000.0)], "node long, rank double")
    actual = collect_by_key(
        centrality.warm_start_rank(edges([(1, 2), (2, 1)]), prior_ranks_df)
    )
    assert actual == {1: (1.0, 1), 2: (pytest.approx(4.4), 1)}


def test_warm_start_checkpoint_is_compressed(spark):
    checkpoint_dir = Path(checkpoints.get_checkpoint_dir(spark).removeprefix("file:"))
    prior_ranks_df = spark.range(5_000).selectExpr("id AS node", "2d AS rank")
    with Ranker(make_random_graph(spark, 5_000, 1), {"rank": RankOptions()}) as ranker:
        existing_files = set(checkpoint_dir.rglob("part-*"))
        assert next(ranker.iterations(prior_ranks_df)).progress().total_rank == 10_000
        new_files = set(checkpoint_dir.rglob("part-*")) - existing_files
    assert 0 < sum(file.stat().st_size for file in new_files) < 5_000 * 16


def test_weekly_ranks_use_utc_midnight_cutoffs_across_multiple_batches(
    edges, table, monkeypatch
):
    monkeypatch.setattr(scenarios, "WEEKS_PER_LOOP", 2)
    minutes_per_week = 7 * 24 * 60
    events = [
        make_event(1, 3, 1, minutes_per_week - 0.001),
        make_event(2, 3, 1, minutes_per_week, "unfollow"),
        make_event(3, 3, 2, minutes_per_week),
        make_event(5, 3, 2, 5 * minutes_per_week, "unfollow"),
        make_event(4, 3, 2, 5 * minutes_per_week),
        make_event(6, 3, 2, 9 * minutes_per_week, "mute"),
    ]
    top_df = scenarios.weekly_top_ranks(
        edges([(1, 2), (2, 1)]), table(events, "follow_events"), k=1
    )
    assert rows(top_df) == [
        (date(2024, 3, 4), 1, 1, pytest.approx(1.85)),
        (date(2024, 3, 11), 1, 2, pytest.approx(1.85)),
        (date(2024, 4, 8), 1, 1, pytest.approx(1.0)),
    ]


def test_building_weekly_graphs_avoids_per_edge_shuffle(spark, table):
    edges_df = checkpoints.materialize(make_random_graph(spark, 500, 40)).rows
    events_df = table(
        [make_event(1, 3, 1, 0), make_event(2, 3, 1, 20_000, "unfollow")],
        "follow_events",
    )
    with shuffles_of(spark) as shuffles:
        top_df = scenarios.weekly_top_ranks(edges_df, events_df, k=1, max_iter=0)
    assert sum(n_rows for n_rows, _ in shuffles) < 500 * 40 / 4
    assert rows(top_df) == [
        (date(2024, 3, 4), 1, 0, 1.0),
        (date(2024, 3, 11), 1, 0, 1.0),
    ]


def test_spam_removal_recomputes_sinks(edges, table):
    reviews = [
        (1, 3, True, at_minute(0)),
        (2, 3, None, at_minute(9)),
        (3, 1, True, at_minute(0)),
        (4, 1, False, at_minute(0)),
    ]
    result_df = scenarios.spam_removal_impact(
        edges(CHAIN), table(reviews, "account_reviews")
    )
    assert collect_by_key(result_df) == {
        1: (False, None, 1.0),
        2: (False, pytest.approx(1.85), 1.0),
        3: (True, 1.0, None),
    }


def test_spam_join_shuffles_only_candidate_edges(spark, table, no_broadcasts):
    edges_df = checkpoints.materialize(make_random_graph(spark, 500, 40)).rows
    reviews_df = table(
        [(n, n, True, at_minute(0)) for n in range(5)], "account_reviews"
    )
    with shuffles_of(spark) as shuffles:
        result_df = scenarios.spam_removal_impact(edges_df, reviews_df, max_iter=0)
    assert sum(n_rows for n_rows, _ in shuffles) < 500 * 40 / 4
    assert collect_by_key(result_df) == {
        n: (n < 5, 1.0, None if n < 5 else 1.0) for n in range(500)
    }


def test_spam_prefilter_false_positives_keep_their_edges(edges, table, monkeypatch):
    monkeypatch.setattr(scenarios, "MAX_BROADCAST_ROWS", 1)
    pairs = make_irregular_graph(5)
    spam_nodes = {3, 8, *range(1000, 1060)}
    reviews_df = table(
        [(n, n, True, at_minute(0)) for n in spam_nodes], "account_reviews"
    )
    result_df = scenarios.spam_removal_impact(edges(pairs), reviews_df).select(
        "node", "rank_after"
    )
    expected = brute_force.rank_vectors(
        [pair for pair in pairs if spam_nodes.isdisjoint(pair)]
    )[-1]
    assert collect_by_key(result_df.dropna()) == pytest.approx(expected)
