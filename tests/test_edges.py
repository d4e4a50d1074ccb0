from collections import Counter

import pytest
from pyspark.errors import PySparkException

import linkrank
from linkrank.operators.edges import neighbour_relations
from tests import brute_force
from tests.support import TOY_EDGES, collect_by_key, make_irregular_graph, rows

DIRTY_EDGES = [
    (1, 1),
    (1, 2),
    (1, 2),
    (2, 1),
    (3, 3),
    (2, 4),
    (4, None),
    (None, 7),
    (None, None),
]


def test_distinct_edges_removes_duplicates_and_keeps_self_loops(edges):
    clean_df = linkrank.distinct_edges(edges(DIRTY_EDGES))
    assert rows(clean_df) == [(1, 1), (1, 2), (2, 1), (2, 4), (3, 3)]
    assert rows(linkrank.distinct_edges(clean_df)) == rows(clean_df)


def test_distinct_edges_accepts_custom_id_columns(table):
    visits = table([(1, "x", 2), (1, "y", 2)], "fan int, note string, star int")
    actual = linkrank.distinct_edges(visits, "fan", "star")
    assert actual.dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert rows(actual) == [(1, 2)]


def test_strict_mode_fails_on_null_endpoint_despite_column_pruning(edges):
    strict_df = linkrank.distinct_edges(edges([(1, 2), (4, None)]), strict=True)
    with pytest.raises(PySparkException, match=r"null end: \(4, null\)"):
        strict_df.select("src").collect()


def test_strict_mode_is_not_bypassed_by_downstream_null_filter(spark, edges, tmp_path):
    edges([(1, 2), (4, None)]).write.parquet(str(tmp_path / "edges"))
    strict_df = linkrank.distinct_edges(
        spark.read.parquet(str(tmp_path / "edges")), strict=True
    )
    with pytest.raises(PySparkException, match="null end"):
        strict_df.filter("dst IS NOT NULL").count()


def test_edges_with_null_endpoint_do_not_affect_nodes_or_sinks(edges):
    clean_df = linkrank.distinct_edges(edges(DIRTY_EDGES))
    assert rows(linkrank.graph_nodes(clean_df)) == [(1,), (2,), (3,), (4,)]
    assert rows(linkrank.sink_nodes(clean_df)) == [(4,)]


def test_reversing_twice_restores_original_edges(edges):
    reversed_df = linkrank.reverse_edges(edges(TOY_EDGES))
    assert rows(reversed_df) == sorted(brute_force.reverse_edges(TOY_EDGES))
    assert rows(linkrank.reverse_edges(reversed_df)) == TOY_EDGES


def test_toy_graph_summary_backlinks_and_out_degrees(edges):
    toy_df = edges(TOY_EDGES)
    assert rows(linkrank.graph_summary(toy_df)) == [(5, 8, 3)]
    assert rows(linkrank.backlink_edges(toy_df)) == [(4, 2), (4, 3), (4, 5)]
    assert collect_by_key(linkrank.out_degrees(toy_df)) == {1: 2, 2: 1, 3: 3, 5: 2}


def test_empty_graph_summary_is_all_zeros(edges):
    assert rows(linkrank.graph_summary(edges([]))) == [(0, 0, 0)]


def test_add_backlinks_leaves_no_sinks_and_is_idempotent(edges, no_broadcasts):
    pairs = make_irregular_graph(1)
    backlinked = rows(linkrank.add_backlinks(edges(pairs)))
    assert backlinked == sorted(brute_force.with_backlinks(pairs))
    assert rows(linkrank.sink_nodes(edges(backlinked))) == []
    assert rows(linkrank.add_backlinks(edges(backlinked))) == backlinked


@pytest.mark.parametrize("backlinks", [True, False])
def test_transition_weights_sum_to_one_per_source(edges, backlinks):
    pairs = make_irregular_graph(2)
    weights = rows(linkrank.transition_weights(edges(pairs), backlinks))
    expected = sorted(brute_force.with_backlinks(pairs)) if backlinks else pairs
    assert [(src, dst) for src, dst, _ in weights] == expected
    totals = Counter()
    for src, _, weight in weights:
        totals[src] += weight
    assert totals == pytest.approx(dict.fromkeys(totals, 1.0))


def test_high_degree_sink_gets_all_backlinks(spark, no_broadcasts):
    star_graph = spark.range(1, 35_001).selectExpr("id AS src", "0L AS dst")
    backlinks = linkrank.transition_weights(star_graph, backlinks=True).filter(
        "src = 0"
    )
    totals = backlinks.selectExpr("count(*)", "count(DISTINCT dst)", "sum(weight)")
    assert tuple(totals.first()) == pytest.approx((35_000, 35_000, 1.0))


def test_neighbour_relations_flag_both_directions_and_list_self_loops_once(edges):
    assert rows(
        neighbour_relations(edges([(1, 1), (1, 2), (2, 1), (3, 2), (3, 2)]))
    ) == [
        (1, 1, True, True),
        (1, 2, True, True),
        (2, 1, True, True),
        (2, 3, False, True),
        (3, 2, True, False),
    ]
