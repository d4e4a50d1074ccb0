import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.operators import blocks
from linkrank.operators.blocks import Blocks, add_known, merge_min, tally
from linkrank.operators.edges import node_degrees
from linkrank.operators.graph import Graph
from linkrank.operators.tiles import distinct_pairs, packed_degrees, sum_by_edge
from linkrank.plans.packing import pack, unpack
from tests import brute_force
from tests.support import (
    collect_by_key,
    make_irregular_graph,
    rows,
    make_random_graph,
    shuffles_of,
)


@pytest.mark.parametrize(
    "matrix",
    [
        np.array([[0.1, np.nan], [-np.inf, 5e-324]]).T,
        np.eye(3, dtype=np.uint8),
        np.empty((4, 0)),
    ],
)
def test_pack_round_trip_is_lossless(matrix):
    np.testing.assert_array_equal(unpack(pa.scalar(pack(matrix))), matrix, strict=True)


@pytest.mark.parametrize("n_rows", [0, 1, 9, 3_001])
@pytest.mark.parametrize("kind", [np.int32, np.int64, np.float32, np.float64])
def test_pack_round_trip_is_bit_exact(n_rows, kind):
    shape = n_rows, 4 * np.dtype(kind).itemsize
    matrix = (
        np.random.default_rng(0).integers(256, size=shape, dtype=np.uint8).view(kind)
    )
    if kind is np.float64:
        matrix[np.isnan(matrix)] = matrix[::3, 0] = matrix[:, 1] = np.nan
        matrix[::5, 2] = -0.0
    actual = unpack(pa.scalar(pack(matrix)))
    assert (actual.shape, actual.dtype, actual.tobytes()) == (
        matrix.shape,
        kind,
        matrix.tobytes(),
    )


def test_pack_compresses_similar_and_missing_ranks():
    rng = np.random.default_rng(1)
    ranks = rng.exponential(size=10_000)
    baseline_size = len(pack(ranks[:, None]))
    similar = ranks * rng.uniform(0.99, 1.01, len(ranks))
    assert len(pack(np.column_stack([ranks, similar]))) < 1.9 * baseline_size
    sparse = np.where(
        rng.random(len(ranks)) < 0.5, rng.exponential(size=len(ranks)), np.nan
    )
    assert len(pack(np.column_stack([ranks, sparse]))) < 1.55 * baseline_size


def test_rows_are_aggregated_by_slot():
    slots = np.array([0, 1, 1, 1, 1, 1, 2, 2])
    values = np.array([[np.nan, 1, 2, np.nan, 3, 4, 0, np.nan]]).T
    np.testing.assert_array_equal(add_known(values, slots), [[np.nan], [10], [0]])
    values = np.array([[9, 5, 4, 3, 2, 1, 7, 8], [9, 2, 3, 4, 1, 5, 8, 7]]).T
    assert merge_min(values, slots).tolist() == [[9, 9], [1, 1], [7, 7]]


def test_tally_returns_one_row_per_slot_and_label():
    values = np.array([[7, 1], [-3, 2], [7, 4], [7, 8]])
    slots, totals = tally(values, np.array([0, 0, 0, 1]))
    assert sorted(zip(slots, totals.tolist())) == [
        (0, [-3, 2]),
        (0, [7, 5]),
        (1, [7, 8]),
    ]


@pytest.mark.parametrize("incomplete", [[], [(3, None), (None, None)]])
def test_packed_degrees_match_node_degrees(edges, monkeypatch, incomplete):
    monkeypatch.setattr("linkrank.operators.tiles.MIN_PACKED_EDGES", 0)
    monkeypatch.setattr("linkrank.operators.tiles.EDGES_AT_ONCE", 10)
    weights = {
        "some": F.expr("nullif(pmod(src, 3), 1)"),
        "half": F.expr("pmod(dst, 5) / 2"),
    }
    edges_df = edges(make_irregular_graph(41) + incomplete).withColumns(weights)
    actual, expected = (
        degree_fn(edges_df, list(weights))
        for degree_fn in (packed_degrees, node_degrees)
    )
    assert (actual.dtypes, rows(actual)) == (expected.dtypes, rows(expected))


def test_pack_deduplicates_rows_and_restores_them_exactly():
    rng = np.random.default_rng(0)
    distinct = np.vstack(
        [rng.random((200, 4)), [0.0, 1, np.nan, 2], [-0.0, 1, np.nan, 2]]
    )
    matrix = distinct[rng.integers(len(distinct), size=10_000)]
    packed = pack(matrix)
    assert len(packed) < 2 * len(matrix)
    assert unpack(pa.scalar(packed)).tobytes() == matrix.tobytes()


def test_sum_by_edge_matches_group_by_sum(edges, settings, monkeypatch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("linkrank.operators.tiles.EDGES_AT_ONCE", 10)
    edges_df = edges(make_irregular_graph(42) + make_irregular_graph(43)).selectExpr(
        "*", "src % 5 AS weight"
    )
    expected = edges_df.groupBy("src", "dst").sum("weight")
    assert rows(sum_by_edge(edges_df, 300)) == rows(expected)
    assert rows(sum_by_edge(edges([]), 0)) == []


def test_edge_indexing_does_not_shuffle_one_row_per_edge(spark):
    with Graph(make_random_graph(spark, 500, 40)) as graph, shuffles_of(
        spark
    ) as shuffles:
        with Blocks(graph, 8, backlinks=[F.lit(True)]):
            pass
    assert sum(n_rows for n_rows, _ in shuffles) < graph.size.n_edges / 4


def test_edge_indexing_does_not_shuffle_one_row_per_node(spark):
    with Graph(make_random_graph(spark, 5_000, 2)) as graph, shuffles_of(
        spark
    ) as shuffles:
        with Blocks(graph, 8, backlinks=[F.lit(True)]):
            pass
    assert sum(n_rows for n_rows, _ in shuffles) < graph.size.n_nodes / 4


def test_distinct_pairs_deduplicates_across_batches(edges, settings, monkeypatch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("linkrank.operators.tiles.EDGES_AT_ONCE", 10)
    pairs = (
        make_irregular_graph(42) + make_irregular_graph(43) + make_irregular_graph(42)
    )
    assert rows(distinct_pairs(edges(pairs))) == sorted(set(pairs))


def test_step_sends_values_along_every_edge_with_small_partitions(edges, monkeypatch):
    monkeypatch.setattr("linkrank.plans.adjacency.MIN_PARTITION_BYTES", 100)
    limits = {
        "MIN_PARTITION_BYTES": 40,
        "MAX_PARTITION_BYTES": 150,
        "HUB_EDGES_PER_ROW": 2,
    }
    for name, limit in (
        limits | {"MAX_HELD_BYTES": 300, "MAX_MERGED_BYTES": 20}
    ).items():
        monkeypatch.setattr(blocks, name, limit)

    def update(values, constants, positions, messages):
        totals = np.zeros(values.shape)
        totals[positions] = messages
        return totals, []

    pairs = make_irregular_graph(40)
    with Graph(edges(pairs)) as graph:
        with Blocks(graph, 8, backlinks=[F.expr("out_degree = 0")]) as layout:
            initial_state = layout.start(
                graph.nodes.selectExpr("node", "pmod(node, 97) AS value")
            )
            state = layout.step(
                initial_state.rows, lambda values, _: values, add_known, update
            )
            actual = layout.nodes_with(state.rows, ["total"]).select("node", "total")
    expected = dict.fromkeys(brute_force.get_nodes(pairs), 0)
    for src, dst in brute_force.with_backlinks(pairs):
        expected[dst] += src % 97
    assert collect_by_key(actual) == expected
