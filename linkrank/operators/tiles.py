"""Edges as packed pairs of node indices, with a *tile* per source block and destination lane.

Each edge is shuffled to the block of each endpoint to look up that node's index, and then to its
tile. All three shuffles use sorted, compressed payloads (the ``parcel`` column), which are much
smaller than the equivalent rows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linkrank.functions.numbers import any_of, null_to_zero
from linkrank.operators.edges import EDGE_COLUMNS, node_degrees
from linkrank.operators.graph import Graph
from linkrank.plans.adjacency import estimate_num_partitions
from linkrank.plans.checkpoints import Saved, materialize
from linkrank.plans.packing import (
    pack,
    pack_sorted,
    ship_library,
    unpack,
    unpack_sorted,
)
from linkrank.plans.sessions import keeping_rdd_session

# A node index holds the block ID in its high bits and the position in that block in these low bits.
POSITION_BITS = 32

# Number of edges to buffer before sorting and packing them.
EDGES_AT_ONCE = 1_000_000

# Target size, in tiles, of a group of edges whose node indices are looked up together.
TILES_PER_GROUP = 4

# Below this edge count, row-based aggregation is faster and the nodes are not worth compressing.
MIN_PACKED_EDGES = 10_000

_PACKED_BLOCK_SCHEMA = "group long, parcel array<binary>"


class PackedGraph(Graph):
    """A graph with integer node IDs whose degrees are computed by :func:`packed_degrees`."""

    def _measure(self, weights: Sequence[str], metrics: dict[str, Column]) -> Saved:
        if self.edges.count() < MIN_PACKED_EDGES:
            return super()._measure(weights, metrics)
        return materialize(packed_degrees(self.edges, weights), **metrics)


def packed_degrees(edges: DataFrame, weights: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`node_degrees` for cached edges, shuffling partial sums as packed doubles."""
    spark = edges.sparkSession
    row_based_degrees = node_degrees(edges, weights)
    n_edges, n_non_null = edges.selectExpr("count(*)", "count(src, dst)").first()
    if n_non_null < n_edges:
        return row_based_degrees
    ship_library(spark)
    salt_counts = np.array(
        [2 * estimate_num_partitions(spark, 2 * n_edges, n_edges // 2)]
    )
    weight_exprs = (
        weight.cast("double") for weight in (F.lit(1), *map(F.col, weights))
    )
    edges = edges.select(
        *(F.col(endpoint).cast("long") for endpoint in EDGE_COLUMNS),
        *(weight.alias(f"weight_{i}") for i, weight in enumerate(weight_exprs)),
    )
    sum_cols = row_based_degrees.columns[1:]
    with keeping_rdd_session():
        totals = (
            edges.mapInArrow(
                partial(_pack_partial_node_sums, salt_counts, EDGES_AT_ONCE),
                _PACKED_BLOCK_SCHEMA,
            )
            .groupBy("group")
            .applyInArrow(
                lambda packed: _merge_node_sums(packed, sum_cols),
                ", ".join(["node long", *(f"`{name}` double" for name in sum_cols)]),
            )
        )
    totals = totals.withColumns(
        {name: null_to_zero(name) for name in ("in_degree", "out_degree")}
    )
    return totals.select(
        *(F.col(field.name).cast(field.dataType) for field in row_based_degrees.schema)
    )


def sum_by_edge(pairs: DataFrame, max_rows: int) -> DataFrame:
    """Group by ``(src, dst)`` and sum every other column, shuffling the rows in packed form.

    All columns must be non-null integers. ``max_rows`` is only used to size the aggregation groups.
    """
    spark = pairs.sparkSession
    column_names = [*EDGE_COLUMNS, *pairs.drop(*EDGE_COLUMNS).columns]
    ship_library(spark)
    n_partitions = estimate_num_partitions(spark, max_rows, max_rows // TILES_PER_GROUP)
    salt_counts = np.array([TILES_PER_GROUP * n_partitions])
    pairs = pairs.select(*(F.col(name).cast("long") for name in column_names))
    with keeping_rdd_session():
        totals = (
            pairs.mapInArrow(
                partial(_pack_partial_edge_sums, salt_counts, EDGES_AT_ONCE),
                _PACKED_BLOCK_SCHEMA,
            )
            .repartition(n_partitions, "group")
            .groupBy("group")
            .applyInArrow(
                lambda packed: _merge_edge_sums(packed, column_names),
                ", ".join(f"`{name}` long" for name in column_names),
            )
        )
    return totals.toDF(*column_names)


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``(src, dst)`` rows. Both columns must be non-null longs.

    Triggers a count, and uses a packed shuffle for large inputs. Unpacking is expensive, so cache
    the result if it is read more than once.
    """
    n_rows = pairs.count()
    return sum_by_edge(pairs, n_rows) if n_rows > EDGES_AT_ONCE else pairs.distinct()


def pack_node_blocks(nodes: DataFrame, block: Column) -> GroupedData:
    """Group nodes by ``block``, serialized as compressed Arrow tables in a ``bundle`` column."""
    nodes = nodes.withColumn("its block", block)
    schema = f"block {dict(nodes.dtypes)['its block']}, bundle binary"
    with keeping_rdd_session():
        packed_nodes = nodes.mapInArrow(
            partial(_pack_node_batches, EDGES_AT_ONCE), schema
        )
    return packed_nodes.groupBy("block")


def unpack_node_block(packed_nodes: pa.Table) -> pa.Table:
    """Deserialize one group from :func:`pack_node_blocks` into a table sorted by node."""
    tables = (
        pa.ipc.open_stream(payload.as_py()).read_all()
        for payload in packed_nodes["bundle"]
    )
    return pa.concat_tables(tables).sort_by("node")


def get_block_id(node_col: str, n_blocks: int) -> Column:
    """Return the ID of the block that a node is hash-partitioned into."""
    return F.pmod(F.xxhash64(F.col(node_col).cast("long")), F.lit(n_blocks)).cast("int")


def build_edge_tiles(
    graph: Graph,
    edge_counts: np.ndarray,
    n_lanes: int,
    edges_per_tile: int,
    weights: Sequence[Column],
    backlinks: Sequence[Column],
) -> DataFrame:
    """Build ``(block, lane, sources, targets, weights)`` tiles. Skewed blocks get extra tiles."""
    (in_counts, out_counts, backlink_counts), n_blocks = (
        edge_counts,
        edge_counts.shape[1],
    )
    dst_salt_counts, src_salt_counts = (
        n // (TILES_PER_GROUP * edges_per_tile) + 1 for n in (in_counts, out_counts)
    )
    tiles_per_lane = (out_counts + backlink_counts) // (n_lanes * edges_per_tile) + 1

    edges = graph.edges.dropna(subset=["src", "dst"]).select(
        *(F.col(endpoint).cast("long") for endpoint in ("dst", "src")),
        *(
            get_block_id(endpoint, n_blocks).alias(f"{endpoint}_block")
            for endpoint in ("dst", "src")
        ),
        *(
            weight.cast("double").alias(f"weight_{i}")
            for i, weight in enumerate(weights)
        ),
    )
    backlink_flags = [
        flag.eqNullSafe(True).alias(f"back_{i}") for i, flag in enumerate(backlinks)
    ]
    target_nodes = _replicate_nodes(graph.nodes, dst_salt_counts, *backlink_flags)
    source_nodes = _replicate_nodes(graph.nodes, src_salt_counts)
    with keeping_rdd_session():
        return (
            edges.mapInArrow(
                partial(_route_to_target_blocks, dst_salt_counts, EDGES_AT_ONCE),
                _PACKED_BLOCK_SCHEMA,
            )
            .groupBy("group")
            .cogroup(target_nodes)
            .applyInArrow(
                lambda packed, nodes: _route_to_source_blocks(
                    packed, nodes, src_salt_counts
                ),
                _PACKED_BLOCK_SCHEMA,
            )
            .groupBy("group")
            .cogroup(source_nodes)
            .applyInArrow(
                lambda packed, nodes: _route_to_tiles(
                    packed, nodes, tiles_per_lane, n_lanes
                ),
                _PACKED_BLOCK_SCHEMA,
            )
            .groupBy("group")
            .applyInArrow(
                lambda packed: _build_tile(packed, n_blocks, n_lanes),
                "block int, lane int, sources binary, targets binary, weights binary",
            )
        )


def count_block_edges(
    graph: Graph, n_blocks: int, edge_threshold: int, backlinks: Sequence[Column]
) -> np.ndarray:
    """Count the incoming, outgoing and backlink edges of each block.

    Skips the aggregation and returns zeros if the graph has at most ``edge_threshold`` edges.
    """
    edge_counts = np.zeros((3, n_blocks), np.int64)
    if graph.size.n_edges > edge_threshold:
        backlink_degree = F.when(
            any_of([F.lit(False), *backlinks]), F.col("in_degree")
        ).otherwise(0)
        totals = F.sum("in_degree"), F.sum("out_degree"), F.sum(backlink_degree)
        by_block = graph.degrees.groupBy(get_block_id("node", n_blocks))
        for block, *counts in by_block.agg(*totals).collect():
            edge_counts[:, block] = counts
    return edge_counts


def explode_salted_groups(block: Column, pieces: np.ndarray) -> Column:
    """Explode a row into each salted ``group`` of its block. ``pieces`` is the salt count per block."""
    last_group = (
        F.expr(f"array({', '.join(f'{n - 1}L' for n in pieces)})")[block] * len(pieces)
        + block
    )
    return F.explode(
        F.sequence(block.cast("long"), last_group, F.lit(len(pieces)))
    ).alias("group")


def assign_salted_groups(
    blocks: np.ndarray | int, ids: np.ndarray, pieces: np.ndarray
) -> np.ndarray:
    """Return each ID's salted ``group``. IDs are hashed first because they may share a divisor."""
    hashes = (ids * 0x2545F4914F6CDD1D) >> 32
    return hashes % pieces[blocks] * len(pieces) + blocks


def _replicate_nodes(
    nodes: DataFrame, pieces: np.ndarray, *flags: Column
) -> GroupedData:
    """Replicate each node to every salt of its block, packed as ``(group, block, node, *flags)``."""
    block = get_block_id("node", len(pieces))
    node = F.col("node").cast("long")
    columns = (
        explode_salted_groups(block, pieces),
        block.alias("block"),
        node.alias("node"),
        *flags,
    )
    return pack_node_blocks(
        nodes.dropna(subset="node").select(*columns), F.col("group")
    )


def _pack_partial_node_sums(
    pieces: np.ndarray, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches, at_once):
        for endpoint, other_endpoint in (EDGE_COLUMNS, EDGE_COLUMNS[::-1]):
            ids, *sums = (
                column.to_numpy()
                for column in _sum_by_keys(edges.drop_columns(other_endpoint), endpoint)
            )
            is_incoming = np.full((len(ids), 1), endpoint == "dst")
            sums = np.column_stack(sums)
            yield from _pack_groups(
                assign_salted_groups(0, ids, pieces), ids, is_incoming, sums
            ).to_batches()


def _merge_node_sums(packed: pa.Table, sum_cols: list[str]) -> pa.Table:
    ids, is_incoming, sums = _unpack_groups(packed)
    direction_masks = is_incoming.ravel(), ~is_incoming.ravel()
    columns = [
        pa.array(values, mask=np.isnan(values) | ~mask)
        for values in sums.T
        for mask in direction_masks
    ]
    return pa.table(
        _sum_by_keys(pa.table([ids, *columns], ["node", *sum_cols]), "node"),
        ["node", *sum_cols],
    )


def _pack_partial_edge_sums(
    pieces: np.ndarray, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _coalesce_batches(batches, at_once):
        src, dst, *sums = (
            column.to_numpy() for column in _sum_by_keys(pairs, *EDGE_COLUMNS)
        )
        # Hash both endpoints so that a high-degree node's edges are spread across groups.
        groups = assign_salted_groups(0, src * 1_000_003 + dst, pieces)
        yield from _pack_groups(groups, src, np.column_stack([dst, *sums])).to_batches()


def _merge_edge_sums(packed: pa.Table, column_names: list[str]) -> pa.Table:
    src, dst_and_sums = _unpack_groups(packed)
    totals = pa.table(
        _sum_by_keys(pa.table([src, *dst_and_sums.T], column_names), *EDGE_COLUMNS),
        column_names,
    )
    return totals.sort_by("src")


def _sum_by_keys(table: pa.Table, *keys: str) -> list[pa.ChunkedArray]:
    """Group by ``keys`` and return the key columns, followed by the sum of each other column."""
    value_cols = [name for name in table.column_names if name not in keys]
    sums = table.group_by(list(keys), use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return [*(sums[key] for key in keys), *(sums[f"{name}_sum"] for name in value_cols)]


def _pack_node_batches(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for nodes in _coalesce_batches(batches, at_once):
        blocks = nodes["its block"].to_numpy()
        ids = nodes["node"].to_numpy()
        nodes = nodes.drop_columns("its block").combine_chunks()
        for indices in _iter_group_indices(blocks, ids):
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, nodes.schema, options=options) as writer:
                writer.write(nodes.take(indices))
            columns = [blocks[indices[:1]], [stream.getvalue().to_pybytes()]]
            yield pa.record_batch(columns, ["block", "bundle"])


def _route_to_target_blocks(
    pieces: np.ndarray, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches, at_once):
        dst, src, dst_block, src_block, *weights = (
            column.to_numpy() for column in edges.columns
        )
        weights = np.array(weights, float).reshape(len(weights), len(edges)).T
        groups = assign_salted_groups(dst_block, src, pieces)
        yield from _pack_groups(
            groups, dst, src[:, None], src_block[:, None], weights
        ).to_batches()


def _route_to_source_blocks(
    packed_edges: pa.Table, packed_nodes: pa.Table, pieces: np.ndarray
) -> pa.Table:
    if not len(packed_edges):
        return _pack_groups(*np.empty((2, 0), np.int64))
    dst, src, src_block, weights = _unpack_groups(packed_edges)
    dst, backlink_flags = _lookup_node_indices(dst, packed_nodes)
    groups = assign_salted_groups(src_block.ravel(), dst, pieces)
    return _pack_groups(groups, src.ravel(), dst[:, None], backlink_flags, weights)


def _route_to_tiles(
    packed_edges: pa.Table, packed_nodes: pa.Table, pieces: np.ndarray, n_lanes: int
) -> pa.Table:
    if not len(packed_edges):
        return _pack_groups(*np.empty((2, 0), np.int64))

    def pack_by_tile(
        sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> pa.Table:
        lanes = (targets >> POSITION_BITS) % n_lanes
        tile_ids = (
            assign_salted_groups(sources >> POSITION_BITS, targets, pieces) * n_lanes
            + lanes
        )
        return _pack_groups(
            tile_ids, targets, sources.astype(np.int32)[:, None], weights
        )

    src, dst, backlink_flags, weights = _unpack_groups(packed_edges)
    src = _lookup_node_indices(src, packed_nodes)[0]
    dst = dst.ravel()
    has_backlink = backlink_flags.any(axis=1)
    backlink_weights = weights[has_backlink]
    if backlink_weights.size:
        backlink_weights[~backlink_flags[has_backlink, : backlink_weights.shape[1]]] = (
            np.nan
        )
    return pa.concat_tables(
        [
            pack_by_tile(src, dst, weights),
            pack_by_tile(dst[has_backlink], src[has_backlink], backlink_weights),
        ]
    )


def _build_tile(packed_edges: pa.Table, n_blocks: int, n_lanes: int) -> pa.Table:
    targets, sources, weights = _unpack_groups(packed_edges)
    order = np.argsort(targets, kind="stable")
    group, lane = divmod(packed_edges["group"][0].as_py(), n_lanes)
    columns = {
        "block": pa.array([group % n_blocks], pa.int32()),
        "lane": pa.array([lane], pa.int32()),
        "sources": [pack(sources[order])],
        "targets": [pack_sorted(targets[order])],
        "weights": [pack(weights[order])],
    }
    return pa.table(columns)


def _lookup_node_indices(
    ids: np.ndarray, packed_nodes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node index and flags for each ID, given all nodes of its block."""
    nodes = unpack_node_block(packed_nodes)
    _, block, sorted_ids, *flags = (column.to_numpy() for column in nodes.columns)
    positions = np.searchsorted(sorted_ids, ids)
    flags = np.array(flags, bool).reshape(len(flags), len(nodes)).T
    return (int(block[0]) << POSITION_BITS) + positions, flags[positions]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _pack_groups(
    groups: np.ndarray, keys: np.ndarray, *matrices: np.ndarray
) -> pa.Table:
    """Pack each group into one row containing its sorted keys and the matching matrix rows."""
    first_indices, payloads = [], []
    for indices in _iter_group_indices(groups, keys):
        first_indices.append(indices[0])
        payloads.append(
            [
                pack_sorted(keys[indices]),
                *(pack(matrix[indices]) for matrix in matrices),
            ]
        )
    payloads = pa.array(payloads, pa.list_(pa.binary()))
    return pa.table({"group": groups[first_indices], "parcel": payloads})


def _iter_group_indices(groups: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each group, sorted by key."""
    order = np.argsort(groups)
    group_starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    return (
        indices[np.argsort(keys[indices])]
        for indices in np.split(order, group_starts)[1:]
    )


def _unpack_groups(packed: pa.Table) -> list[np.ndarray]:
    keys, *matrices = zip(*(payload.values for payload in packed["parcel"]))
    unpacked = [map(unpack_sorted, keys), *(map(unpack, chunks) for chunks in matrices)]
    return [np.concatenate(list(chunks)) for chunks in unpacked]
