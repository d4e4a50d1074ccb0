"""Block-packed node values for iterative algorithms that send a message along every edge.

With one row per node, the node ids would be shuffled with the values in every iteration. Here the
nodes are indexed once, and each row stores a whole block of values as a matrix. A block's outgoing
edges are cached and co-partitioned with it as index pairs, so only the values are shuffled and
checkpointed.

A node receives one merged message from each partition that contains any of its followers, so the
partition count is as low as the size limit allows. To use all cores and to distribute the edges of
a hub, several tasks read each partition, each handling one *lane* (a subset of destination blocks).

Sums do not require buffering edges. If the running totals for all nodes of a lane fit in one task,
that task reads half of the partitions sequentially, and a node receives at most two messages.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.tiles import (
    POSITION_BITS,
    TILES_PER_GROUP,
    count_block_edges,
    get_block_id,
    pack_node_blocks,
    build_edge_tiles,
    explode_salted_groups,
    assign_salted_groups,
    unpack_node_block,
)
from linkrank.plans.adjacency import (
    MAX_PARTITION_BYTES,
    MIN_PARTITION_BYTES,
    estimate_num_partitions,
)
from linkrank.plans.checkpoints import LocalCheckpoint, Saved, checkpoint
from linkrank.plans.packing import (
    pack,
    pack_sorted,
    ship_library,
    unpack,
    unpack_sorted,
)
from linkrank.plans.sessions import (
    bind_to_session,
    keeping_rdd_session,
    with_fixed_partitions,
)

BLOCKS_PER_PARTITION = 32
HUB_EDGES_PER_ROW = 1_000_000

# Per-task limits: the buffer size that triggers a flush, and the bytes of values merged per chunk.
MAX_HELD_BYTES = 320_000_000
MAX_MERGED_BYTES = 16_000_000

# Every lane reads all values, so cap the lanes created just to fit running totals in memory.
MAX_AGGREGATION_LANES = 8
AGGREGATION_TASKS_PER_LANE = 2

_MESSAGE_SCHEMA = "block int, positions binary, sent binary"

# Reduces matrix rows with the same slot (group index) to one row. Slots ascend from 0 without gaps.
# A merge function that can produce several rows per slot returns (slots, rows) instead.
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray | tuple[np.ndarray, np.ndarray]]


def add_known(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Sum values per slot, treating NaN like SQL null: it is skipped, and an all-NaN sum is NaN."""
    totals = np.full((slots[-1] + 1, values.shape[1]), np.nan)
    for total, column in zip(totals.T, values.T):
        is_valid = ~np.isnan(column)
        valid_slots = slots[is_valid]
        total[valid_slots] = np.bincount(valid_slots, column[is_valid])[valid_slots]
    return totals


def merge_min(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the element-wise minimum per slot, using an in-place tree reduction for wide rows."""
    starts = np.flatnonzero(np.diff(slots, prepend=-1))
    offsets = np.arange(len(slots)) - starts[slots]
    pending, stride = np.flatnonzero(offsets), 1
    while len(pending):
        is_active = offsets[pending] & stride > 0
        active = pending[is_active]
        values[active - stride] = np.minimum(values[active - stride], values[active])
        pending, stride = pending[~is_active], 2 * stride
    return values[starts]


def tally(values: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by slot and label (the first column), summing the last column."""
    labels = pa.array(values[:, 0]).dictionary_encode()
    keys = slots * len(labels.dictionary) + labels.indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    rows = values.take(order[starts], axis=0)
    rows[:, -1] = np.add.reduceat(values[order, -1], starts)
    return slots[starts], rows


def weighted(sent: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply the values by their edge weights in place, if the edges are weighted."""
    return np.multiply(sent, weights, out=sent) if weights.size else sent


def to_long_matrix(rows: pa.Table) -> np.ndarray:
    """Convert all columns, including the node id, to a matrix of longs."""
    return np.array([column.to_numpy() for column in rows.columns], np.int64).T


def unpack_long_rows(
    state: DataFrame, names: Sequence[str], packed: str = "values"
) -> DataFrame:
    """Unpack the ``packed`` matrices of longs into rows, with ``names`` for the leading columns."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in batch[packed]:
                yield pa.record_batch(dict(zip(names, unpack(values).T)))

    with keeping_rdd_session():
        rows = state.select(packed).mapInArrow(
            unpack_batches, ", ".join(f"{n} long" for n in names)
        )
    return rows.toDF(*names)


def as_matrix(rows: pa.Table) -> np.ndarray:
    """Convert all columns except the first to a matrix of doubles, mapping null to NaN."""
    columns = [column.to_numpy() for column in rows.columns[1:]]
    return np.array(columns, float).reshape(len(columns), len(rows)).T


def _to_double_columns(values: np.ndarray, n_nodes: int) -> list[pa.Array]:
    return [pa.array(column, from_pandas=True) for column in values.T]


class Blocks:
    """A block-partitioned graph for message passing with packed values. Use as a context manager.

    Releases the graph's cached edges, since it stores its own tiled copy.

    Args:
        graph: the input graph.
        value_bytes: the size of one node's values, in bytes.
        constants: numeric columns of ``graph.nodes`` that are available in every step.
        weights: edge columns, one per value, that multiply the value sent along each edge.
        backlinks: predicates on ``graph.nodes``. Edges into a node that matches any of them are
            also added in reverse. The leading predicates correspond to ``weights``: each weight
            applies to a backlink only where its own predicate is true.
        summed: whether all values will be merged by :func:`add_known`.
    """

    def __init__(
        self,
        graph: Graph,
        value_bytes: int,
        constants: Sequence[Column] = (),
        weights: Sequence[Column | str] = (),
        backlinks: Sequence[Column] = (),
        summed: bool = False,
    ):
        spark = graph.nodes.sparkSession
        state_bytes = graph.size.n_nodes * value_bytes
        ship_library(spark)
        self._graph = graph
        self._partitions = max(math.ceil(state_bytes / MAX_PARTITION_BYTES), 2)
        self._row_partitions = estimate_num_partitions(
            spark, graph.size.n_nodes, graph.size.n_nodes
        )
        max_blocks = state_bytes // MIN_PARTITION_BYTES + 2
        self._n_blocks = min(BLOCKS_PER_PARTITION * self._partitions, max_blocks)
        self._block = get_block_id("node", self._n_blocks)

        n_links = graph.size.n_edges + (graph.size.n_backlinks if backlinks else 0)
        link_bytes = 8 * (1 + len(weights))
        n_tasks = estimate_num_partitions(spark, n_links, value_bytes=link_bytes)
        n_lanes = math.ceil(n_tasks / self._partitions)
        lanes_for_cores = math.ceil(
            min(n_tasks, spark.sparkContext.defaultParallelism)
            / AGGREGATION_TASKS_PER_LANE
        )
        lanes_for_memory = math.ceil(state_bytes / MAX_HELD_BYTES)
        self._keeps_totals = summed and lanes_for_memory <= max(
            lanes_for_cores, MAX_AGGREGATION_LANES
        )
        n_lanes = min(
            max(lanes_for_cores, lanes_for_memory) if self._keeps_totals else n_lanes,
            self._n_blocks,
        )
        weights = [
            F.col(weight) if isinstance(weight, str) else weight for weight in weights
        ]
        edge_counts = count_block_edges(
            graph, self._n_blocks, HUB_EDGES_PER_ROW, backlinks
        )
        self._inbox_pieces = (
            edge_counts[:2].sum(axis=0) // (TILES_PER_GROUP * HUB_EDGES_PER_ROW) + 1
        )
        tiles = build_edge_tiles(
            graph, edge_counts, n_lanes, HUB_EDGES_PER_ROW, weights, backlinks
        )
        self._edges = checkpoint(
            tiles, estimate_num_partitions(spark, n_links, graph.size.n_nodes)
        )
        graph.release_edges()

        constant_cols = (
            value.alias(f"constant_{index}") for index, value in enumerate(constants)
        )
        self._constants = self.start(graph.nodes.select("node", *constant_cols))
        self._constant_rows = self._constants.rows.toDF("block", "constants")
        self._caches = [
            with_fixed_partitions(self._placed(edges), self._partitions)
            .drop("lane")
            .persist()
            for edges in (
                self._edges.rows.where(f"lane = {lane}") for lane in range(n_lanes)
            )
        ]
        self._lanes = [bind_to_session(cache, spark) for cache in self._caches]

    def start(
        self,
        nodes: DataFrame,
        init_values: Callable[[pa.Table], np.ndarray] = as_matrix,
    ) -> Saved:
        """Build the initial state by applying ``init_values`` to each block of nodes.

        ``nodes(node, ...)`` must contain every node of the graph.
        """

        def init_block(packed_nodes: pa.Table) -> pa.Table:
            values = init_values(unpack_node_block(packed_nodes))
            return pa.table(
                {"block": packed_nodes["block"][:1], "values": [pack(values)]}
            )

        by_block = pack_node_blocks(nodes, self._block)
        with keeping_rdd_session():
            blocks = by_block.applyInArrow(init_block, "block int, values binary")
        return self._save(self._placed(blocks), self._row_partitions)

    def send(
        self,
        state: DataFrame,
        share: Callable,
        merge: MergeFn,
        carry: Callable = weighted,
    ) -> DataFrame:
        """Send ``share(values, constants)`` along every edge, returning ``(block, positions, sent)``.

        If only some nodes are active, ``share`` returns ``(active_mask, values)`` instead.
        ``carry(sent, weights)`` computes the value delivered over each edge.
        """
        senders = state.select("block", "values").join(
            self._constant_rows.hint("merge"), "block"
        )
        senders = senders.hint("merge")
        joined = (lane.join(senders, "block").drop("block") for lane in self._lanes)
        send_fn = partial(
            _send_messages, share, carry, merge, MAX_HELD_BYTES, MAX_MERGED_BYTES
        )
        if self._keeps_totals and merge is add_known:
            joined = (lane.coalesce(AGGREGATION_TASKS_PER_LANE) for lane in joined)
            send_fn = partial(_send_totals, share, carry)
        with keeping_rdd_session():
            return reduce(DataFrame.union, joined).mapInArrow(send_fn, _MESSAGE_SCHEMA)

    def sift(
        self, state: DataFrame, share: Callable, carry: Callable, keep: Callable
    ) -> DataFrame:
        """Like :meth:`send`, but apply ``keep`` to the fully aggregated :func:`tally` of each label.

        A hub receives too many labels for one task, so ``keep(values, positions, tallies)`` may see
        only a subset per call. It must return ascending positions and one row for each.
        """

        def filter_tallies(inbox: pa.Table, block: pa.Table) -> pa.Table:
            if not len(inbox):
                return inbox.set_column(0, "block", block["its block"][:0])
            block_values = unpack(block["own"][0])
            positions, selected = keep(
                block_values,
                *_decode_messages(*map(list, inbox.columns[1:]), block_values, tally),
            )
            columns = block["its block"], [pack_sorted(positions)], [pack(selected)]
            return pa.table(list(columns), ["block", "positions", "sent"])

        def group_by_salted_key(rows: DataFrame) -> GroupedData:
            return rows.repartition(self._row_partitions, "group").groupBy("group")

        messages = self.send(state, share, tally, carry)
        salt_counts = self._inbox_pieces
        salted_state = state.select(
            explode_salted_groups(F.col("block"), salt_counts), "block", "values"
        )
        inbox = messages.selectExpr("bigint(block) AS group", "positions", "sent")
        with keeping_rdd_session():
            if salt_counts.max() > 1:
                inbox = inbox.mapInArrow(
                    partial(_split_skewed_by_label, salt_counts), inbox.schema
                )
            cogrouped = group_by_salted_key(inbox).cogroup(
                group_by_salted_key(salted_state.toDF("group", "its block", "own"))
            )
            return cogrouped.applyInArrow(filter_tallies, _MESSAGE_SCHEMA)

    def step(
        self,
        state: DataFrame,
        share: Callable,
        merge: MergeFn,
        update: Callable,
        carry: Callable = weighted,
        save: Callable = checkpoint,
        **metrics: Column,
    ) -> Saved | LocalCheckpoint:
        """Run one superstep: send and merge messages, update each block, and ``save`` the result.

        ``update(values, constants, positions, received)`` gets one row of ``received`` for each
        position that received a message. It returns the block's new values and a list of
        statistics, exposed as the ``figures`` column for ``metrics`` to aggregate.
        """
        sent = self.send(state, share, merge, carry)
        return self.deliver(state, sent, merge, update, save, **metrics)

    def deliver(
        self,
        state: DataFrame,
        sent: DataFrame,
        merge: MergeFn,
        update: Callable,
        save: Callable = checkpoint,
        **metrics: Column,
    ) -> Saved | LocalCheckpoint:
        """Run the receive phase of :meth:`step`: merge messages, then update and save the state."""

        def update_block(*columns: pa.Array) -> pa.Scalar:
            (values,), (constants,), *inbox = (
                [x for x in column if x.is_valid] for column in columns
            )
            block_values = unpack(values)
            new_values, stats = update(
                block_values,
                unpack(constants),
                *_decode_messages(*inbox, block_values, merge),
            )
            result_type = pa.struct(
                {"values": pa.binary(), "figures": pa.list_(pa.float64())}
            )
            return pa.scalar(
                {"values": pack(new_values), "figures": list(map(float, stats))},
                result_type,
            )

        messages = sent.repartition(self._partitions, "block")
        # The union preserves the partitioning these inputs share, so only the messages are shuffled.
        inputs = state.select("block", "values"), self._constant_rows, messages
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), inputs
        )
        with keeping_rdd_session():
            update_udf = F.arrow_udf(
                update_block, "values binary, figures array<double>"
            )
            result = update_udf("values", "constants", "positions", "sent").alias(
                "result"
            )
        rows = combined.groupBy("block").agg(result).select("block", "result.*")
        return self._save(rows, self._partitions, save, **metrics)

    def secure(self, state: DataFrame) -> Saved:
        """Checkpoint state that so far has only a local checkpoint."""
        return self._save(state, self._partitions)

    def nodes_with(
        self,
        state: DataFrame,
        names: Sequence[str] | dict[str, str],
        build_columns: Callable[
            [np.ndarray, int], Sequence[pa.Array]
        ] = _to_double_columns,
    ) -> DataFrame:
        """Return ``graph.nodes`` with the leading values added as ``names``, mapping NaN to null.

        For non-double columns, ``names`` maps each name to its type and
        ``build_columns(values, n_nodes)`` builds the arrays. The result stays readable as long as
        the state does.
        """

        def append_value_columns(packed_nodes: pa.Table, block: pa.Table) -> pa.Table:
            rows = unpack_node_block(packed_nodes)
            for name, column in zip(
                names, build_columns(unpack(block["values"][0]), len(rows))
            ):
                rows = rows.append_column(name, column)
            return rows

        nodes = self._graph.nodes
        dtypes = names if isinstance(names, dict) else dict.fromkeys(names, "double")
        schema = nodes.withColumns(
            {name: F.lit(None).cast(dtypes[name]) for name in names}
        ).schema
        values = state.select("block", "values").groupBy("block")
        blocks = pack_node_blocks(nodes, self._block).cogroup(values)
        with keeping_rdd_session():
            # Spark cannot self-join this output unless its columns are re-aliased.
            return blocks.applyInArrow(append_value_columns, schema).toDF(*schema.names)

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info) -> None:
        for cache in self._caches:
            cache.unpersist()
        self._edges.discard()
        self._constants.discard()

    @staticmethod
    def _save(
        blocks: DataFrame,
        n_partitions: int,
        save: Callable = checkpoint,
        /,
        **metrics: Column,
    ) -> Saved | LocalCheckpoint:
        # The optimizer removes same-name aliases, which makes the checkpoint lose track of its
        # partitioning column. Renaming the column preserves the partitioning metadata.
        partition_key = f"block_{uuid.uuid4().hex}"
        renamed = with_fixed_partitions(blocks, n_partitions).withColumnRenamed(
            "block", partition_key
        )
        saved = save(renamed, **metrics)
        rows = saved.rows.withColumnRenamed(partition_key, "block")
        return replace(saved, rows=bind_to_session(rows, blocks.sparkSession))

    def _placed(self, blocks: DataFrame) -> DataFrame:
        return blocks.repartition(self._partitions, "block").sortWithinPartitions(
            "block"
        )


def _send_messages(
    share: Callable,
    carry: Callable,
    merge: MergeFn,
    max_held: int,
    max_merged: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffers = ([], [], [], [])
    n_bytes = 0
    n_senders = 0
    for batch in batches:
        for sources, targets, weights, values, constants in zip(*batch.columns):
            payloads = share(unpack(values), unpack(constants))
            senders = unpack(sources).ravel()
            active_edges = slice(None)
            if isinstance(payloads, tuple):
                is_active, payloads = payloads
                if not len(active_edges := np.flatnonzero(is_active[senders])):
                    continue
            senders = senders[active_edges] + n_senders
            tile = (
                payloads,
                senders,
                unpack_sorted(targets)[active_edges],
                unpack(weights)[active_edges],
            )
            for buffer, array in zip(buffers, tile):
                buffer.append(array)
                n_bytes += array.nbytes
            n_senders += len(payloads)
            if n_bytes > max_held:
                yield from _generate_messages(
                    *map(_drain_and_concat, buffers), carry, merge, max_merged
                )
                n_bytes = n_senders = 0
    if n_senders:
        yield from _generate_messages(
            *map(_drain_and_concat, buffers), carry, merge, max_merged
        )


def _send_totals(
    share: Callable, carry: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for sources, targets, weights, values, constants in zip(*batch.columns):
            payloads = share(unpack(values), unpack(constants))
            sent = carry(
                payloads.take(unpack(sources).ravel(), axis=0), unpack(weights)
            )
            receivers, sums = _merge_by_position(
                unpack_sorted(targets), sent, add_known
            )
            starts = np.flatnonzero(np.diff(receivers >> POSITION_BITS, prepend=-1))
            for node_indices, block_sums in zip(
                np.split(receivers, starts)[1:], np.split(sums, starts)[1:]
            ):
                block = int(node_indices[0] >> POSITION_BITS)
                totals[block] = _accumulate_totals(
                    totals.get(block, block_sums[:0]),
                    node_indices.astype(np.int32),
                    block_sums,
                )
    for block, total in totals.items():
        if len(positions := np.flatnonzero(~np.isnan(total).all(axis=1))):
            yield _build_message(block, positions.astype(np.int32), total[positions])


def _accumulate_totals(
    totals: np.ndarray, positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Add ``new`` to ``totals`` at distinct, ascending positions, growing the array if needed."""
    if (n_missing := positions[-1] + 1 - len(totals)) > 0:
        totals = np.concatenate([totals, np.full((n_missing, new.shape[1]), np.nan)])
    old = totals.take(positions, axis=0)
    totals[positions] = np.where(
        np.isnan(old), new, np.where(np.isnan(new), old, old + new)
    )
    return totals


def _build_message(
    block: int, positions: np.ndarray, sent: np.ndarray
) -> pa.RecordBatch:
    columns = pa.array([block], pa.int32()), [pack_sorted(positions)], [pack(sent)]
    return pa.record_batch(list(columns), ["block", "positions", "sent"])


def _drain_and_concat(arrays: list[np.ndarray]) -> np.ndarray:
    concatenated = np.concatenate(arrays)
    arrays.clear()
    return concatenated


def _generate_messages(
    payloads: np.ndarray,
    senders: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    carry: Callable,
    merge: MergeFn,
    max_merged: int,
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(targets, kind="stable")
    bounds = np.cumsum(np.bincount(targets >> POSITION_BITS))
    chunk_size = max_merged // payloads[0].nbytes + 1
    for block, incoming_edges in enumerate(np.split(order, bounds[:-1])):
        for start in range(0, len(incoming_edges), chunk_size):
            edges = incoming_edges[start : start + chunk_size]
            sent = carry(
                payloads.take(senders[edges], axis=0), weights.take(edges, axis=0)
            )
            yield _build_message(
                block, *_merge_by_position(targets[edges].astype(np.int32), sent, merge)
            )


def _split_skewed_by_label(
    pieces: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Distribute the tallies of each skewed block across its salted groups by label."""
    for batch in batches:
        is_skewed = pieces[batch["group"].to_numpy()] > 1
        yield batch.filter(~is_skewed)
        for block, positions, sent in zip(*batch.filter(is_skewed).columns):
            positions = unpack_sorted(positions)
            sent = unpack(sent)
            groups = assign_salted_groups(block.as_py(), sent[:, 0], pieces)
            for group in np.unique(groups):
                in_group = groups == group
                columns = (
                    [group],
                    [pack_sorted(positions[in_group])],
                    [pack(sent[in_group])],
                )
                yield pa.record_batch(list(columns), schema=batch.schema)


def _decode_messages(
    receivers: list[pa.Scalar],
    sent: list[pa.Scalar],
    block_values: np.ndarray,
    merge: MergeFn,
) -> tuple[np.ndarray, np.ndarray]:
    if not sent:
        return np.empty(0, int), block_values[:0]
    positions = np.concatenate(list(map(unpack_sorted, receivers)))
    values = np.concatenate(list(map(unpack, sent)))
    order = np.argsort(positions, kind="stable")
    return _merge_by_position(positions[order], values.take(order, axis=0), merge)


def _merge_by_position(
    positions: np.ndarray, rows: np.ndarray, merge: MergeFn
) -> tuple[np.ndarray, np.ndarray]:
    is_group_start = np.diff(positions, prepend=-1) > 0
    merged = merge(rows, np.cumsum(is_group_start) - 1)
    slots, merged = merged if isinstance(merged, tuple) else (slice(None), merged)
    return positions[is_group_start][slots], merged
