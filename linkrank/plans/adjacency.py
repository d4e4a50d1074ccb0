"""Message passing along edges, the step shared by all iterative graph jobs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from linkrank.plans.sessions import bind_to_session, with_fixed_partitions
from linkrank.plans.skew import ROWS_PER_SALT, SALT_COLUMN, Hubs

# Partition sizing: byte limits cover edges and their messages; the key limit bounds hash tables.
EDGE_BYTES = 8
MIN_PARTITION_BYTES = 200_000
MAX_PARTITION_BYTES = 128_000_000
MAX_PARTITION_KEYS = 1_000_000

# A node is a hub (a skewed key) when its edges would exceed this fraction of a partition.
HUB_SHARE = 1 / 16


def estimate_num_partitions(
    spark: SparkSession, total_degree: int, n_keys: int = 0, value_bytes: int = 0
) -> int:
    """Estimate a partition count that uses every core without oversized or tiny partitions."""
    total_bytes = total_degree * (EDGE_BYTES + value_bytes)
    n_cores = spark.sparkContext.defaultParallelism
    required_partitions = max(
        total_bytes / MAX_PARTITION_BYTES, n_keys / MAX_PARTITION_KEYS
    )
    rounded_partitions = n_cores * math.ceil(required_partitions / n_cores)
    return max(min(rounded_partitions, math.ceil(total_bytes / MIN_PARTITION_BYTES)), 2)


def choose_join_hint(bulky: bool = False) -> str:
    """Return the join hint for node values, overriding Spark's size-based strategy selection.

    By default the values are the build side of a shuffled hash join. If they are ``bulky`` (large,
    or many per node), a sort-merge join is used instead because it can spill to disk.
    """
    return "merge" if bulky else "shuffle_hash"


def find_hubs(
    nodes: DataFrame,
    degree: Column,
    max_degree: int,
    total_degree: int,
    threshold: int | None = None,
) -> Hubs:
    """Find the nodes whose edges need salting. Runs no job unless one exceeds the threshold."""
    edges_per_partition = total_degree / estimate_num_partitions(
        nodes.sparkSession, total_degree
    )
    threshold = threshold or max(ROWS_PER_SALT, int(HUB_SHARE * edges_per_partition))
    return Hubs.above(nodes, degree, threshold) if max_degree > threshold else Hubs()


class Adjacency:
    """Edges that are partitioned by source once and then cached.

    Subsequent joins only shuffle node values. A hub's edges are salted across many partitions,
    and its value is replicated to each of them.
    """

    def __init__(self, edges: DataFrame, hubs: Hubs, n_partitions: int):
        self._hubs = hubs
        self._keys = ["src", SALT_COLUMN] if hubs else ["src"]
        if hubs:
            edges = hubs.split(edges, "src")
        partitioned = edges.repartition(n_partitions, *self._keys).sortWithinPartitions(
            *self._keys
        )
        renamed = partitioned.withColumnRenamed("dst", "node")
        self._cache = with_fixed_partitions(renamed, n_partitions).select("*").persist()
        self._edges = bind_to_session(self._cache, edges.sparkSession)

    def send(self, values: DataFrame, bulky: bool = False) -> DataFrame:
        """Send each row of ``values(node, ...)`` as a message along its node's outgoing edges.

        In the result, ``node`` is the receiver and ``src`` is the sender. All other edge and value
        columns are preserved. For ``bulky``, see :func:`choose_join_hint`.
        """
        source_values = values.withColumnRenamed("node", "src")
        if self._hubs:
            source_values = self._hubs.repeat(source_values, "src")
        messages = self._edges.join(
            source_values.hint(choose_join_hint(bulky)), self._keys
        )
        return messages.drop(SALT_COLUMN) if self._hubs else messages

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._cache.unpersist()


def gather(
    state: DataFrame,
    messages: DataFrame,
    *totals: Column,
    keys: Sequence[str] = ("node",),
) -> DataFrame:
    """Aggregate messages per node and left join them to ``state``; null for nodes without messages.

    Messages to a high-degree node are combined map-side before the shuffle. A checkpoint of the
    result is already partitioned by node, so the next iteration's join need not shuffle the state.
    """
    aggregated = messages.groupBy(*keys).agg(*totals)
    return state.join(aggregated.hint(choose_join_hint()), list(keys), "left")
