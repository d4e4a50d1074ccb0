"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using built-in functions.

Aggregation passes compute exact row and byte counts between probes in the key space. Each pass adds
finer probes only where a splitter is still too far from its target or a range is too large for one
task. Full rows are shuffled only once, at the end. The same counts give each range's row offset,
so multiple tasks can number the rows of one shard in parallel.
"""

import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import text_or_empty
from linkrank.plans.checkpoints import materialize

# Number of low key bits that hold a hash of the id; the high bits hold a hash of the text.
ID_BITS = 24

# Bounds on the number of probes per pass, which limit how much is collected to the driver.
MIN_PROBES, MAX_PROBES = 1 << 12, 1 << 19
# Ranges below these sizes are never considered too large for one task.
LIGHT_ROWS, LIGHT_BYTES = 256, 16_000_000


@dataclass(frozen=True, order=True)
class _KeyRange:
    """Statistics for the rows between two adjacent probes.

    Keys in a range differ only in their lowest ``free_bits`` bits.
    """

    first_key: int
    last_key: int
    n_rows: int
    n_bytes: int
    free_bits: int

    @property
    def probe(self) -> int:
        return self.first_key >> self.free_bits << self.free_bits


def shard_documents(
    docs: DataFrame, n_shards: int = 8, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and zero-based ``slot`` in that shard.

    The size is the text's UTF-8 byte length plus 1, so null or empty text has size 1. Documents are
    ordered by a hash of the text, which mixes sources and keeps identical texts adjacent. Each
    shard boundary is within ``tolerance`` times the shard size of its ideal position or, failing
    that, within half the size of the largest document. Identical texts are split across shards
    only when this bound cannot be met otherwise.

    Rows with the same id and text, including null ids, go to the same shard with distinct slots.
    Other columns are preserved, but existing ``size``, ``shard`` and ``slot`` columns are replaced.
    Shards may be empty if there are few rows, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    key = (
        _clear_low_bits(F.xxhash64(text_or_empty()), ID_BITS)
        .bitwiseOR(id_hash)
        .alias("key")
    )

    sizes = materialize(docs.select(key, size), largest=F.max("size"))
    ranges, splitters = _build_histogram(
        sizes.rows, n_shards, tolerance, sizes.metrics["largest"]
    )
    sizes.discard()
    probe = _range_start_probe(F.col("key"), ranges)
    assignments = F.broadcast(_places(docs.sparkSession, ranges, splitters))

    keyed = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"), key, size
    )
    probe_window = Window.partitionBy("probe").orderBy("key", "row.doc_id", "size")
    numbered = keyed.withColumn("probe", probe).withColumn(
        "place", F.row_number().over(probe_window)
    )
    sharded = numbered.join(assignments, "probe", "left")
    return sharded.selectExpr(
        "row.*", "size", "shard", "first_slot + place - 1 AS slot"
    )


def _build_histogram(
    sizes: DataFrame, n_shards: int, tolerance: float, max_doc_size: int
) -> tuple[list[_KeyRange], list[int]]:
    """Return the sorted key ranges and the splitters (starting probes of all but shard 0)."""
    n_tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_probes = min(max(16 * n_tasks, 4 * n_shards, MIN_PROBES), MAX_PROBES)
    free_bits = 64 - (n_probes.bit_length() - 1)
    ranges = _aggregate_ranges(sizes, free_bits)
    total_bytes = sum(r.n_bytes for r in ranges)
    max_rows = max(4 * sum(r.n_rows for r in ranges) / n_probes, LIGHT_ROWS)
    max_bytes = max(4 * total_bytes / n_probes, LIGHT_BYTES)

    while ranges:
        to_refine = {r for r in ranges if r.n_rows > max_rows or r.n_bytes > max_bytes}
        byte_offsets, boundaries = [0, *accumulate(r.n_bytes for r in ranges)], []
        for shard in range(1, n_shards):
            target = total_bytes * shard / n_shards
            upper_idx = bisect_left(byte_offsets, target)
            error, boundary = min(
                (abs(byte_offsets[i] - target), i) for i in (upper_idx - 1, upper_idx)
            )
            boundaries.append(boundary)
            key_range = ranges[upper_idx - 1]
            is_single_text = (
                key_range.first_key >> ID_BITS == key_range.last_key >> ID_BITS
            )
            if error > max(
                tolerance * total_bytes / n_shards,
                max_doc_size / 2 if is_single_text else 0,
            ):
                to_refine.add(key_range)
        to_refine = {r for r in to_refine if r.first_key < r.last_key}
        if not to_refine:
            return ranges, [
                ranges[boundary].probe
                for boundary in boundaries
                if boundary < len(ranges)
            ]

        # Skip leading bits that are constant within every range, and split by text hash before id.
        differing_bits = max((r.first_key ^ r.last_key).bit_length() for r in to_refine)
        step_bits = max((n_probes // len(to_refine)).bit_length() - 1, 1)
        rows_to_refine = sizes.filter(
            _matches_probe(F.col("key"), free_bits, {r.probe for r in to_refine})
        )
        free_bits = max(
            differing_bits - step_bits, ID_BITS if differing_bits > ID_BITS else 0
        )
        ranges = sorted(
            {*ranges, *_aggregate_ranges(rows_to_refine, free_bits)} - to_refine
        )
    return [], []


def _places(
    spark: SparkSession, ranges: list[_KeyRange], splitters: list[int]
) -> DataFrame:
    """Build a ``(probe, shard, first_slot)`` lookup table, bounded in size by the probe count."""
    assignments = []
    for shard, shard_ranges in groupby(
        ranges, lambda r: bisect_right(splitters, r.probe)
    ):
        first_slot = 0
        for key_range in shard_ranges:
            assignments.append((key_range.probe, shard, first_slot))
            first_slot += key_range.n_rows
    exploded = F.explode(
        F.from_json(F.lit(json.dumps(assignments)), "array<array<long>>")
    )
    lookup = spark.range(1, numPartitions=1).select(exploded.alias("at"))
    return lookup.selectExpr(
        "at[0] AS probe", "int(at[1]) AS shard", "at[2] AS first_slot"
    )


def _aggregate_ranges(sizes: DataFrame, free_bits: int) -> list[_KeyRange]:
    grouped = sizes.groupBy(_clear_low_bits(F.col("key"), free_bits))
    range_stats = grouped.agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    return sorted(_KeyRange(*row[1:], free_bits) for row in range_stats.collect())


def _range_start_probe(key: Column, ranges: list[_KeyRange]) -> Column:
    """Return the starting probe of a key's range, from the last pass that counted the key."""
    bits_per_pass = sorted({r.free_bits for r in ranges} or {0}, reverse=True)
    probe = _clear_low_bits(key, bits_per_pass[0])
    for coarse_bits, fine_bits in zip(bits_per_pass, bits_per_pass[1:]):
        refined_probes = {
            r.probe >> coarse_bits << coarse_bits
            for r in ranges
            if r.free_bits < coarse_bits
        }
        probe = F.when(
            _matches_probe(key, coarse_bits, refined_probes),
            _clear_low_bits(key, fine_bits),
        ).otherwise(probe)
    return probe


def _matches_probe(key: Column, free_bits: int, probes: set[int]) -> Column:
    return _clear_low_bits(key, free_bits).isin(sorted(probes))


def _clear_low_bits(key: Column, free_bits: int) -> Column:
    return F.shiftleft(F.shiftright(key, free_bits), free_bits)
