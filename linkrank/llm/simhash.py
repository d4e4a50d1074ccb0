"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to fixed reference fingerprints. By the
triangle inequality, the difference between two rows in any coordinate is a lower bound on their
Hamming distance. Pairs whose bound exceeds the threshold are pruned, and the rest are verified.

To distribute the work, distinct fingerprints are partitioned into cells (buckets). Two that differ
in at most d bits agree on one of d + 1 disjoint sets of bits, so they share a cell. Oversized cells
are split recursively on their remaining bits, which also preserves every matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.clusters import min_per_component, find_local_roots
from linkrank.llm.columns import (
    DOC_KEY,
    document_key,
    salted_group_join,
    with_document_key,
    let,
    broadcast_if_small,
    shingles,
    text_or_empty,
)
from linkrank.llm.workers import iter_row_slices, rebatch_by_group
from linkrank.plans.checkpoints import materialize
from linkrank.plans.packing import ship_library
from linkrank.sources.tables import create_small_dataframe

MAX_CELL = 512
N_PIVOTS = 32
HASHES_PER_STEP = 1 << 17

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates and return ``(doc_id, fingerprint, component_id)`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is
    treated as a single shingle. A fingerprint bit is set if it is set in more than half of the
    shingles' XXH64 hashes, so a tie gives 0. Fingerprints are linked if their Hamming distance is
    at most ``max_distance``, and ``component_id`` is the minimum id in the connected component.

    A null, empty or blank text has fingerprint 0 and is linked like any other. Duplicate rows each
    produce an output row. ``component_id`` is null only if all ids in the group are null. Other
    columns are dropped, and empty input gives an empty result.
    """
    return _with_representatives(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "node AS fingerprint",
        "if(least.nameless, NULL, least.key_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per :func:`simhash_groups` group, preserving all columns.

    The row with the minimum id is kept, with ties broken by text hash. Among rows with the same id
    and text, an arbitrary one is kept.
    """
    is_representative = F.expr("key_id = least.key_id AND key_text = least.key_text")
    grouped_by_key = _with_representatives(docs, shingle_words, max_distance).groupBy(
        *DOC_KEY, is_representative.alias("leads")
    )
    duplicate_keys = broadcast_if_small(
        grouped_by_key.count().filter("NOT leads OR count > 1")
    )
    keyed_docs = with_document_key(docs)
    unaffected_docs = keyed_docs.join(duplicate_keys, DOC_KEY, "left_anti")
    deduplicated_representatives = keyed_docs.join(
        duplicate_keys.filter("leads"), DOC_KEY, "left_semi"
    ).dropDuplicates(DOC_KEY)
    return unaffected_docs.union(deduplicated_representatives).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(doc_id, key_id, key_text, node)`` for each row; ``node`` is the signed SimHash."""
    ship_library(docs.sparkSession)

    def hash_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, shingle_words - 1)
        shingle_hashes = shingles(
            words, shingle_words, lambda parts: F.xxhash64(F.concat_ws(" ", *parts))
        )
        return F.when(
            is_short, F.array(F.xxhash64(F.array_join(words, " ")))
        ).otherwise(shingle_hashes)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column("node", fingerprints)

    lowercase_text = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)
    doc_id = F.col("doc_id").cast("long")
    hashed = docs.select(
        doc_id, *document_key(), let(words, hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(
        fingerprint_batches, "doc_id long, key_id long, key_text long, node long"
    )


def link_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(src, dst)`` edges between distinct ``node`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    ship_library(fingerprints.sparkSession)
    cells = reduce(
        DataFrame.unionByName, _partition_into_cells(fingerprints, max_distance)
    )
    sorted_cells = cells.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits"
    )
    return sorted_cells.mapInArrow(
        partial(_search_cells, max_distance=max_distance), "src long, dst long"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint (``node``) and group representative (``least``)."""
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words)).rows
    min_key = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), *DOC_KEY)
    ).alias("least")
    fingerprints = materialize(
        doc_fingerprints.groupBy("node").agg(min_key, F.count("*").alias("count"))
    ).rows
    representatives = min_per_component(
        fingerprints.drop("count"),
        link_similar_fingerprints(fingerprints, max_distance),
    )
    return salted_group_join(
        doc_fingerprints, representatives, "node", sizes=fingerprints
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    bounds = hashes.offsets.to_numpy()
    values = hashes.values.to_numpy()
    fingerprints = np.zeros(len(hashes), "<i8")
    # Each text also needs 256 counters, so include them in the slice size.
    for rows in iter_row_slices(bounds + 256 * np.arange(len(bounds)), HASHES_PER_STEP):
        sizes = np.diff(bounds[rows.start : rows.stop + 1])
        hash_bytes = (
            values[bounds[rows.start] : bounds[rows.stop]].view(np.uint8).reshape(-1, 8)
        )
        bin_offsets = np.repeat(256 * np.arange(len(sizes)), sizes)
        byte_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(sizes))
            for byte in hash_bytes.T
        ]
        bit_counts = np.hstack(
            [n.reshape(-1, 256).astype(float) @ _BITS_OF_BYTE for n in byte_counts]
        )
        majority = np.packbits(
            2 * bit_counts > sizes[:, None], axis=1, bitorder="little"
        )
        fingerprints[rows] = majority.view("<i8").ravel()
    return pa.array(fingerprints)


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int
) -> Iterator[DataFrame]:
    """Yield ``(node, mask, bits)`` DataFrames; a cell is keyed by ``mask`` and ``node & mask``."""
    n_sets = max_distance + 1
    cell_key = ["mask", "bits"]
    masks = F.array(*(F.lit(mask).cast("long") for mask in _extend_mask(0, n_sets)))
    assignments = fingerprints.select("node", F.explode(masks).alias("mask"))
    while True:
        assignments = assignments.withColumn("bits", F.expr("node & mask"))
        cell_sizes = assignments.groupBy(*cell_key).count()
        oversized_cells = broadcast_if_small(
            cell_sizes.filter(f"count > {MAX_CELL} AND bit_count(~mask) >= {n_sets}")
        )
        masks = [
            row.mask for row in oversized_cells.select("mask").distinct().collect()
        ]
        if not masks:
            yield assignments
            return
        yield assignments.join(oversized_cells, cell_key, "left_anti")
        splits = [
            (mask, extended_mask)
            for mask in masks
            for extended_mask in _extend_mask(mask, n_sets)
        ]
        splits = F.broadcast(
            create_small_dataframe(
                fingerprints.sparkSession, splits, "mask long, wider long"
            )
        )
        rows_to_split = materialize(
            assignments.join(oversized_cells, cell_key, "left_semi").select(
                "node", "mask"
            )
        ).rows
        assignments = rows_to_split.join(splits, "mask").selectExpr(
            "node", "wider AS mask"
        )


def _extend_mask(mask: int, n_sets: int) -> list[int]:
    """Extend the mask with each of ``n_sets`` interleaved sets of unset bits, as signed longs."""
    unset_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not mask & bit
    ]
    return [mask | sum(unset_bits[offset::n_sets]) for offset in range(n_sets)]


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(0).integers(1 << 64, size=N_PIVOTS, dtype=np.uint64)
    for batch, bounds in rebatch_by_group(batches, ["mask", "bits"]):
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        pivot_table = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
        # Sort by cell and first pivot distance so each row only needs comparing with the next rows.
        sort_key = (
            256 * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            + pivot_table[:, 0]
        )
        order = np.argsort(sort_key, kind="stable")
        fingerprints = fingerprints[order]
        pivot_table = pivot_table[order]
        sort_key = np.append(sort_key[order], sort_key.max() + 256)

        left = []
        right = []
        active = np.arange(len(fingerprints))
        offset = 0
        while len(active):
            offset += 1
            active = active[
                sort_key[active + offset] - sort_key[active] <= max_distance
            ]
            lower_bound = np.abs(
                pivot_table.take(active, axis=0)
                - pivot_table.take(active + offset, axis=0)
            ).max(axis=1)
            candidates = active[lower_bound <= max_distance]
            distance = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            left.append(candidates[distance <= max_distance])
            right.append(left[-1] + offset)

        nodes = fingerprints.view(np.int64)
        roots = nodes[
            find_local_roots(len(nodes), np.concatenate(left), np.concatenate(right))
        ]
        yield pa.record_batch(
            {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        )
