"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is split into full-length chunks and one remainder. Bin packing runs on the histogram
of chunk lengths, so the size of the packing plan depends only on the capacity. Each chunk is then
assigned a sequence and offset based on its rank among the chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.columns import broadcast_if_small, valid_utf8_text
from linkrank.llm.encoding import Vocabulary
from linkrank.llm.workers import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    iter_text_slices,
)
from linkrank.plans.checkpoints import materialize
from linkrank.sources.tables import create_small_dataframe

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, rank_in_task long"
_PLACEMENTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Return ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` for each chunk.

    A document is encoded as its token ids followed by ``end_id``, and every token belongs to exactly
    one chunk. ``ids`` holds them serialized as ``vocabulary.id_type``. Sequences are numbered
    consecutively from 0, hold at most ``capacity`` ids, and are filled contiguously from offset 0.

    A null or empty text produces one chunk of length 1. Every row is treated as a separate document,
    even if its id is null or duplicated. Chunks of equal length are placed in the order in which
    they were read. Other columns are dropped, and an empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    chunk_docs = partial(
        _encode_and_chunk, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    chunks_df = docs.select(F.col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        chunk_docs, _PIECES_SCHEMA
    )
    chunks_df = materialize(chunks_df.withColumn("task", F.spark_partition_id())).rows

    counts_df = materialize(chunks_df.groupBy("length", "task").count()).rows
    histogram = dict(counts_df.groupBy("length").sum("count").collect())
    placements_df = create_small_dataframe(
        docs.sparkSession, _places(histogram, capacity), _PLACEMENTS_SCHEMA
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets_df = counts_df.select(
        "length", "task", (running_total - F.col("count")).alias("earlier")
    )

    # Join full chunks separately: they hold most of the ids but need only one count per task.
    full_df, remainders_df = (
        chunks_df.filter(condition).join(
            broadcast_if_small(rank_offsets_df.filter(condition)), ["length", "task"]
        )
        for condition in (F.col("length") == capacity, F.col("length") < capacity)
    )
    ranked_df = full_df.union(remainders_df).withColumn(
        "rank", F.col("earlier") + F.col("rank_in_task")
    )
    placed_df = ranked_df.join(F.broadcast(placements_df), "length")
    return placed_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        "ids",
    )


def padded_sequences(
    chunks_df: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad each sequence's chunks, returning ``(sequence_id, ids, doc_ids, lengths)``.

    ``ids`` holds ``capacity`` serialized token ids. ``doc_ids`` and ``lengths`` list the chunks in
    order, so a trainer can build its attention mask from them.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        sorted_chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, vocabulary.id_type).tobytes())
    n_bytes = F.lit(capacity * vocabulary.id_type.itemsize)
    return chunks_df.groupBy("sequence_id").agg(
        F.call_function("rpad", concatenated_ids, n_bytes, padding).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["length"].alias("lengths"),
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths) that cover the histogram, with repeat counts.

    Each pattern starts with the longest remaining chunk and is filled as tightly as possible. It is
    repeated while enough chunks remain, which at least halves the remaining count of one length and
    leaves it below ``capacity``, so there are at most O(capacity * log capacity) patterns.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = next(iter(remaining))
        pattern = Counter([longest])
        pattern += solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset from ``available`` with the largest sum that does not exceed ``max_sum``.

    Lengths listed earlier are preferred. Bit s of ``reachable`` is set if some subset of the items
    seen so far sums to s. The copies of a length are added in groups of 1, 2, 4, ... (binary
    splitting), from which any count can be formed.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length, count in available.items():
        remaining = min(count, max_sum // length)
        group_size = 1
        while remaining and not reachable >> max_sum:
            n_copies = min(group_size, remaining)
            steps.append((length, n_copies, reachable))
            reachable |= (reachable << n_copies * length) & sum_mask
            remaining = remaining - n_copies
            group_size = 2 * group_size

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, n_copies, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += n_copies
            total -= n_copies * length
    return selected


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length that maps a range of ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _encode_and_chunk(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's texts, split them into chunks, and rank the chunks of each length."""
    next_rank = np.zeros(capacity + 1, np.int64)
    for batch in iter_text_slices(batches):
        ids, bounds = vocabulary.encoder().encode(batch["text"], end_id)
        doc_tokens = np.diff(bounds)
        n_chunks = -(-doc_tokens // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_chunks)
        start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
        length = np.minimum(doc_tokens[doc_index] - start, capacity)

        length_counts = np.bincount(length, minlength=capacity + 1)
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = concat_ranges(
            next_rank, length_counts
        )
        next_rank += length_counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_index],
                "ids": to_binary_array(ids, lengths_to_bounds(length)),
                "rank_in_task": rank,
            }
        )
