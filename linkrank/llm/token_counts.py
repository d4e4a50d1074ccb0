"""Exact token counts using a two-tier map-side lookup, without shuffling pre-tokens as rows.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent
pre-tokens. Misses fall back to the second tier, a per-worker cache in front of the tokenizer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.columns import valid_utf8_text, text_or_empty
from linkrank.llm.encoding import WORDS_PER_STEP, Vocabulary, pretoken_bounds
from linkrank.llm.word_table import KEY_BYTES, WordTable, encode_word_keys
from linkrank.llm.workers import lengths_to_bounds, flatten_bytes, iter_text_slices

SUMMARIES_PER_MERGE = 32

# Pre-token keys and their occurrence counts.
Summary = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FrequentLengths:
    """Lookup table from frequent pre-tokens to their token counts."""

    words: WordTable
    n_tokens: np.ndarray


def compute_frequent_lengths(
    docs: DataFrame, vocabulary: Vocabulary, table_size: int = 1 << 16
) -> FrequentLengths:
    """Build a lookup table of the ``table_size`` most frequent pre-tokens, at 34 bytes per entry.

    Each task keeps a bounded counter and emits one summary of that size; the summaries are merged
    by tree aggregation. Missing a frequent pre-token affects performance, never correctness.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _BoundedCounter(table_size)
        for batch in iter_text_slices(batches):
            data, text_bounds = flatten_bytes(batch["text"])
            word_bounds = pretoken_bounds(data, text_bounds, vocabulary.cuts)
            lengths = np.diff(word_bounds)
            fits_in_key = lengths <= KEY_BYTES
            keys = encode_word_keys(
                data, word_bounds[:-1][fits_in_key], lengths[fits_in_key]
            )
            counter.add(keys, np.ones(len(keys), np.int64))
        keys, counts = counter.summary()
        yield pa.record_batch({"keys": [keys.tobytes()], "counts": [counts.tobytes()]})

    summaries = (
        docs.select(valid_utf8_text())
        .mapInArrow(summarize_partition, "keys binary, counts binary")
        .rdd
    )
    depth = math.ceil(math.log(summaries.getNumPartitions() + 2, SUMMARIES_PER_MERGE))
    merge = partial(_merge, table_size)
    keys, _ = summaries.map(_deserialize_summary).treeAggregate(
        _deserialize_summary((b"", b"")), merge, merge, depth
    )

    words = WordTable(len(keys))
    words.add(keys)
    return FrequentLengths(words, vocabulary.count_each(words.keys).astype(np.uint16))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 2048,
    frequent_lengths: FrequentLengths | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for each row, matching the tokenizer.

    No special tokens are added, and nothing is truncated. A null or empty text has zero bytes and
    tokens. Null and duplicate ids pass through, other columns are dropped, and empty input gives
    an empty result. Reusing ``frequent_lengths`` from an earlier run saves a pass over the corpus.
    """
    broadcast_lengths = docs.sparkSession.sparkContext.broadcast(
        frequent_lengths or compute_frequent_lengths(docs, vocabulary)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            n_tokens = _count_batch_tokens(
                batch["text"], broadcast_lengths.value, vocabulary
            )
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(F.col("doc_id").cast("long"), n_bytes, valid_utf8_text())
    token_counts = texts.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _count_batch_tokens(
    texts: pa.Array, frequent_lengths: FrequentLengths, vocabulary: Vocabulary
) -> np.ndarray:
    data, text_bounds = flatten_bytes(texts)
    word_bounds = pretoken_bounds(data, text_bounds, vocabulary.cuts)
    starts = word_bounds[:-1]
    lengths = np.diff(word_bounds)
    entries = frequent_lengths.words.find(encode_word_keys(data, starts, lengths))
    counts = frequent_lengths.n_tokens.take(entries).astype(np.int64)
    misses = np.flatnonzero((entries < 0) | (lengths > KEY_BYTES))
    _, counts[misses] = vocabulary.encoder().encode_words(
        data, starts[misses], lengths[misses]
    )
    return np.diff(lengths_to_bounds(counts)[np.searchsorted(word_bounds, text_bounds)])


class _BoundedCounter:
    """Count keys in bounded memory, evicting all but the ``keep`` most frequent when full."""

    def __init__(self, keep: int):
        self._keep = keep
        self._clear()

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        for start in range(0, len(keys), WORDS_PER_STEP):
            if self._words.size + WORDS_PER_STEP > self._words.capacity:
                most_frequent = self.summary()
                self._clear()
                self.add(*most_frequent)
            chunk = slice(start, start + WORDS_PER_STEP)
            np.add.at(self._counts, self._words.add(keys[chunk]), counts[chunk])

    def summary(self) -> Summary:
        top_indices = np.argsort(-self._counts[: self._words.size])[: self._keep]
        return self._words.keys[top_indices], self._counts[top_indices]

    def _clear(self) -> None:
        self._words = WordTable(8 * self._keep + WORDS_PER_STEP)
        self._counts = np.zeros(self._words.capacity, np.int64)


def _deserialize_summary(row: tuple[bytes, bytes]) -> Summary:
    return np.frombuffer(row[0], np.uint64).reshape(-1, 3), np.frombuffer(
        row[1], np.int64
    )


def _merge(keep: int, *summaries: Summary) -> Summary:
    counter = _BoundedCounter(keep)
    for summary in summaries:
        counter.add(*summary)
    return counter.summary()
