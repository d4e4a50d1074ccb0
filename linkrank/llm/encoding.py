"""Text encoding with the ``tokenizers`` library and a per-worker cache of pre-token ids.

A tokenizer never merges across pre-tokenizer boundaries. Texts are split at the boundaries that can
be detected from two adjacent bytes, and the resulting pre-tokens are looked up in a cache. Cache
misses and pre-tokens too long to cache go through the library's full pipeline.
"""

import hashlib
import os
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linkrank.llm.word_table import (
    KEY_BYTES,
    WordTable,
    decode_word_keys,
    encode_word_keys,
)
from linkrank.llm.workers import (
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    iter_row_slices,
)
from linkrank.plans.packing import ship_library

# A worker's cache is cleared when it reaches this many pre-tokens (about 50 MB).
CACHED_WORDS = 1 << 20
WORDS_PER_STEP = 1 << 16
BYTES_PER_CALL = 1 << 14

_SOLID = 1
_BLANK = 2
_BREAK = 4
_LETTER = 8
_STOP = 16
_ASCII_LETTERS = [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
_BYTE_CLASSES = np.zeros(256, np.uint8)
# No whitespace character starts with one of these UTF-8 lead bytes.
_BYTE_CLASSES[[*b"0123456789", *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _SOLID
_BYTE_CLASSES[_ASCII_LETTERS] = _SOLID | _LETTER
_BYTE_CLASSES[ord(" ")] = _BLANK
_BYTE_CLASSES[[*b"\t\n\r"]] = _BLANK | _BREAK
_BYTE_CLASSES[[*b'!"#$%&)*,.:;?@']] = _STOP

# Concatenated in every order to check that splitting does not change a tokenizer's output.
_PROBE_FRAGMENTS = ("the", "Éa", "42", " ", "\n", " ", ".", "'s", "中")

_encoder_cache: dict[str, "Encoder"] = {}


def pretoken_bounds(
    data: np.ndarray, text_bounds: np.ndarray, split: bool = True
) -> np.ndarray:
    """Return the pre-token boundary offsets of the texts concatenated in ``data``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if split:
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        left, right = byte_classes[:-1], byte_classes[1:]
        next_is_nonspace = right & _SOLID > 0
        # The first byte of a text must not affect how the previous text is split.
        next_is_nonspace[
            text_bounds[(text_bounds > 0) & (text_bounds < len(data))] - 1
        ] = False
        is_boundary[:-2] = (left & _BLANK > 0) & next_is_nonspace
        is_boundary[1:-1] |= (left & _BREAK > 0) & next_is_nonspace
        is_boundary[1:-1] |= (left & _LETTER > 0) & (right == _STOP)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors do not need access to the original file."""

    definition: Broadcast
    digest: str
    id_type: np.dtype
    cuts: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, disabling splitting if it merges across split points."""
        ship_library(spark)
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_plain_tokenizer(definition)
        return cls(
            spark.sparkContext.broadcast(definition),
            hashlib.sha256(definition.encode()).hexdigest(),
            np.dtype("<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"),
            _supports_pretoken_splits(tokenizer),
        )

    def count_each(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token in ``WordTable`` keys, bypassing the cache."""
        return _encode_words(
            _load_plain_tokenizer(self.definition.value), decode_word_keys(keys)
        )[1]

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, cached across tasks until another vocabulary is requested."""
        if self.digest not in _encoder_cache:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _encoder_cache.clear()
            tokenizer = _load_plain_tokenizer(self.definition.value)
            _encoder_cache[self.digest] = Encoder(tokenizer, self.id_type, self.cuts)
        return _encoder_cache[self.digest]


class Encoder:
    """A tokenizer with a bounded cache that maps pre-tokens to token ids."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype, split: bool):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._cuts = split
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, each followed by ``end_id``, and their bounds."""
        data, text_bounds = flatten_bytes(texts)
        word_bounds = pretoken_bounds(data, text_bounds, self._cuts)
        ids, counts = self.encode_words(data, word_bounds[:-1], np.diff(word_bounds))
        bounds = lengths_to_bounds(counts)[np.searchsorted(word_bounds, text_bounds)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def encode_words(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given pre-tokens and the token count of each."""
        ids = [np.zeros(0, self._id_type)]
        counts = np.zeros(len(starts), np.int64)
        for first in range(0, len(starts), WORDS_PER_STEP):
            step = slice(first, first + WORDS_PER_STEP)
            low = starts[first]
            high = starts[step][-1] + lengths[step][-1]
            offsets, counts[step] = self._locate(
                data[low:high], starts[step] - low, lengths[step]
            )
            ids.append(self._ids.take(concat_ranges(offsets, counts[step])))
        return np.concatenate(ids), counts

    def _locate(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset into ``_ids`` and its token count, encoding any cache misses."""
        if self._words.size + len(starts) > self._words.capacity:
            self._forget()
        n_cached = self._words.size
        is_cacheable = lengths <= KEY_BYTES
        entries = self._words.add(
            encode_word_keys(data, starts, lengths * is_cacheable)
        )
        oversized = np.flatnonzero(~is_cacheable)
        misses = decode_word_keys(self._words.keys[n_cached : self._words.size])
        misses += [
            data[starts[i] :][: lengths[i]].tobytes().decode() for i in oversized
        ]
        ids, counts = _encode_words(self._tokenizer, misses)

        # Oversized words use temporary entries after the cached ones, valid until the next step.
        entries[oversized] = self._words.size + np.arange(len(oversized))
        n_used = self._bounds[n_cached]
        self._bounds[n_cached : n_cached + len(misses) + 1] = (
            n_used + lengths_to_bounds(counts)
        )
        if n_used + len(ids) > len(self._ids):
            self._ids = np.pad(self._ids[:n_used], (0, n_used // 2 + len(ids)))
        self._ids[n_used : n_used + len(ids)] = ids
        offsets = self._bounds.take(entries)
        return offsets, self._bounds.take(entries + 1) - offsets

    def _forget(self) -> None:
        self._words = WordTable(CACHED_WORDS)
        self._bounds = np.zeros(CACHED_WORDS + 2, np.int64)
        self._ids = np.zeros(0, self._id_type)


def _load_plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[list[int], np.ndarray]:
    """Encode each word independently and return the concatenated ids and per-word token counts."""
    ids, counts = [], np.zeros(len(words), np.int64)
    for chunk in iter_row_slices(
        lengths_to_bounds(np.fromiter(map(len, words), np.int64)), BYTES_PER_CALL
    ):
        encoded = tokenizer.encode(
            words[chunk], is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        word_ids = np.array(encoded.word_ids, np.int64)
        counts[chunk] = np.bincount(word_ids, minlength=chunk.stop - chunk.start)
    return ids, counts


def _supports_pretoken_splits(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = "".join(map("".join, product(_PROBE_FRAGMENTS, repeat=3)))
    probe += "".join(
        f"a{sep}{token}{sep}a" for token in added_tokens for sep in ("", "  ", "\n\n")
    )
    probe_bytes = probe.encode()
    bounds = pretoken_bounds(
        np.frombuffer(probe_bytes, np.uint8), np.array([0, len(probe_bytes)])
    )
    words = [
        probe_bytes[start:end].decode() for start, end in zip(bounds[:-1], bounds[1:])
    ]
    expected = tokenizer.encode(probe, add_special_tokens=False)
    return _encode_words(tokenizer, words)[0] == expected.ids
