"""Hashed word n-gram and skip-gram features, with one sparse row per text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.word_table import hash_keys, encode_word_keys
from linkrank.llm.workers import flatten_bytes

# Words and word pairs each get 2**HASH_BITS slots, so the many pairs cannot collide with words.
HASH_BITS = 20
BIAS_INDEX = 2 << HASH_BITS
N_FEATURES = BIAS_INDEX + 1

# A word's prefix is also hashed as its stem, so inflected forms share a feature in any language.
STEM_BYTES = 5
# Distances between the words of a pair: 1 is a bigram, and larger distances are skip-grams.
PAIR_DISTANCES = (1, 2, 3)
PAIR_VALUE = 0.2

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_IS_WORD_BYTE = np.zeros(256, bool)
_IS_WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
# UTF-8 lead byte to sequence length, for Latin-1 punctuation and general symbols.
_SYMBOL_BYTE_LENGTHS = {0xC2: 2, 0xE2: 3}


class SparseRows(NamedTuple):
    """Rows in CSR format: row i's features and values span ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


def ngram_features(texts: pa.Array) -> SparseRows:
    """Return one sparse row per text. Every row contains at least the bias feature.

    Counts are log-scaled and divided by roughly the square root of the word count, so that neither
    short nor very long texts dominate training.
    """
    data, text_bounds = flatten_bytes(pc.utf8_lower(texts))
    starts, lengths = _words(data, text_bounds)
    n_words = np.diff(np.searchsorted(starts, text_bounds))
    row_ids = np.arange(len(texts)) << 32
    word_rows = np.repeat(row_ids, n_words)

    word_hashes = hash_keys(encode_word_keys(data, starts, lengths))
    is_long = lengths > STEM_BYTES
    stem_hashes = (
        hash_keys(
            encode_word_keys(data, starts[is_long], np.full(is_long.sum(), STEM_BYTES))
        )
        * _HASH_MULTIPLIER
    )
    coords = [
        row_ids + BIAS_INDEX,
        word_rows + _slots(word_hashes),
        word_rows[is_long] + _slots(stem_hashes),
    ]
    for distance in PAIR_DISTANCES:
        first = word_hashes[:-distance]
        second = word_hashes[distance:]
        pair_hashes = (
            (first ^ first >> 29) * np.uint64(2 * distance + 1) + second
        ) * _HASH_MULTIPLIER
        in_same_text = word_rows[:-distance] == word_rows[distance:]
        coords.append(
            (word_rows[distance:] + (1 << HASH_BITS) + _slots(pair_hashes))[
                in_same_text
            ]
        )

    coords, counts = np.unique(np.concatenate(coords), return_counts=True)
    features = coords & 0xFFFFFFFF
    bounds = np.append(np.searchsorted(coords, row_ids), len(coords))
    values = 1 + np.log(counts, dtype=np.float32)
    values *= np.repeat(10 / np.sqrt(n_words + 50, dtype=np.float32), np.diff(bounds))
    values[features >> HASH_BITS == 1] *= PAIR_VALUE
    values[bounds[1:] - 1] = 1
    return SparseRows(bounds, features, values)


def _words(data: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, length in _SYMBOL_BYTE_LENGTHS.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - HASH_BITS)).view(np.int64)
