"""A compact hash table of short byte strings with vectorized lookups and inserts."""

import numpy as np

KEY_BYTES = 24

# Keys are padded with 0xFF, a byte that never occurs in UTF-8.
_PADDING_MASKS = (np.arange(KEY_BYTES) >= np.arange(KEY_BYTES + 1)[:, None]).astype(
    np.uint8
) * 0xFF
# Odd multipliers, one for each eight bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)


def encode_word_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first ``KEY_BYTES`` bytes of each word into three 64-bit integers."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,))
    keys = sliding_windows[starts].view(np.uint64).reshape(-1, 3)
    keys |= _PADDING_MASKS.view(np.uint64).take(lengths, axis=0, mode="clip")
    return keys


def decode_word_keys(keys: np.ndarray) -> list[str]:
    """Decode packed keys back into words."""
    return [
        word.rstrip(b"\xff").decode()
        for word in keys.view(f"V{KEY_BYTES}").ravel().tolist()
    ]


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each key. The high bits are the best mixed."""
    mixed = (
        keys[:, 0] * _HASH_MULTIPLIERS[0]
        + keys[:, 1] * _HASH_MULTIPLIERS[1]
        + keys[:, 2] * _HASH_MULTIPLIERS[2]
    )
    return (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIERS[0]


class WordTable:
    """Open-addressing hash table that maps up to ``capacity`` keys to consecutive indices from 0.

    Keys are compared in full, not just by hash.
    """

    def __init__(self, capacity: int):
        bits = max(2 * capacity - 1, 1).bit_length()
        self.capacity = capacity
        self.size = 0
        self.keys = np.zeros((max(capacity, 1), 3), np.uint64)
        self._slots = np.full(1 << bits, -1, np.int32)
        self._shift = 64 - bits

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        slots = self._home(keys)
        indices = self._slots.take(slots)
        collisions = np.flatnonzero(self._holds_other(indices, keys))
        while len(collisions):
            slots[collisions] += 1
            indices[collisions] = entries = self._slots.take(
                slots[collisions], mode="wrap"
            )
            collisions = collisions[
                self._holds_other(entries, keys.take(collisions, axis=0))
            ]
        return indices

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert any new keys and return each key's index. New keys must fit within capacity."""
        indices = self.find(keys)
        missing = np.flatnonzero(indices < 0)
        while len(missing):
            missing_keys = keys.take(missing, axis=0)
            self._append(
                missing_keys[np.unique(hash_keys(missing_keys), return_index=True)[1]]
            )
            indices[missing] = self.find(missing_keys)
            missing = missing[indices[missing] < 0]
        return indices

    def _append(self, keys: np.ndarray) -> None:
        entries = np.arange(self.size, self.size + len(keys))
        self.keys[entries] = keys
        self.size += len(keys)
        slots = self._home(keys)
        while len(entries):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (hash_keys(keys) >> self._shift).view(np.int64)

    def _holds_other(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        diff_bits = self.keys.take(entries, axis=0) ^ keys
        return ((diff_bits[:, 0] | diff_bits[:, 1] | diff_bits[:, 2]) != 0) & (
            entries >= 0
        )
