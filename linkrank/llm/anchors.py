"""Winnowing fingerprints (anchors) that identical byte windows are guaranteed to share.

A window's anchor is the minimum hash over its fixed-length substrings (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor, so a text reduces to a small
number of *stretches*: runs of consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from linkrank.llm.workers import flatten_bytes, find_run_starts, iter_text_slices

WINDOWS_PER_STEP = 1 << 15

# Base of the polynomial hash modulo 2**64. It must be odd to have a modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = (1 << 21) - 1


def find_stretches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``text`` into rows of ``start``, ``end``, ``anchor`` and ``occurrences``.

    All windows that begin in ``[start, end)`` share that anchor. ``occurrences`` exceeds 1 only if
    the text repeats within those windows.
    """
    for batch in iter_text_slices(batches):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < window:
            continue
        change_points, anchors = _find_anchor_changes(data, window, anchor_bytes)
        starts = np.union1d(change_points, offsets[:-1])
        row_indices = np.minimum(
            np.searchsorted(offsets, starts, "right") - 1, len(batch) - 1
        )
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[row_indices + 1] - window + 1
        )
        starts, ends, row_indices = (
            column[starts < ends] for column in (starts, ends, row_indices)
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

        run_starts = find_run_starts(row_indices, anchors)
        occurrences = np.diff(run_starts, append=len(row_indices))
        row_indices = row_indices[run_starts]
        columns = {
            name: batch[name].take(row_indices)
            for name in batch.schema.names
            if name != "text"
        }
        yield pa.record_batch(
            columns
            | {
                "start": (starts[run_starts] - offsets[row_indices]).astype(np.int32),
                "end": (
                    ends[run_starts + occurrences - 1] - offsets[row_indices]
                ).astype(np.int32),
                "anchor": anchors[run_starts],
                "occurrences": occurrences.astype(np.int32),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    change_points, anchors, last_position = [], [], -1
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_STEP):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + WINDOWS_PER_STEP + window - 1], width
        )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes))
        positions = _sliding_minimum(packed, window - width + 1) & _POSITION_MASK
        changed = np.flatnonzero(
            np.diff(positions, prepend=last_position - chunk_start)
        )
        change_points.append(chunk_start + changed)
        anchors.append(hashes[positions[changed]])
        last_position = chunk_start + positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    powers, inverses = _compute_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return (
        (prefix_sums[width:] - prefix_sums[:-width])
        * inverses[: len(prefix_sums) - width]
    ).view(np.int64)


@cache
def _compute_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count + 1, _HASH_BASE, np.uint64))[1:]
    return powers, np.cumprod(np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
