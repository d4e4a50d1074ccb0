"""Batch and array utilities for Arrow-based operators running in Python workers."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this size to keep index arrays small.
SLICE_BYTES = 1 << 18


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` between consecutive bounds."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def iter_row_slices(
    bounds: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole rows spanning about ``target_size`` each, given the row bounds."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + target_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in their ``text`` column."""
    for batch in batches:
        if len(batch):
            yield from (
                batch[row_slice]
                for row_slice in iter_row_slices(flatten_bytes(batch["text"])[1])
            )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric keys so no group is split; yield ``(batch, group_bounds)``."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(*(combined[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield combined[: starts[-1]], starts
        pending = combined[starts[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which a new run of equal values starts in any of the columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
