"""Arrays and a priority queue that spill to disk when they exceed one in-memory block."""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

RUNS_PER_MERGE = 4


@dataclass(frozen=True)
class ScratchSpace:
    """A task's spill directory. Its files are anonymous, so they are deleted once unreferenced."""

    folder: str
    block: int = 1 << 17

    def array(self, length: int, dtype) -> np.ndarray:
        """Allocate a zeroed array: in memory up to ``block`` elements, otherwise memory-mapped."""
        if length <= self.block:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(length,)))

    def blocks(self, length: int) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` ranges that split an array of this length into blocks."""
        return [
            (start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class SpillArray:
    """An append-only, file-backed array whose length is not known in advance."""

    def __init__(self, scratch: ScratchSpace, dtype):
        self._file = tempfile.TemporaryFile(dir=scratch.folder)
        self._dtype = dtype
        self.length = 0

    def append(self, values) -> None:
        """Append a chunk of values to the file."""
        self._file.write(np.ascontiguousarray(values, self._dtype).data)
        self.length += len(values)

    def finish(self) -> np.ndarray:
        """Close the file and return its contents as a read-only memory-mapped array."""
        with self._file as file:
            file.flush()
            if not self.length:
                return np.zeros(0, self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))


@dataclass(slots=True)
class _SortedRun:
    keys: np.ndarray
    values: np.ndarray
    tier: int = 0


class DiskQueue:
    """An external-memory priority queue for batches of items. Equal keys pop in FIFO order.

    Implemented as a sequence heap (Sanders, 2000): sorted runs in the same tier are merged into a
    longer run, which keeps the number of runs logarithmic. Runs larger than a block are stored on
    disk and are only written and read sequentially.
    """

    def __init__(self, scratch: ScratchSpace, runs: list[_SortedRun] | None = None):
        self._scratch = scratch
        self._runs = runs or []
        self._sources = np.zeros(0, np.int64)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of items, which must already be sorted by key."""
        if len(keys):
            self._runs.append(_SortedRun(keys, values))
        while (
            len(self._runs) >= RUNS_PER_MERGE
            and self._runs[-RUNS_PER_MERGE].tier == self._runs[-1].tier
        ):
            self._runs[-RUNS_PER_MERGE:] = [self._merge(self._runs[-RUNS_PER_MERGE:])]

    def peek(self, max_per_run: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted prefix of the queue, reading at most ``max_per_run`` items per run."""
        cutoffs = [
            (run.keys[max_per_run - 1], i)
            for i, run in enumerate(self._runs)
            if len(run.keys) > max_per_run
        ]
        counts = [len(run.keys) for run in self._runs]
        if cutoffs:
            cutoff_key, cutoff_run_index = min(cutoffs)
            counts = [
                run.keys[:max_per_run].searchsorted(
                    cutoff_key, "right" if i <= cutoff_run_index else "left"
                )
                for i, run in enumerate(self._runs)
            ]
        keys = np.concatenate(
            [run.keys[:count] for run, count in zip(self._runs, counts)]
        )
        values = np.concatenate(
            [run.values[:count] for run, count in zip(self._runs, counts)]
        )
        order = keys.argsort(kind="stable")
        self._sources = np.arange(len(counts)).repeat(counts)[order]
        return keys[order], values[order]

    def discard(self, count: int) -> None:
        """Remove the first ``count`` items returned by the preceding :meth:`peek`."""
        counts_per_run = np.bincount(self._sources[:count]).tolist()
        for run, n_consumed in zip(self._runs, counts_per_run):
            if n_consumed:
                run.keys, run.values = run.keys[n_consumed:], run.values[n_consumed:]
        self._runs = [run for run in self._runs if len(run.keys)]

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop all items in key order, one block at a time."""
        while self._runs:
            keys, values = self.peek(max(self._scratch.block // len(self._runs), 1))
            self.discard(len(keys))
            yield keys, values

    def _merge(self, runs: list[_SortedRun]) -> _SortedRun:
        length = sum(len(run.keys) for run in runs)
        first_run = runs[0]
        keys = self._scratch.array(length, first_run.keys.dtype)
        values = self._scratch.array(length, first_run.values.dtype)
        offset = 0
        for block_keys, block_values in DiskQueue(self._scratch, runs).drain():
            block_slice = slice(offset, offset + len(block_keys))
            keys[block_slice], values[block_slice], offset = (
                block_keys,
                block_values,
                block_slice.stop,
            )
        return _SortedRun(keys, values, first_run.tier + 1)
