"""Suffix array and longest common prefix (LCP) array construction by external induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory"
(2013). A suffix is *S-type* if it is smaller than the next one, and *L-type* otherwise. The *LMS*
(leftmost S-type) suffixes, S-type suffixes that follow an L-type one, are sorted by recursing on a
reduced text of lexicographic names. Their order induces the order of the L-type suffixes in one
pass through a priority queue, which in turn induces that of the S-type suffixes in a second pass.

(Suffix, LCP) tuples are stored in disk-backed queues. The text at each recursion level is a
memory-mapped file with random access, so the heap holds only a few blocks regardless of text length.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from linkrank.llm.disk_queue import DiskQueue, ScratchSpace, SpillArray

# Each tuple is packed into one integer: the LCP in this many low bits, the suffix position above.
LCP_BITS = 20
MAX_LCP = (1 << LCP_BITS) - 1

# A lexicographic name covers the symbols from a sampled position to this many positions after it.
MAX_SAMPLE_GAP = 5

MIN_WAVE_SIZE = 64

# Blocks of suffix positions, paired with each suffix's LCP with the one listed before it.
Blocks = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(text: np.ndarray, lcp_cap: int, scratch: ScratchSpace) -> Blocks:
    """Return all suffixes in descending order, with LCP values capped at ``lcp_cap``.

    ``text`` must hold unsigned symbols and end with a unique 0 sentinel.
    """
    if not 0 < lcp_cap <= MAX_LCP:
        raise ValueError(f"common prefixes are counted up to a cap from 1 to {MAX_LCP}")
    if len(text) == 1:
        return [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    is_s_type = _classify_suffix_types(text, scratch)
    samples = _select_sample_positions(is_s_type, scratch)
    sorted_samples = _sort_samples(text, is_s_type, samples, lcp_cap, scratch)
    lms_suffixes = _extract_lms_suffixes(
        text, is_s_type, samples, sorted_samples, lcp_cap
    )
    first_pass = _induce(text, lms_suffixes, lcp_cap, scratch, downwards=False)
    l_suffixes = _filter_suffixes(first_pass, lambda pos: ~is_s_type[pos], lcp_cap)
    return _induce(
        text, _reverse_blocks(l_suffixes, scratch), lcp_cap, scratch, downwards=True
    )


def _classify_suffix_types(text: np.ndarray, scratch: ScratchSpace) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    is_s_type = scratch.array(len(text), bool)
    is_s_type[-1] = True
    for low, high in reversed(scratch.blocks(len(text) - 1)):
        symbols = text[low:high]
        next_symbols = text[low + 1 : high + 1]
        is_run_end = symbols != next_symbols
        run_types = np.append((symbols < next_symbols)[is_run_end], is_s_type[high])
        is_s_type[low:high] = run_types[np.cumsum(is_run_end) - is_run_end]
    return is_s_type


def _is_lms(is_s_type: np.ndarray, pos: np.ndarray) -> np.ndarray:
    return is_s_type[pos] & ~is_s_type[pos - 1]


def _select_sample_positions(
    is_s_type: np.ndarray, scratch: ScratchSpace
) -> np.ndarray:
    """Return the LMS positions, plus every ``MAX_SAMPLE_GAP``-th position between distant ones."""
    samples = SpillArray(scratch, np.int64)
    last_lms = -1
    for low, high in scratch.blocks(len(is_s_type)):
        pos = np.arange(low, high)
        latest_lms = np.maximum.accumulate(
            np.where(_is_lms(is_s_type, pos), pos, last_lms)
        )
        samples.append(
            pos[(latest_lms >= 0) & ((pos - latest_lms) % MAX_SAMPLE_GAP == 0)]
        )
        last_lms = latest_lms[-1]
    return samples.finish()


def _sort_samples(
    text: np.ndarray,
    is_s_type: np.ndarray,
    samples: np.ndarray,
    lcp_cap: int,
    scratch: ScratchSpace,
) -> Blocks:
    """Return indices into ``samples`` in ascending suffix order, with LCPs measured in names."""
    names, name_order = _names(text, is_s_type, samples, scratch)
    if name_order is None:
        return _reverse_blocks(sort_suffixes(names, lcp_cap, scratch), scratch)
    blocks = (name_order[low:high] for low, high in scratch.blocks(len(name_order)))
    return ((block, np.zeros_like(block)) for block in blocks)


def _names(
    text: np.ndarray, is_s_type: np.ndarray, samples: np.ndarray, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each sample's lexicographic name and, if all are unique, the indices sorted by name."""
    queue = DiskQueue(scratch)
    for low, high in scratch.blocks(len(samples)):
        window = samples[low:high, None] + np.arange(MAX_SAMPLE_GAP + 2)
        substrings = text.take(window, mode="clip").astype(text.dtype.newbyteorder(">"))
        # Include the last symbol's type so that a name also determines where the next sample is.
        substrings[:, -1] = is_s_type.take(window[:, -2], mode="clip")
        keys = substrings.view(f"S{substrings[0].nbytes}").ravel()
        order = keys.argsort(kind="stable")
        queue.push(keys[order], low + order)

    names = scratch.array(len(samples), np.min_scalar_type(len(samples)))
    order_spill = SpillArray(scratch, np.int64)
    last_key = None
    last_name = -1
    for keys, indices in queue.drain():
        ranks = last_name + np.cumsum(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        names[indices], last_key, last_name = ranks, keys[-1], ranks[-1]
        order_spill.append(indices)
    name_order = order_spill.finish()
    return names, name_order if last_name + 1 == len(names) else None


def _extract_lms_suffixes(
    text: np.ndarray,
    is_s_type: np.ndarray,
    samples: np.ndarray,
    sorted_samples: Blocks,
    lcp_cap: int,
) -> Blocks:
    """Yield the LMS suffixes among the sorted samples, converting LCPs from names to symbols."""
    last_pos = 0
    for indices, name_lcp in _filter_suffixes(
        sorted_samples, lambda i: _is_lms(is_s_type, samples[i]), lcp_cap
    ):
        pos = samples[indices]
        known_lcp = np.minimum(samples[indices + name_lcp] - pos, lcp_cap)
        yield pos, _extend_lcp(
            text, pos, np.append(last_pos, pos[:-1]), known_lcp, lcp_cap
        )
        last_pos = pos[-1]


def _induce(
    text: np.ndarray,
    seeds: Blocks,
    lcp_cap: int,
    scratch: ScratchSpace,
    downwards: bool,
) -> Blocks:
    """Yield the sorted seeds merged with all the suffixes they induce, in blocks."""
    waves, n_buffered = [], 0
    for wave in _induce_in_waves(text, seeds, lcp_cap, scratch, downwards):
        waves.append(wave)
        n_buffered += len(wave[0])
        if n_buffered >= scratch.block:
            yield tuple(map(np.concatenate, zip(*waves)))
            waves, n_buffered = [], 0
    if waves:
        yield tuple(map(np.concatenate, zip(*waves)))


def _induce_in_waves(
    text: np.ndarray,
    seeds: Blocks,
    lcp_cap: int,
    scratch: ScratchSpace,
    downwards: bool,
) -> Blocks:
    """Pop suffixes from the queue in batches (waves) and push the predecessors they induce.

    A wave stops before the first suffix that would sort after a newly induced one.

    The sort key is twice the first symbol, plus 1 for a seed, so seeds follow the induced suffixes
    with the same first symbol. ``downwards`` reverses the alphabet; the pass is otherwise the same.
    """
    max_symbol = int(text.max())
    key_type = np.min_scalar_type(2 * max_symbol + 2)
    sentinel_key = key_type.type(2 * max_symbol + 2)

    def get_sort_keys(positions: np.ndarray) -> np.ndarray:
        symbols = text[positions].astype(key_type)
        return 2 * (max_symbol - symbols if downwards else symbols)

    queue = DiskQueue(scratch)
    minima = _LcpMinima(max_symbol + 1, lcp_cap, scratch)
    for pos, lcp in seeds:
        queue.push(get_sort_keys(pos) + 1, pos << LCP_BITS | lcp)

    size = MIN_WAVE_SIZE
    last_key = np.array([sentinel_key])
    last_pos = np.zeros(1, np.int64)
    while queue:
        keys, tuples = queue.peek(size)
        pos = tuples >> LCP_BITS
        pred_keys = get_sort_keys(pos - 1)
        induces = pred_keys >= keys
        out_of_order = (
            np.minimum.accumulate(np.where(induces, pred_keys, sentinel_key)) < keys
        )
        count = int(out_of_order.argmax()) or len(keys)
        size = (
            2 * size
            if count == len(keys)
            else size * (len(keys) + 2 * count) // (2 * len(keys))
        )
        size = max(min(size, scratch.block // 8), MIN_WAVE_SIZE)
        queue.discard(count)
        key_exhausted = count < len(keys) or not queue
        keys = keys[:count]
        pos = pos[:count]
        lcp = tuples[:count] & MAX_LCP

        # A tuple's stored LCP is valid only if the previous tuple has the same key.
        key_diffs = keys ^ np.concatenate((last_key, keys[:-1]))
        lcp *= key_diffs == 0
        seed_starts = (key_diffs == 1).nonzero()[0]
        if len(seed_starts):
            prev_pos = np.concatenate((last_pos, pos))[seed_starts]
            lcp[seed_starts] = _extend_lcp(
                text, pos[seed_starts], prev_pos, np.ones_like(seed_starts), lcp_cap
            )
        last_key, last_pos = keys[-1:], pos[-1:]

        sources = induces[:count].nonzero()[0]
        composite_keys = np.sort(pred_keys[sources].astype(np.int64) * count + sources)
        new_keys, sources = np.divmod(composite_keys, count)
        new_lcp = np.minimum(minima.advance(lcp, sources, new_keys >> 1) + 1, lcp_cap)
        # Wrap around: the text's first suffix induces its last, the 0 sentinel.
        new_pos = (pos[sources] - 1) % len(text)
        yield pos, lcp

        # Emit runs of one symbol in bulk; otherwise the same few tuples are requeued every wave.
        in_run = key_exhausted and pred_keys[count - 1] == keys[-1]
        requeued = slice(new_keys.searchsorted(keys[-1], "right") if in_run else 0)
        if run_length := _shared_run_length(text, new_pos[requeued], scratch.block):
            offsets = np.arange(run_length + 1)[:, None]
            pos = new_pos[requeued] - offsets
            lcp = np.minimum(new_lcp[requeued] + offsets, lcp_cap)
            new_pos[requeued], new_lcp[requeued] = pos[-1], lcp[-1]
            pos, lcp = pos[:-1].ravel(), lcp[:-1].ravel()
            minima.advance(lcp, np.array([len(lcp) - 1]), new_keys[:1] >> 1)
            last_pos = pos[-1:]
            yield pos, lcp
        queue.push(new_keys.astype(key_type), new_pos << LCP_BITS | new_lcp)


def _shared_run_length(text: np.ndarray, positions: np.ndarray, block_size: int) -> int:
    """Count the repeats of the positions' shared symbol that precede all of them, up to a block."""
    run_length = 0
    while 0 < len(positions) * (2 * run_length + 1) <= block_size:
        preceding = text.take(
            positions - np.arange(run_length + 1, 2 * run_length + 2)[:, None],
            mode="wrap",
        )
        run_continues = (preceding == text[positions[0]]).all(axis=1)
        if not run_continues.all():
            return run_length + int(run_continues.argmin())
        run_length += len(run_continues)
    return run_length


class _LcpMinima:
    """Tracks the minimum LCP since each symbol last induced a suffix, without storing every LCP."""

    def __init__(self, n_symbols: int, lcp_cap: int, scratch: ScratchSpace):
        self._clock = 1
        self._last_use = scratch.array(n_symbols, np.int64)
        self._last_at_most = np.zeros(lcp_cap + 1, np.int64)

    def advance(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Record a wave's LCP values and return the range minimum for each of its ``sources``.

        ``sources`` must be sorted by their ``symbols``.
        """
        min_lcp = np.minimum.accumulate(lcp)[sources]
        if len(sources):
            is_repeat = np.concatenate(([False], symbols[1:] == symbols[:-1]))
            first = (~is_repeat).nonzero()[0]
            prior_min = self._last_at_most.searchsorted(
                self._last_use[symbols[first]], "right"
            )
            min_lcp[first] = np.minimum(min_lcp[first], prior_min)
            if len(first) < len(sources):
                range_min = np.minimum.reduceat(
                    np.concatenate((lcp[1:], lcp[:1])), sources
                )
                np.copyto(min_lcp[1:], range_min[:-1], where=is_repeat[1:])
            np.maximum.at(self._last_use, symbols, self._clock + sources)
        np.maximum.at(
            self._last_at_most, lcp, np.arange(self._clock, self._clock + len(lcp))
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._clock += len(lcp)
        return min_lcp


def _extend_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray, lcp_cap: int
) -> np.ndarray:
    """Extend ``lcp`` in place for pairs of suffixes known to share their first ``lcp`` symbols."""
    active = (lcp < lcp_cap).nonzero()[0]
    while len(active):
        active = active[
            text[left[active] + lcp[active]] == text[right[active] + lcp[active]]
        ]
        lcp[active] += 1
        active = active[lcp[active] < lcp_cap]
    return lcp


def _filter_suffixes(
    blocks: Blocks, predicate, lcp_cap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes matching ``predicate``, each with the minimum LCP since the last match."""
    carried_lcp = lcp_cap
    for pos, lcp in blocks:
        matches = np.flatnonzero(predicate(pos))
        min_lcp = np.minimum.reduceat(
            np.append(lcp, lcp_cap), np.append(0, matches + 1)
        )
        min_lcp[0] = min(min_lcp[0], carried_lcp)
        carried_lcp = min_lcp[-1]
        if len(matches):
            yield pos[matches], min_lcp[:-1]


def _reverse_blocks(
    blocks: Blocks, scratch: ScratchSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spill the suffixes to disk and yield them in reverse order."""
    spill = SpillArray(scratch, np.int64)
    for pos, lcp in blocks:
        spill.append(pos << LCP_BITS | lcp)
    spill.append([0])
    tuples = spill.finish()
    for low, high in reversed(scratch.blocks(len(tuples) - 1)):
        yield tuples[low:high][::-1] >> LCP_BITS, tuples[low + 1 : high + 1][
            ::-1
        ] & MAX_LCP
