"""Tests for the disk-backed queue, induced suffix sorting and substring deduplication."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from linkrank.llm import repeats
from linkrank.llm.disk_queue import DiskQueue, ScratchSpace
from linkrank.llm.induced_sort import sort_suffixes
from linkrank.llm.repeats import remove_repeats
from tests.llm.support import make_edge_case_documents, generate_text
from tests.support import rows


def encode_symbols(data: bytes) -> np.ndarray:
    return np.append(np.frombuffer(data, np.uint8).astype(np.uint16) + 1, np.uint16(0))


def brute_force_remove_repeats(corpus: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in corpus]
    window_counts = Counter(
        hash(t[pos : pos + window]) for t in texts for pos in range(len(t) - window + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(corpus, texts):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[hash(text[pos : pos + window])] > 1:
                removed[pos : pos + window] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        results[
            doc_id,
            len(text),
            n_spans,
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        ] += 1
    return results


def assert_valid_suffix_array(data: bytes, max_lcp: int, scratch: ScratchSpace) -> None:
    blocks = sort_suffixes(encode_symbols(data), max_lcp, scratch)
    suffixes, lcp = (np.concatenate(parts).tolist() for parts in zip(*blocks))
    assert suffixes == sorted(
        range(len(data) + 1), key=lambda pos: data[pos:], reverse=True
    )
    common_prefixes = (
        os.path.commonprefix([data[a:], data[b:]]) for a, b in pairwise(suffixes)
    )
    assert lcp == [0, *(min(len(prefix), max_lcp) for prefix in common_prefixes)]


def remove_repeats_with_spark(docs, window: int) -> Counter:
    result = remove_repeats(docs, window).collect()
    return Counter(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in result
    )


def test_disk_queue_order_is_stable_across_spills(tmp_path):
    queue = DiskQueue(ScratchSpace(str(tmp_path), block=16))
    rng = np.random.default_rng(0)
    pushed = []
    for _ in range(150):
        keys = np.sort(rng.integers(20, size=rng.integers(12)))
        queue.push(keys, np.arange(len(pushed), len(pushed) + len(keys)))
        pushed += keys.tolist()
    popped = np.concatenate([values for _, values in queue.drain()])
    assert popped.tolist() == sorted(range(len(pushed)), key=pushed.__getitem__)
    assert not queue and not os.listdir(tmp_path)


@pytest.mark.parametrize("block", [1, 5, 1_000])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, block):
    rng = random.Random(block)
    for _ in range(40):
        data = bytes(
            rng.choices(range(rng.choice([1, 2, 3, 256])), k=rng.randrange(90))
        )
        data = rng.choice([data, data[:9] * 11 + data, bytes(sorted(data)) * 2])
        assert_valid_suffix_array(
            data, rng.choice([1, 4, 400]), ScratchSpace(str(tmp_path), block)
        )


def test_long_runs_and_short_periods_sort_in_few_iterations(tmp_path, monkeypatch):
    data = b"b" * 900 + b"a" + b"b" * 700 + b"c" + b"buy now " * 600 + b"b" * 900 + b"a"
    peek_calls, original_peek = [], DiskQueue.peek
    monkeypatch.setattr(
        DiskQueue, "peek", lambda *args: peek_calls.append(1) or original_peek(*args)
    )
    assert_valid_suffix_array(data, 400, ScratchSpace(str(tmp_path)))
    assert len(peek_calls) < 200


def test_peak_sort_memory_is_well_below_suffix_array_size(tmp_path):
    text = encode_symbols((generate_text(1, 22_000) + generate_text(1, 1_000)).encode())
    tracemalloc.start()
    n_suffixes = sum(
        len(suffixes)
        for suffixes, _ in sort_suffixes(text, 50, ScratchSpace(str(tmp_path), 1_024))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_suffixes == len(text) and peak < 8 * len(text) / 3


def test_remove_repeats_matches_brute_force_on_edge_cases(documents):
    passage = generate_text(20, 100)
    line = generate_text(21, 5) + "\n"
    corpus = make_edge_case_documents() + [
        (20, f"{generate_text(22, 50)} {passage} {generate_text(23, 50)}"),
        (
            21,
            f"{passage}|{generate_text(24, 300)}|{generate_text(11, 180_000)[900_000:900_400]}",
        ),
        (22, generate_text(25, 80) + line * 700 + generate_text(26, 80)),
        (23, "y" * 400),
        (24, "z" * 401),
        (25, passage[:200]),
        (26, passage[200:450]),
    ]
    assert remove_repeats_with_spark(
        documents(corpus), 400
    ) == brute_force_remove_repeats(corpus, 400)


def test_splitting_skewed_anchors_finds_all_repeats(
    documents, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("linkrank.llm.repeats.CROWDED_ANCHOR", 5)
    monkeypatch.setattr("linkrank.llm.columns.MAX_BROADCAST_BYTES", -1)
    rng = random.Random(0)
    shared_passages = [generate_text(seed, 1 + 2 * seed) for seed in range(6)]
    corpus = [
        (
            i,
            " ".join(
                rng.choice(
                    [*shared_passages, generate_text(100 + rng.randrange(150), 4)]
                )
                for _ in range(4)
            ),
        )
        for i in range(120)
    ]
    assert remove_repeats_with_spark(
        documents(corpus), 36
    ) == brute_force_remove_repeats(corpus, 36)


def test_periodic_text_across_documents_is_collapsed_before_splitting(
    documents, monkeypatch
):
    monkeypatch.setattr(repeats, "CROWDED_ANCHOR", 5)
    window_counts = []
    original_regions = repeats._regions

    def regions_spy(pieces, *sizes):
        window_counts.append(pieces.selectExpr("sum(length(text) - 119)").first()[0])
        return original_regions(pieces, *sizes)

    monkeypatch.setattr(repeats, "_regions", regions_spy)
    corpus = [
        (i, f"{generate_text(i, 9)} {'buy now ' * (200 + i)}{generate_text(-i, 9)}")
        for i in range(1, 30)
    ]
    assert remove_repeats_with_spark(
        documents(corpus), 120
    ) == brute_force_remove_repeats(corpus, 120)
    assert len(window_counts) == 3 and window_counts[2] < window_counts[0] / 20


def test_empty_input_returns_no_rows(documents):
    assert rows(remove_repeats(documents([]))) == []


def test_spill_dir_must_be_a_mounted_path(documents):
    with pytest.raises(ValueError, match="mounted"):
        remove_repeats(documents([]), spill_dir="hdfs:///spill")
