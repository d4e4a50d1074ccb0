from collections import Counter
from itertools import chain, groupby, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from linkrank.llm.packing import (
    solve_subset_sum,
    minimum_slack_patterns,
    pack_documents,
    padded_sequences,
)
from tests.llm.support import make_edge_case_documents, generate_text
from tests.support import rows


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_optimal(histogram, capacity):
    solution = solve_subset_sum(histogram, capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert all(count <= histogram[length] for length, count in solution.items())
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_pattern_count_stays_small_for_large_piece_counts():
    counts = np.random.default_rng(0).integers(1, 10**9, 256).tolist()
    histogram = dict(enumerate(counts, start=1))
    patterns = list(minimum_slack_patterns(histogram, 256))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 256
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 1_000


def test_minimum_slack_beats_first_fit_decreasing():
    patterns = list(minimum_slack_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert patterns == [({5: 1, 3: 1, 2: 1}, 1), ({4: 2, 2: 1}, 1)]


def test_packs_every_token_exactly_once_without_gaps(
    documents, vocabulary, library_ids
):
    corpus = make_edge_case_documents() + [
        (100 + i, generate_text(i, i % 50)) for i in range(400)
    ]
    corpus += [(1_000 + i, "the same length") for i in range(200)]
    pieces = pack_documents(documents(corpus), vocabulary, capacity=128).collect()

    expected = Counter()
    for doc_id, text in corpus:
        ids = [*library_ids(text), 0]
        starts = range(0, len(ids), 128)
        expected.update(
            (doc_id, len(ids), start, *ids[start : start + 128]) for start in starts
        )
    assert expected == Counter(
        (p.doc_id, p.doc_tokens, p.start, *np.frombuffer(p.ids, "<u2").tolist())
        for p in pieces
    )

    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    padding = 0
    for expected_id, (sequence_id, sequence_pieces) in enumerate(
        groupby(pieces, lambda p: p.sequence_id)
    ):
        n_tokens = 0
        for piece in sequence_pieces:
            assert piece.offset == n_tokens and 2 * piece.length == len(piece.ids)
            n_tokens += piece.length
        assert sequence_id == expected_id and n_tokens <= 128
        padding += 128 - n_tokens
    assert padding < 2 * 128


def test_sequences_concatenate_pieces_and_pad_to_capacity(
    documents, vocabulary, library_ids
):
    corpus = {i: generate_text(i, i % 9) for i in range(40)}
    pieces = pack_documents(documents(corpus.items()), vocabulary, capacity=64)
    sequences = padded_sequences(pieces, vocabulary, capacity=64, pad_id=300).collect()
    assert sorted(i for sequence in sequences for i in sequence.doc_ids) == list(corpus)
    for sequence in sequences:
        doc_tokens = [[*library_ids(corpus[i]), 0] for i in sequence.doc_ids]
        assert sequence.lengths == list(map(len, doc_tokens))
        assert (
            np.frombuffer(sequence.ids, "<u2").tolist()
            == [*chain(*doc_tokens), *[300] * 64][:64]
        )


def test_empty_input_returns_no_rows(documents, vocabulary):
    assert rows(pack_documents(documents([]), vocabulary)) == []
