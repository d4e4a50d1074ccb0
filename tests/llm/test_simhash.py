import random
from itertools import combinations

import numpy as np
import xxhash

from linkrank.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.support import (
    sort_rows,
    min_id_per_component,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    ngrams = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(ngram, seed=42) for ngram in ngrams], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_groups(corpus: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in corpus]
    fingerprints = [simhash(text) for _, text in corpus]
    return list(
        zip(
            ids,
            fingerprints,
            min_id_per_component(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


def make_near_duplicate_documents() -> list[tuple]:
    texts = [
        generate_text(i % 5 + 30, 600) + " " + generate_text(i, i // 5)
        for i in range(60)
    ]
    return make_edge_case_documents() + list(enumerate([*texts, texts[0].upper()], 100))


def test_groups_match_brute_force(documents):
    expected = brute_force_simhash_groups(make_near_duplicate_documents())
    assert len({row[2] for row in expected}) + 10 < len({row[1] for row in expected})
    actual = rows(simhash_groups(documents(make_near_duplicate_documents())))
    assert sort_rows(
        (i, fingerprint % 2**64, group) for i, fingerprint, group in actual
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    corpus = make_near_duplicate_documents()
    docs = documents(make_near_duplicate_documents())
    representatives = {
        row
        for row, (i, _, group) in zip(corpus, brute_force_simhash_groups(corpus))
        if i == group
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id", "text")) == sort_rows(representatives)


def test_splitting_skewed_cells_preserves_connected_components(table, monkeypatch):
    monkeypatch.setattr("linkrank.llm.simhash.MAX_CELL", 12)
    rng = random.Random(0)
    bit_masks = [-(2**63), *(1 << bit for bit in range(0, 63, 3))]
    fingerprints = list(
        {12_345 ^ sum(rng.sample(bit_masks, rng.randrange(4, 9))) for _ in range(700)}
    )
    edges = rows(
        link_similar_fingerprints(
            table([(fingerprint,) for fingerprint in fingerprints], "node long"), 3
        )
    )
    actual = min_id_per_component(
        fingerprints, [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    )
    assert actual == min_id_per_component(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 20 < len(set(actual)) < len(fingerprints) / 2


def test_empty_input_returns_no_rows(documents):
    assert rows(simhash_groups(documents([]))) == []
