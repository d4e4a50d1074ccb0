import pytest
import regex

from linkrank.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.support import (
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

BENCHMARK_ITEMS = [(i, generate_text(500 + i, 5 + 4 * i)) for i in range(20)]
BENCHMARK_ITEMS += [
    (20, BENCHMARK_ITEMS[3][1].upper()),
    (21, None),
    (22, ""),
    (23, "One"),
    (None, generate_text(600, 30)),
]
BENCHMARK_ITEMS += [
    (24, generate_text(11, 180_000)[700_000:700_400]),
    (25, generate_text(7, 20)),
    (26, generate_text(10, 20)),
]


def shingles(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force_contamination(
    corpus: list[tuple], benchmark: list[tuple]
) -> list[tuple]:
    items = {
        frozenset(shingles(text)): item_id for item_id, text in reversed(benchmark)
    }
    report = []
    for doc_id, text in corpus:
        doc_shingles = shingles(text)
        candidates = [
            (-len(item & doc_shingles) / len(item), candidate_id)
            for item, candidate_id in items.items()
            if item
        ]
        matches = sort_rows(
            candidate for candidate in candidates if -candidate[0] >= 0.8
        )
        neg_containment, item_id = matches[0] if matches else (0, None)
        report.append((doc_id, bool(matches), len(matches), -neg_containment, item_id))
    return report


def make_contaminated_documents() -> list[tuple]:
    """Return the edge-case documents plus documents that contain benchmark items.

    Items appear verbatim, uppercased, truncated near the threshold, and split in half.
    """
    texts = [
        f"{generate_text(1, 400)} {BENCHMARK_ITEMS[2][1]}; {BENCHMARK_ITEMS[9][1]} {generate_text(600, 30)}"
    ]
    for i, (_, item) in enumerate(BENCHMARK_ITEMS[:20]):
        words = item.split()
        texts += [
            f"{generate_text(i, 50 * i)}\n“{item.upper()}” {generate_text(-i, 99)}"
        ]
        texts += [
            " ".join(words[: len(words) * percent // 100])
            for percent in (75, 80, 83, 90)
        ]
        half = len(words) // 2
        texts += [" ".join([*words[:half], generate_text(i, 2_000), *words[half:]])]
    return make_edge_case_documents() + list(enumerate(texts, 100))


@pytest.fixture(scope="module")
def benchmark(table):
    return (
        lambda items: with_conflicting_columns(table(items, "id long, text string"))
        .drop("item_id")
        .withColumnRenamed("id", "item_id")
    )


def test_report_matches_brute_force(documents, benchmark):
    expected = brute_force_contamination(make_contaminated_documents(), BENCHMARK_ITEMS)
    assert 40 < sum(row[1] for row in expected) < len(expected) - 30
    assert rows(
        contamination_report(
            documents(make_contaminated_documents()), benchmark(BENCHMARK_ITEMS)
        )
    ) == sort_rows(expected)


def test_drop_contaminated_preserves_clean_rows_without_broadcast_joins(
    documents, benchmark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("linkrank.llm.columns.MAX_BROADCAST_BYTES", -1)
    docs = documents(make_contaminated_documents())
    clean_df = drop_contaminated(docs, benchmark(BENCHMARK_ITEMS), miss_rate=0)
    rows_with_report = zip(
        make_contaminated_documents(),
        brute_force_contamination(make_contaminated_documents(), BENCHMARK_ITEMS),
    )
    expected = [row for row, report_row in rows_with_report if not report_row[1]]
    assert clean_df.columns == docs.columns
    assert rows(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_handles_empty_inputs(documents, benchmark):
    assert rows(contamination_report(documents([]), benchmark(BENCHMARK_ITEMS))) == []
    report = contamination_report(
        documents([(1, BENCHMARK_ITEMS[5][1])]), benchmark([])
    )
    assert rows(report) == [(1, False, 0, 0.0, None)]
