"""Small synthetic corpora and helpers for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import LONG_MAX, LONG_MIN

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    key key_id key_text row count size shard slot probe place node start end offset length spans
    words hashes score target item item_id redacted value ids task rank content space least
""".split()

_SYLLABLES = "ba ke ri so tu mel nor thi an que zé ül ña ing ko".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return documents that cover edge cases.

    Includes null and empty texts, null and duplicate ids, duplicate rows, special characters
    and a very long text.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "One"),
        (5, "two  WORDS\n\n\nthen   more's 'll  x　y 12345!! \x00 <|endoftext|> end "),
        (
            6,
            "İstanbul ΣΊΣΥΦΟΣ é 中文没有空格的句子也很长很长很长很长 😀😀 a\r\nb\n\n<|endoftext|>",
        ),
        (7, generate_text(7, 150)),
        (7, generate_text(7, 150)),
        (8, generate_text(8, 90)),
        (8, generate_text(9, 90)),
        (None, generate_text(10, 120)),
        (None, None),
        (LONG_MIN, "x" * 700),
        (LONG_MAX, generate_text(11, 180_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def sort_rows(records) -> list[tuple]:
    """Sort tuples with nulls first, matching :func:`tests.support.rows`."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def min_id_per_component(ids: list, edges) -> list:
    """Return the minimum non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    component_ids = (
        [ids[row] for row in component if ids[row] is not None]
        for component in components
    )
    return [min(member_ids, default=None) for member_ids in component_ids]
