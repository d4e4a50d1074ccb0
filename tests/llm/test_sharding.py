from collections import defaultdict
from itertools import accumulate

import pytest

from linkrank.llm.sharding import shard_documents
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, rows

PLAIN_DOCUMENTS = [
    (i, generate_text(i % 2_500, 5 + i % 2_500 % 40)) for i in range(3_000)
]
CORPORA = {
    "plain": PLAIN_DOCUMENTS,
    "a third are copies": PLAIN_DOCUMENTS
    + [(10_000 + i, generate_text(-1, 25)) for i in range(1_500)],
    "odd": make_edge_case_documents(),
    "one row": [(1, None)],
}


@pytest.mark.parametrize("name", CORPORA)
def test_shards_are_balanced_and_slots_are_contiguous(documents, name):
    result = shard_documents(documents(CORPORA[name]), n_shards=7).collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(
        CORPORA[name]
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in result)
    assert all(
        result[0][column] == column
        for column in set(CONFLICTING_COLUMNS) - {"size", "shard", "slot"}
    )

    shards = [[row for row in result if row.shard == shard] for shard in range(7)]
    for shard in shards:
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
    total_size = sum(row.size for row in result)
    max_size = max(row.size for row in result)
    for i, boundary in enumerate(
        accumulate(sum(row.size for row in s) for s in shards), 1
    ):
        assert abs(boundary - total_size * i / 7) <= max(
            0.001 * total_size / 7, max_size / 2
        )


def test_small_groups_of_duplicate_texts_share_a_shard(documents):
    corpus = [(i, generate_text(i % 400, 10)) for i in range(1_200)] + [
        (-1, generate_text(1, 100))
    ]
    shards_by_text = defaultdict(set)
    for row in shard_documents(documents(corpus), tolerance=0).collect():
        shards_by_text[row.text].add(row.shard)
    assert {len(shard_ids) for shard_ids in shards_by_text.values()} == {1}


def test_sharding_uses_one_shuffle_and_no_python_udf(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_executed_plan(shard_documents(docs))
    assert (
        plan.count("+- Exchange") == 1
        and "Python" not in plan
        and "InArrow" not in plan
    )


def test_empty_input_returns_no_rows(documents):
    assert rows(shard_documents(documents([]))) == []
