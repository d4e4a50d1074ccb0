"""Tests for the built-in queries and the corpus pipeline, run on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkrank.llm import queries
from linkrank.llm.__main__ import main
from linkrank.plans.checkpoints import materialize
from tests.llm import (
    test_decontamination,
    test_embedding_dedup,
    test_repeats,
    test_simhash,
)
from tests.llm.support import make_edge_case_documents
from tests.llm.test_secret_scan import find_baseline_spans
from tests.support import collect_by_key, rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read(folder, table_name: str, *columns: str) -> list[tuple]:
    records = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in records)


@pytest.fixture(scope="module")
def corpus(folder):
    return read(folder, "documents", "doc_id", "text")


def crc32_of_ids(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_packed_pieces(spark, folder, corpus, library_ids):
    token_ids = {doc_id: [*library_ids(text), 0] for doc_id, text in corpus}
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32_of_ids(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens > 0.97 * 1024 * len({piece.sequence_id for piece in pieces})


def test_token_file_contents(spark, folder, corpus, library_ids):
    expected, start = [], 0
    for doc_id, text in corpus:
        token_ids = [*library_ids(text), 0]
        expected.append((doc_id, start, len(token_ids), crc32_of_ids(token_ids)))
        start += len(token_ids)
    assert rows(queries.token_file_contents(spark, folder)) == expected


def test_token_counts(spark, folder, corpus, library_ids):
    counts = [
        (i, text, len(library_ids(text, queries.WORD_TOKENIZER))) for i, text in corpus
    ]
    expected = [(i, len(text.encode()), n, n > 2048) for i, text, n in counts]
    assert rows(queries.token_counts(spark, folder)) == expected


def test_balanced_shards(spark, folder, corpus):
    actual = rows(queries.balanced_shards(spark, folder))
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes") for i, t in corpus
    ]
    assert [row[:4] for row in actual] == expected
    assert {(row[4], row[6]) for row in actual} == {(shard, None) for shard in range(8)}


def test_embedding_duplicates(spark, folder):
    vectors = read(folder, "embeddings", "vec_id", "embedding", "label")
    expected = test_embedding_dedup.brute_force_duplicates(vectors)
    assert rows(queries.embedding_duplicates(spark, folder)) == expected


def test_secret_findings(spark, data_root):
    folder = str(data_root / "sf0.01")
    findings = collect_by_key(queries.secret_findings(spark, folder))
    for doc_id, text in read(folder, "documents", "doc_id", "text"):
        spans = find_baseline_spans(text, whole_matches=True)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        kind_counts = Counter(kind for *_, kind in spans)
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert findings[doc_id][:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )
        assert set(formatted_spans) <= set(findings[doc_id][4].split(","))
    assert any(row[0] for row in findings.values())
    assert (
        np.mean([bool(row[4]) for row in findings.values() if not any(row[:3])]) < 0.02
    )


def test_assignment_span_starts_at_keyword(spark, documents, tmp_path):
    # These are fake test credentials.
    text = f'😀 Token = "{"a" * 24}" password=short'
    documents([(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert collect_by_key(queries.secret_findings(spark, str(tmp_path)))[1][:4] == (
        1,
        0,
        1,
        digest,
    )


def test_repeated_passages(spark, folder, corpus):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, deduped in test_repeats.brute_force_remove_repeats(
            corpus, 400
        )
    ]
    assert rows(queries.repeated_passages(spark, folder)) == expected


def test_benchmark_leaks(spark, folder, corpus):
    benchmark = read(folder, "benchmark", "item_id", "text")
    expected = test_decontamination.brute_force_contamination(corpus, benchmark)
    assert rows(queries.benchmark_leaks(spark, folder)) == expected
    assert any(row[1] for row in expected)


@pytest.mark.parametrize(
    "query, statement, sample",
    [
        (queries.embedding_duplicates, queries.EMBEDDING_DUPLICATES_SQL, "sf0.1"),
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL, "sf0.01"),
    ],
    ids=["embeddings", "leaks"],
)
def test_query_matches_brute_force_sql(spark, data_root, query, statement, sample):
    folder = str(data_root / sample)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        actual = query(spark, folder)
        expected = connection.sql(statement)
        assert (actual.columns, rows(actual)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_simhash_duplicates(spark, folder, corpus):
    groups = test_simhash.brute_force_simhash_groups(corpus)
    expected = [(i, f"{fingerprint:016x}", group) for i, fingerprint, group in groups]
    assert rows(queries.simhash_duplicates(spark, folder)) == expected


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    actual = collect_by_key(queries.toxicity_scores(spark, folder))
    assert all(
        row[0] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, row in actual.items()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in actual.values()
    )
    labels = read(folder, "labels", "doc_id", "toxic")
    scores, y_true = np.array(
        [(actual[i][1], is_toxic) for i, is_toxic in labels if actual[i][0]]
    ).T
    toxic_scores = scores[y_true == 1]
    clean_scores = scores[y_true == 0]
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.5).mean() > 0.8 and (clean_scores >= 0.5).mean() < 0.02


def test_cli_writes_query_result(spark, folder, corpus, tmp_path):
    main(["balanced_shards", folder, str(tmp_path / "shards")])
    assert pq.read_table(tmp_path / "shards").num_rows == len(corpus)


def run_pipeline_stages(spark, docs, folder) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, docs, folder)).rows
        assert name == "packing" or results[name].dtypes == docs.dtypes
        docs = results[name]
    return results


def test_each_stage_processes_previous_stage_output(
    spark, folder, corpus, documents, library_ids
):
    edge_cases = [
        (None if i is None else -abs(i), text) for i, text in make_edge_case_documents()
    ]
    # This is a fake test password.
    secret_docs = [(-20, "Log in with password = not-a-real-one and wait.")]
    results = run_pipeline_stages(
        spark, documents(corpus + edge_cases + secret_docs), folder
    )
    pieces = results.pop("packing")
    non_toxic, deduped, decontaminated, redacted = (
        rows(r.select("doc_id", "text")) for r in results.values()
    )

    toxic_ids = {i for i, label in read(folder, "labels", "doc_id", "toxic") if label}
    assert len(toxic_ids & {i for i, _ in non_toxic}) < len(toxic_ids) / 2 and len(
        non_toxic
    ) > 0.8 * len(corpus)
    groups = test_simhash.brute_force_simhash_groups(non_toxic)
    assert Counter(deduped) == {
        row: 1 for row, (i, _, min_id) in zip(non_toxic, groups) if i == min_id
    }
    benchmark = read(folder, "benchmark", "item_id", "text")
    report = test_decontamination.brute_force_contamination(deduped, benchmark)
    assert (
        decontaminated
        == [row for row, report_row in zip(deduped, report) if not report_row[1]]
        != deduped
    )
    assert [i for i, _ in redacted] == [
        i for i, _ in decontaminated
    ] and redacted != decontaminated
    assert not any(find_baseline_spans(text) for _, text in redacted)
    n_tokens = sum(len(library_ids(text)) + 1 for _, text in redacted)
    assert rows(pieces.groupBy().sum("length")) == [(n_tokens,)]


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(pieces) == [] and {"doc_id", "sequence_id", "ids"} <= set(
        pieces.columns
    )
