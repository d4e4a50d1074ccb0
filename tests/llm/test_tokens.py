"""Tests for cached tokenization, token counts and token files."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from linkrank.llm.encoding import Encoder, Vocabulary
from linkrank.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, load_vocabulary
from linkrank.llm.token_counts import count_tokens, compute_frequent_lengths
from linkrank.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from linkrank.llm.word_table import WordTable, decode_word_keys
from tests.llm.support import sort_rows, make_edge_case_documents, generate_text
from tests.support import get_executed_plan, rows

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0  　'sStdlmrev.,!?<|>#19²éİΣß́中😀\x00",
    *(
        "  ",
        "\n\n",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "a" * 24,
        "é" * 13,
    ),
]


def test_word_table_assigns_one_index_per_distinct_key():
    keys = np.random.default_rng(0).integers(9, size=(5_000, 3)).astype(np.uint64)
    table = WordTable(9**3)
    assert (table.find(keys) == -1).all()
    indices = table.add(keys)
    assert (table.keys[indices] == keys).all() and (table.find(keys) == indices).all()
    assert table.size == len(np.unique(keys, axis=0))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_cached_encoding_matches_tokenizer_when_cache_overflows(
    spark, library_ids, monkeypatch, name
):
    monkeypatch.setattr("linkrank.llm.encoding.CACHED_WORDS", 3_000)
    monkeypatch.setattr("linkrank.llm.encoding.WORDS_PER_STEP", 500)
    vocabulary = load_vocabulary(spark, name)
    assert vocabulary.cuts
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(6_000)]
    encoder = Encoder(
        Tokenizer.from_str(vocabulary.definition.value), vocabulary.id_type, True
    )
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*library_ids(text, name), 7] for text in texts]


def test_adjacent_texts_are_encoded_independently(vocabulary, library_ids):
    texts = list(map("".join, product(["", " ", "\n", "a", "."], repeat=4)))
    ids, _ = vocabulary.encoder().encode(pa.array(texts), end_id=7)
    assert ids.tolist() == [
        token for text in texts for token in (*library_ids(text), 7)
    ]


def test_encodes_whole_texts_when_splitting_would_change_tokens(
    spark, vocabulary, tmp_path
):
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    prefix_space_vocab = Vocabulary.load(spark, str(tmp_path / "spaced.json"))
    text = generate_text(1, 50)
    assert not prefix_space_vocab.cuts
    ids, _ = prefix_space_vocab.encoder().encode(pa.array([text]), end_id=0)
    assert ids.tolist() == [*tokenizer.encode(text).ids, 0]


@pytest.mark.parametrize("table_size", [0, 50, 1 << 16])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, documents, library_ids, table_size
):
    vocabulary = load_vocabulary(spark, WORD_TOKENIZER)
    docs = documents(make_edge_case_documents())
    frequent_lengths = compute_frequent_lengths(docs, vocabulary, table_size)
    counts = [
        (i, text, len(library_ids(text, WORD_TOKENIZER)))
        for i, text in make_edge_case_documents()
    ]
    expected = [(i, len((text or "").encode()), n, n > 300) for i, text, n in counts]
    assert rows(count_tokens(docs, vocabulary, 300, frequent_lengths)) == sort_rows(
        expected
    )


def test_lookup_table_contains_most_frequent_pretokens(documents, vocabulary):
    docs = documents([(i, f"once{'x' * i} often often sometimes") for i in range(9)])
    frequent_lengths = compute_frequent_lengths(docs, vocabulary, table_size=2)
    assert sorted(decode_word_keys(frequent_lengths.words.keys)) == [
        " often",
        " sometimes",
    ]


def test_count_tokens_avoids_shuffle_and_handles_empty_input(
    spark, data_root, documents, vocabulary
):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert "Exchange" not in get_executed_plan(count_tokens(docs, vocabulary))
    assert rows(count_tokens(documents([]), vocabulary)) == []


def test_token_files_round_trip_in_doc_id_order(
    spark, documents, vocabulary, library_ids, tmp_path
):
    # The last text has more tokens than fit in one record batch.
    corpus = (
        make_edge_case_documents()
        + [(100 + i, generate_text(i, 40)) for i in range(60)]
        + [(50, "😀 " * 600_000)]
    )
    output_dir = str(tmp_path / "token files")
    write_token_files(documents(corpus), vocabulary, output_dir, sequence_length=100)
    result = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert [(row.doc_id,) for row in result] == sort_rows((i,) for i, _ in corpus)
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result[:-1]]),
    ]
    stored = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u2").tolist()) for row in result
    )
    assert stored == Counter((i, *library_ids(text), 0) for i, text in corpus)


def test_sequence_reads_are_zero_copy(
    spark, documents, vocabulary, library_ids, settings, tmp_path
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus = [(i, generate_text(i, 30) + "!") for i in range(80)]
    write_token_files(documents(corpus), vocabulary, str(tmp_path), sequence_length=64)
    (tmp_path / "tokens-of-a-lost-attempt.arrow").write_bytes(b"ARROW1")
    manifest = read_manifest(spark, str(tmp_path)).orderBy("first_sequence").collect()
    assert len(manifest) > 1

    token_stream = []
    for entry in manifest:
        token_file = TokenFile(str(tmp_path / entry.file))
        assert len(token_file) == entry.n_sequences and entry.first_token == len(
            token_stream
        )
        for ids, mask in token_file:
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == [
        token for _, text in corpus for token in (*library_ids(text), 0)
    ]
    assert read_token_files(spark, str(tmp_path)).count() == len(corpus)


def test_token_files_round_trip_empty_input(spark, documents, vocabulary, tmp_path):
    write_token_files(documents([]), vocabulary, str(tmp_path))
    assert rows(read_token_files(spark, str(tmp_path))) == []
