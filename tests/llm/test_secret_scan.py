"""Tests for secret detection and redaction. All keys and passwords are fake."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from linkrank.llm.randomness import ALPHABETS, infer_alphabet, log_p_value
from linkrank.llm.secret_scan import (
    GRADES_PER_LOG_UNIT,
    redact_secrets,
    scan_secrets,
    compute_structure_cutoffs,
)
from tests.llm.support import CONFLICTING_COLUMNS, sort_rows, make_edge_case_documents
from tests.support import collect_by_key, get_executed_plan, rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
STRUCTURED_NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "THIS_IS_A_LONG_CONSTANT_NAME",
    "org/articles/2020/how-to-bake-bread",
    "12345678901234567890123",
    "------------------------------",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
]


def find_baseline_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def generate_fake_keys(n_per_encoding: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.choice([24, 32, 44, 88])))
        for alphabet in ALPHABETS.values()
        for _ in range(n_per_encoding)
    ]


def test_spans_match_python_regex_code_point_offsets(documents):
    rng = random.Random(3)
    fragments = [*"\"' :=\n😀éſK", "token", "PassWord", "api_key", "ſecret", "AKIA"]
    fragments += ["QX7Z" * 4, "09af" * 3]
    corpus = [(100 + i, "".join(rng.choices(fragments, k=60))) for i in range(400)]
    corpus += [
        (98, "token=token = abcdefg passwd: 'hunter22'"),
        (99, "é secret=abcdef " * 3_000),
    ]
    corpus += make_edge_case_documents()
    actual = [
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != "random"])
        for row in scan_secrets(documents(corpus)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_baseline_spans(text)) for doc_id, text in corpus
    )
    assert {kind for _, spans in actual for *_, kind in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_randomness_checks_detect_keys_and_ignore_structured_strings(documents):
    keys = generate_fake_keys(30)
    corpus = [
        (i, f"é {value}, then")
        for i, value in enumerate(keys + STRUCTURED_NON_SECRETS * 20)
    ]
    detected = {
        corpus[row.doc_id][1][span.start : span.end]
        for row in scan_secrets(documents(corpus)).collect()
        for span in row.secrets
        if span.kind == "random"
    }
    assert detected <= set(keys) and len(detected) >= 0.96 * len(keys)


def test_infers_narrowest_matching_alphabet(table):
    encodings = {
        "c0ffee": "hex",
        "C0FFEE": "upper hex",
        "Q7": "base32",
        "word": "base62",
    }
    encodings |= {
        "2024": "base62",
        "a+B1": "base64",
        "a_B1": "base64url",
        "z9": "base36",
    }
    values_df = table([(value,) for value in encodings], "value string")
    actual = collect_by_key(values_df.select("value", infer_alphabet(F.col("value"))))
    assert actual == {value: ALPHABETS[name] for value, name in encodings.items()}


def test_p_values_of_random_keys_are_approximately_uniform(table):
    values_df = table([(key,) for key in generate_fake_keys(150)], "value string")
    p_values = [
        p for (p,) in rows(values_df.select(F.exp(log_p_value(F.col("value")))))
    ]
    for alpha in (0.01, 0.1, 0.5):
        rejection_rate = sum(p <= alpha for p in p_values) / len(p_values)
        assert rejection_rate == pytest.approx(alpha, abs=0.025 + 0.1 * alpha)


def test_computes_benjamini_hochberg_cutoff_per_length_bucket(table, documents):
    short_values = [key[:20] for key in generate_fake_keys(20)] + [
        word[:20] for word in STRUCTURED_NON_SECRETS
    ] * 3
    values_df = table([(value,) for value in short_values], "value string")
    log_p_values = sorted(
        log_p for (log_p,) in rows(values_df.select(log_p_value(F.col("value"))))
    )
    grades = [int(-GRADES_PER_LOG_UNIT * log_p) for log_p in log_p_values]
    significant_grades = [
        grade
        for rank, grade in enumerate(grades, 1)
        if math.exp(-grade / GRADES_PER_LOG_UNIT) <= 0.05 * rank / len(grades)
    ]
    cutoffs = compute_structure_cutoffs(
        documents(enumerate([*short_values, "a" * 500])), 0.05
    )
    assert len(cutoffs) == 2 and cutoffs[min(cutoffs)] == min(significant_grades)


def test_redaction_changes_only_secrets(documents):
    secret_docs = [(50, f'é token = "{"0a1f" * 8}" and AKIA{"Q7" * 9}.')]
    docs = documents(make_edge_case_documents() + secret_docs).withColumn(
        "n_chars", F.lit(-1)
    )
    redacted_df = redact_secrets(docs, "#", length_column="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert rows(redacted_df.select(*CONFLICTING_COLUMNS).distinct()) == [
        tuple(CONFLICTING_COLUMNS)
    ]
    expected = [(*row, -1) for row in make_edge_case_documents()] + [
        (50, 'é token = "#" and #.', 20)
    ]
    assert rows(redacted_df.select("doc_id", "text", "n_chars")) == sort_rows(expected)


def test_redacts_all_secrets_in_long_text(documents):
    redacted_df = redact_secrets(documents([(1, "é secret=abcdef " * 100_000)]), "#")
    assert redacted_df.first().text == "é secret=# " * 100_000


def test_scan_uses_no_shuffle_or_python_udf(spark, data_root, documents):
    plan = get_executed_plan(
        scan_secrets(spark.read.parquet(str(data_root / "sf0.001/documents.parquet")))
    )
    assert not re.search("Exchange|Python|InArrow", plan)
    assert (
        rows(scan_secrets(documents([]))) == rows(redact_secrets(documents([]))) == []
    )
