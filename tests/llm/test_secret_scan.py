"""Test base secret detection against reference regexes, and the linking of weak candidates."""

import hashlib
import random
import re

from landledger.llm import queries
from landledger.llm.secret_scan import BASE_KINDS, with_secrets
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_TOKEN = "madeUp/Example0" * 2


def reference_spans(text):
    rules = (
        (ASSIGNMENT_PATTERN, re.A | re.I, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 0, 20),
        ("[0-9a-f]+", 0, 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, (pattern, flags, group, min_length) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(spark, *texts, **options):
    rows = (
        with_secrets(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "TOKEN",
        "toKen",
        "api_key",
        "secret",
        *"=:\"' \n😀Z",
        "AKIA",
        "A1B2C3D4",
        "abcdef012345",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(1000)]
    rows = with_secrets(make_documents_df(spark, texts)).collect()
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind in BASE_KINDS
        ] == reference_spans(row.text)
    assert {span.kind for row in rows for span in row.secrets} >= set(BASE_KINDS)


def test_weak_candidates_alone_are_not_reported(spark):
    texts = [
        "pwd=tiny",
        FAKE_TOKEN,
        "user: ada",
        f"see https://docs.example/{FAKE_TOKEN}",
        "user=ada host=db.example",
    ]
    assert collect_secrets(spark, *texts) == [[]] * 5


def test_complementary_candidates_are_reported_together(spark):
    texts = [
        "user: ada\npwd=tiny",
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}",
        "pg://ada:tiny@db.example:5432/x",
        "token=abcdef login=ada",
    ]
    assert collect_secrets(spark, *texts) == [
        [("identifier", "user: ada"), ("weak_secret", "pwd=tiny")],
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_TOKEN)],
        [
            ("endpoint", "pg://ada:tiny@db.example:5432"),
            ("identifier", "ada"),
            ("weak_secret", "tiny"),
        ],
        [("assign", "token=abcdef"), ("identifier", "login=ada")],
    ]


def test_candidates_are_linked_only_within_max_distance_and_scope(spark):
    gaps = [" " * 10, " " * 11, "\n \n", "\n[next]\n"]
    results = collect_secrets(
        spark, *(f"user=ada{gap}pwd=tiny" for gap in gaps), reach=10
    )
    assert list(map(len, results)) == [2, 0, 0, 0]


def test_scan_handles_edge_case_rows(spark):
    result_df = with_secrets(
        make_documents_df(
            spark, [*make_edge_case_rows(), (10, "user=ada pwd=tiny; " * 20_000)]
        )
    )
    assert sorted(len(row.secrets) for row in result_df.collect()) == [0] * 11 + [
        40_000
    ]
    assert preserves_extra_columns(result_df)
    assert with_secrets(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_spans_and_digests_match_reference(
    spark, sample_dir, sample_docs
):
    expected = []
    for doc in sample_docs:
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_rows(queries.secret_spans(spark, sample_dir)) == sorted(expected)
