"""Test that token tree counts match full-text encoding, before and after edits."""

import base64
import random
from dataclasses import replace

import pytest
import tiktoken
from pyspark.sql import functions as F

from landledger.llm import queries
from landledger.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    apply_edits,
    load_tokenizer,
    with_token_trees,
)
from landledger.sources.tables import create_literal_df
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)

EDITS_TYPE = "array<struct<start bigint, end bigint, replacement string>>"
TEXT_FRAGMENTS = [
    *" \n\t'.,a1é中。😀 \x1f",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def count(tokenizer):
    entries = map(bytes.split, tokenizer.ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def run_apply_edits(spark, tokenizer, text, edits):
    docs_df = create_literal_df(
        spark, [(text, edits)], f"text string, edits {EDITS_TYPE}"
    )
    return apply_edits(
        with_token_trees(docs_df, tokenizer), F.col("edits"), tokenizer
    ).first()


def generate_random_edits(rng, text):
    offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
    edits = [
        (
            start,
            min(end, start + rng.choice((0, 1, 3, 99))),
            generate_random_text(rng, 12),
        )
        for start, end in zip(offsets[::2], offsets[1::2])
    ]
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return edits, text


def generate_random_text(rng, max_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.mark.parametrize("segment_chars", [1, 8])
def test_counts_stay_exact_through_successive_edits(
    spark, tokenizer, count, segment_chars
):
    tokenizer = replace(tokenizer, segment_chars=segment_chars)
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        text = generate_random_text(rng, 60)
        first_edits, edited_text = generate_random_edits(rng, text)
        rows.append((text, first_edits, *generate_random_edits(rng, edited_text)))
    docs_df = create_literal_df(
        spark,
        rows,
        f"text string, first {EDITS_TYPE}, second {EDITS_TYPE}, final string",
    )
    edited_df = apply_edits(
        with_token_trees(docs_df.coalesce(2), tokenizer), F.col("first"), tokenizer
    )
    for row in apply_edits(edited_df, F.col("second"), tokenizer).collect():
        assert (row.text, row.n_tokens) == (row.final, count(row.final))
        for sums in row.token_tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_edit_reencodes_only_nearby_text(spark, tokenizer, count):
    row = run_apply_edits(
        spark, tokenizer, generate_text(1, 50_000), [(100_000, 100_004, "a new phrase")]
    )
    assert row.n_tokens == count(row.text) and 0 < row.reencoded_chars < 600


def test_handles_null_overlapping_and_out_of_range_edits(spark, tokenizer, count):
    edits = [
        (8, 99, "!"),
        (2, 5, "x"),
        (1, 3, None),
        (None, 1, "y"),
        None,
        (-4, None, ">"),
    ]
    row = run_apply_edits(spark, tokenizer, "0123456789", edits)
    assert (row.text, row.n_tokens) == (">0567!", count(">0567!"))
    assert run_apply_edits(spark, tokenizer, None, [(0, 0, "new")]).text == "new"
    assert run_apply_edits(spark, tokenizer, None, None).text is None


def test_counts_tokens_in_edge_case_rows(spark, tokenizer, count):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (10, "ab" * 80_000 + " " * 150_000 + "z")]
    )
    result_df = apply_edits(
        with_token_trees(docs_df, tokenizer), F.lit(None).cast(EDITS_TYPE), tokenizer
    )
    assert [row.n_tokens == count(row.text) for row in result_df.collect()] == [
        True
    ] * 12
    assert preserves_extra_columns(result_df)
    assert with_token_trees(make_documents_df(spark, []), tokenizer).collect() == []


def test_counts_tokens_in_long_whitespace_run(spark, tokenizer):
    assert (
        with_token_trees(make_documents_df(spark, [" " * 1_100_000]), tokenizer)
        .first()
        .n_tokens
        == 1_100_000
    )


def test_masking_secrets_updates_token_counts(spark, sample_dir, sample_docs, count):
    rows_by_id = {
        row.doc_id: row
        for row in queries.tokens_after_masking(spark, sample_dir).collect()
    }
    assert [rows_by_id[doc["doc_id"]].n_tokens for doc in sample_docs] == [
        count(doc["text"]) for doc in sample_docs
    ]
    assert any(row.n_edits for row in rows_by_id.values())
    assert all(
        (row.n_tokens_edited < row.n_tokens) == (row.n_edits > 0)
        for row in rows_by_id.values()
    )
