"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landledger.llm import queries
from landledger.llm.substring_dedup import remove_repeated_substrings
from landledger.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)


def reference_substring_dedup(texts, min_length):
    """Map each text to its removed spans and its remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows_per_text = [
        [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(
        window for windows in windows_per_text for window in windows
    )
    results = {}
    for text, data, windows in zip(texts, encoded_texts, windows_per_text):
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window_counts[window] > 1:
                removed_mask[start : start + min_length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[text] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def assert_matches_reference(docs_df, min_length, **options):
    result_df = remove_repeated_substrings(docs_df, min_length, **options)
    rows = result_df.collect()
    expected = reference_substring_dedup([row.text for row in rows], min_length)
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.text
        ]
    return result_df


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 40]), min_size=1
    ),
    st.integers(1, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments, max_lcp):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    suffix_array, rank = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array, rank, max_lcp).tolist() == [
        0,
        *np.minimum(expected_lcp, max_lcp),
    ]


@pytest.mark.parametrize(
    ("length", "group_pieces"), [(12, 1024), (12, 1), (17, 3), (1, 50)]
)
def test_small_alphabet_dedup_matches_reference_regardless_of_sharding(
    spark, length, group_pieces
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab\0é", k=rng.randint(0, 400))) for _ in range(60)]
    assert_matches_reference(
        make_documents_df(spark, texts), length, group_pieces=group_pieces
    )


def test_dedup_handles_boundaries_overlaps_and_frequent_passages(spark):
    base_text = generate_text(1, 400).encode("ascii", "ignore").decode()
    texts = [
        *(f"<{base_text[:199]}>", f"[{base_text[:199]}]"),
        *(f"<{base_text[300:500]}>", f"[{base_text[300:500]}]"),
        *(base_text[600:700], base_text[700:800], base_text[600:800]),
        *("(" + "q" * 200 + ")", "(" + "w" * 201 + ")", "xyz" * 30_000),
        *(
            f"{generate_text(i, 30)} {base_text[900:1200]} {generate_text(-i, 9)}"
            for i in range(2, 202)
        ),
    ]
    result_df = assert_matches_reference(
        make_documents_df(spark, texts), 200, group_pieces=16
    )
    modified_ids = collect_rows(
        result_df.filter("size(removed_spans) > 0 AND doc_id < 10"), "doc_id"
    )
    assert modified_ids == [(2,), (3,), (8,), (9,)]


def test_dedup_handles_edge_case_rows(spark):
    assert preserves_extra_columns(
        assert_matches_reference(make_documents_df(spark, make_edge_case_rows()), 200)
    )
    assert_matches_reference(make_documents_df(spark, []), 200)


def test_sample_corpus_dedup_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    reference_results = reference_substring_dedup([text for _, text in docs], 200)
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text in docs
        for spans, kept_bytes in [reference_results[text]]
    ]
    assert collect_rows(queries.repeated_substrings(spark, data_dir)) == expected
