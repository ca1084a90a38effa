"""Test MinHash against weighted Jaccard similarity, and duplicate classes against brute force."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from landledger.llm import queries
from landledger.llm.bag_minhash import compute_signatures
from landledger.llm.near_dedup import drop_near_duplicates, with_duplicate_classes
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    replace_words,
    split_words,
)


@cache
def numbered_shingles(text):
    words = split_words(text.lower())
    shingle_counts = Counter(
        " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
    )
    return {
        (shingle, occurrence)
        for shingle, count in shingle_counts.items()
        for occurrence in range(count)
    }


def is_near(one, other):
    one = numbered_shingles(one)
    other = numbered_shingles(other)
    return 9 * len(one & other) >= 4 * (len(one) + len(other))


def reference_near_dedup(texts):
    roots = brute_force_components(texts, is_near)
    class_ids = [texts.index(roots[text]) for text in texts]
    return [
        (doc_id, class_id, class_ids.count(class_id), doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3], [4]),
        ([5, 1], [7, 1]),
        ([1000, 3, 1], [700, 9, 200]),
        ([1] * 50, [1] * 40 + [3] * 10),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    num_trials, num_hashes = 300, 64
    bag_ids = np.repeat(np.arange(num_trials), len(one))
    elements = np.random.default_rng(0).integers(
        2**63, size=len(bag_ids), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        compute_signatures(bag_ids, elements, np.tile(weights, num_trials), num_hashes)
        for weights in (one, other)
    )
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.012)
    assert estimates.var() == pytest.approx(
        jaccard * (1 - jaccard) / num_hashes, rel=0.3
    )


def test_duplicate_classes_match_brute_force(spark):
    rng = random.Random(7)
    template = generate_text(2, 70)
    variants = [
        replace_words(generate_text(1, 150), *rng.sample(range(150), i % 7))
        for i in range(150)
    ]
    templated = [f"{template} {generate_text(i, 6 + i % 20)}" for i in range(100, 160)]
    sliding_windows = [
        " ".join(split_words(generate_text(3, 300))[i : i + 100])
        for i in range(0, 200, 10)
    ]
    repeated = [f"{generate_text(4, 30)} " * repeats for repeats in (2, 9, 10)]
    texts = [
        *variants,
        *templated,
        *rng.sample(sliding_windows, 20),
        *repeated,
        "a b",
        "A  b",
        "b a",
        "a",
    ]
    result_df = with_duplicate_classes(make_documents_df(spark, texts))
    assert collect_rows(
        result_df, "doc_id", "class_id", "class_size", "kept"
    ) == reference_near_dedup(texts)
    assert preserves_extra_columns(result_df, "kept")


def test_dedup_keeps_one_edge_case_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, make_edge_case_rows())
    )
    expected = [make_edge_case_rows()[i] for i in (0, 3, 5, 6, 8, 9, 10)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source").collect(), expected
    )
    assert preserves_extra_columns(deduplicated_df)
    assert with_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_duplicate_classes_match_brute_force(
    spark, sample_dir, sample_docs
):
    expected = reference_near_dedup([doc["text"] for doc in sample_docs])
    assert collect_rows(queries.near_duplicate_classes(spark, sample_dir)) == expected
