"""Test text statistics and robust estimates against references, and filtering against labels."""

import random
from collections import Counter

import numpy as np
import pytest

from landledger.llm import queries, robust_covariance
from landledger.llm.quality_rules import (
    STATISTICS,
    drop_low_quality_documents,
    assess_quality,
)
from landledger.llm.robust_covariance import chi_square_quantile, fit_robust_estimates
from landledger.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    runs_python,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_statistics_match_reference_including_edge_cases(spark):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "😀|", "\r", "\n", " \x0b"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 90))) for i in range(10, 400)
    ] + make_edge_case_rows()
    result_df = assess_quality(make_documents_df(spark, rows)).select(
        "doc_id", *STATISTICS, "base_failed"
    )
    assert_same_rows(
        result_df.collect(), [(row[0], *reference_statistics(row[1])) for row in rows]
    )


def test_chi_square_quantile_matches_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


@pytest.mark.parametrize("broadcast_strata", [10, 0])
def test_estimate_is_robust_to_25_percent_outliers(
    spark, monkeypatch, broadcast_strata
):
    monkeypatch.setattr(robust_covariance, "BROADCAST_STRATA", broadcast_strata)
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([5, -5], [[1, 0.95], [0.95, 1]], 1500)
    # The outliers are in the normal range on each axis and detectable only through correlation.
    points = np.vstack((inliers, rng.normal([6.5, -6.5], 0.3, (500, 2))))
    points_df = create_literal_df(
        spark,
        [(1, i, *xy) for i, xy in enumerate(points)],
        "stratum long, at int, x double, y double",
    )
    distances_df = fit_robust_estimates(points_df, {"x": 0.01, "y": 0.01}, 0.6).measure(
        points_df
    )
    sq_distances = np.array(collect_rows(distances_df, "at", "squared_distance"))[:, 1]
    assert sq_distances[:1500].max() < min(
        chi_square_quantile(0.9999, 2), sq_distances[1500:].min()
    )
    assert np.mean(sq_distances[1500:] > chi_square_quantile(0.9999, 2)) > 0.99

    # Check convergence: another concentration step (C-step) in NumPy should have little effect.
    support = points[np.argsort(sq_distances)[:1200]]
    centered = points - support.mean(axis=0)
    reference_sq_distances = np.einsum(
        "ij,jk,ik->i", centered, np.linalg.inv(np.cov(support.T)), centered
    )
    assert np.corrcoef(reference_sq_distances, sq_distances)[0, 1] > 0.999


def test_estimates_are_per_stratum_and_small_strata_fall_back_to_language(
    spark, stored_steps
):
    rows = [(i, generate_text(i, 150), "en", "web") for i in range(120)]
    rows += [(i, generate_text(i, 150).upper(), "en", None) for i in range(120, 160)]
    rows += [(i, generate_text(i, 150), "en", "rare") for i in range(160, 163)]
    rows += [
        (200, generate_text(0, 150).upper(), "en", "web"),
        (201, generate_text(0, 150), "en", None),
    ]
    rows += [
        (202, generate_text(0, 150).replace(" ", " | "), "en", "rare"),
        (203, generate_text(0, 150).upper(), "xx", "rare"),
    ]
    quality_df = assess_quality(make_documents_df(spark, rows))
    assert collect_rows(quality_df.filter("NOT kept"), "doc_id") == [
        (200,),
        (201,),
        (202,),
        (203,),
    ]
    assert not any(map(runs_python, [*stored_steps, quality_df]))


def test_document_in_two_sources_is_assessed_per_source(spark):
    rows = [(i, generate_text(i, 150), "en", "web") for i in range(40)]
    rows += [(i, generate_text(i, 150).upper(), "en", "loud") for i in range(40)]
    filtered_df = drop_low_quality_documents(
        make_documents_df(spark, [*rows, (*rows[0][:3], "loud")])
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect(), rows
    )


def test_filter_keeps_stratum_of_identical_rows(spark):
    assert (
        drop_low_quality_documents(
            make_documents_df(spark, [(1, generate_text(1, 50))] * 40)
        ).count()
        == 40
    )


def test_filter_returns_passing_edge_case_rows_unchanged(spark):
    filtered_df = drop_low_quality_documents(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").collect(),
        make_edge_case_rows()[3:-1],
    )
    assert preserves_extra_columns(filtered_df)
    assert drop_low_quality_documents(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_filtering_agrees_with_quality_labels(
    spark, sample_dir, sample_docs, sample_quality
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc["doc_id"], *reference_statistics(doc["text"])) for doc in sample_docs],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labeled_results = [
        (sample_quality.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    ]
    assert np.mean([is_kept for label, is_kept in labeled_results if label == 1]) > 0.99
    assert np.mean([is_kept for label, is_kept in labeled_results if label == 0]) < 0.05
