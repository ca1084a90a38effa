"""Test budget fitting against brute force, and source mixes against their targets."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landledger.llm import queries
from landledger.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    nearest_subset_sum,
    plan_mix,
)
from landledger.session import session_settings
from landledger.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    split_words,
)


def make_weights_df(spark, **weights):
    return create_literal_df(
        spark, list(weights.items()), "source string, weight double"
    )


def make_sized_documents_df(spark, **sizes_by_source):
    rows = [
        ("w " * size, "en", source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def totals_per_source(plan_df):
    return collect_rows(
        plan_df.groupBy("source", "target").agg(F.expr("sum(size * copies)"))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 400),
)
def test_nearest_subset_sum_matches_brute_force(histogram, budget):
    sizes, counts = np.array(list(histogram.items())).T
    selected_counts = nearest_subset_sum(sizes, counts, budget)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert (
        abs(sizes @ selected_counts - budget) == min_error
        and all(0 <= selected_counts)
        and all(selected_counts <= counts)
    )


def test_large_budget_is_met_exactly_and_proportionally():
    sizes = np.arange(3, 3003)
    counts = np.full(3000, 10**7)
    budget = int(1.4 * (sizes @ counts)) + 1
    selected_counts = fit_budget(sizes, counts, budget, 3)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1.4, atol=0.01
    )


def test_upsampling_is_uneven_only_when_one_document_dominates():
    assert fit_budget(np.array([1000, 10]), np.array([1, 10]), 1150, 3).tolist() == [
        1,
        15,
    ]
    assert fit_budget(np.array([1000, 10]), np.array([1, 10]), 1300, 3).tolist() == [
        1,
        30,
    ]


def test_excess_budget_is_redistributed_until_no_cap_is_exceeded(spark):
    docs_df = make_sized_documents_df(
        spark, a=[10] * 86, b=[5, 5], c=[10] * 12, unweighted=[10]
    )
    plan_df = plan_mix(docs_df, make_weights_df(spark, a=1.0, b=3.0, c=2.0, absent=9.0))
    assert totals_per_source(plan_df) == [
        ("a", 610.0, 610),
        ("b", 30.0, 30),
        ("c", 360.0, 360),
        ("unweighted", 0.0, 0),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_sized_documents_df(spark, a=[7] * 900, b=[7] * 300)
    weights_df = make_weights_df(spark, a=1.0, b=1.0)
    copy_counts = collect_rows(plan_mix(docs_df, weights_df), "doc_id", "copies")
    assert Counter(copies for _, copies in copy_counts) == {0: 300, 1: 600, 2: 300}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_rows(
                plan_mix(docs_df.repartition(5), weights_df), "doc_id", "copies"
            )
            == copy_counts
        )
    assert (
        collect_rows(plan_mix(docs_df, weights_df, seed=1), "doc_id", "copies")
        != copy_counts
    )
    expected_copies = [
        (doc_id, copy + 1) for doc_id, copies in copy_counts for copy in range(copies)
    ]
    assert (
        collect_rows(mix_sources(docs_df, weights_df), "doc_id", "copy")
        == expected_copies
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    docs_df = make_documents_df(
        spark, [(doc_id, "w", "en", source) for doc_id, source in enumerate(sources)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == dict(
            zip(sources, [1, 2, 3] * 3)
        )


def test_mixing_handles_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1.0,)))
    assert totals_per_source(plan_df) == [
        ("web", 59522.0, 60000),
        ("wiki", 720.0, 720),
        (None, 240.0, 240),
    ]
    assert plan_df.count() == 11 and preserves_extra_columns(plan_df, "size", "copies")
    empty_df = make_documents_df(spark, [])
    assert (
        mix_sources(empty_df, assign_cyclic_weights(empty_df, (1.0,))).collect() == []
    )


def test_sample_corpus_sources_meet_their_targets(spark, sample_dir, sample_docs):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in sample_docs}
    assert {row.doc_id: row.size for row in rows} == sizes
    word_totals = defaultdict(int)
    for row in rows:
        assert row.taken <= 3 * row.size
        word_totals[row.source, row.target] += row.taken
    assert all(abs(total - target) <= 0.5 for (_, target), total in word_totals.items())
    assert sum(target for _, target in word_totals) == pytest.approx(
        sum(sizes.values())
    )
