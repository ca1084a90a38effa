"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from landledger.llm import queries
from landledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    with_benchmark_overlaps,
)
from landledger.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    replace_words,
)


def make_benchmark_df(spark, *items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def has_fuzzy_overlap(text, item):
    item = item.split()
    padded_words = [None] * len(item) + text.split() + [None] * len(item)
    window, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 1)
    return len(item) >= 8 and any(
        sum(a != b for a, b in zip(item[start : start + window], padded_words[offset:]))
        <= max_mismatches
        for start in range(len(item) - window + 1)
        for offset in range(len(padded_words) - window + 1)
    )


def test_matches_with_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = make_documents_df(
        spark,
        [
            f"before {replace_words(item, *positions)} after"
            for positions in substitutions
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, (1, item)))
    assert collect_rows(clean_df, "doc_id") == [
        (doc_id,)
        for doc_id, positions in enumerate(substitutions)
        if len(positions) == 3
    ]


@pytest.mark.parametrize("filter_bits", [7, 25])
def test_overlaps_match_brute_force(spark, filter_bits):
    rng = random.Random(8)
    items = [
        " ".join(rng.choices("abc", k=size)) for size in (7, 8, 10, 12, 13, 14, 25)
    ]
    texts = [" ".join(rng.choices("abc", k=i % 70)) for i in range(300)]
    rule = OverlapRule(filter_bits=filter_bits)
    result_df = with_benchmark_overlaps(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, *enumerate(items)),
        rule,
    )
    actual = {
        (row.doc_id, overlap.item_id)
        for row in result_df.collect()
        for overlap in row.overlaps
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_fuzzy_overlap(text, item)
    }
    assert actual == expected and len(expected) > 20


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = generate_text(2, 30)
    text = (
        "one two: " + replace_words(item, 9, 20).upper().replace(" ", ",\n") + ". Three"
    )
    result_df = with_benchmark_overlaps(
        make_documents_df(spark, [text]), make_benchmark_df(spark, (5, item))
    )
    assert list(map(tuple, result_df.first().overlaps)) == [(5, 2, 32, 28, 30)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        OverlapRule(masks=("111111",))


def test_handles_edge_case_rows_and_benchmark_items(spark):
    rows = make_edge_case_rows()
    benchmark_df = make_benchmark_df(
        spark,
        (None, rows[3][1][-200:]),
        (1, None),
        (2, ""),
        *[(3, generate_text(907, 20))] * 2,
    )
    clean_df = drop_contaminated(make_documents_df(spark, rows), benchmark_df)
    assert_same_rows(
        clean_df.select("doc_id", "text", "lang", "source").collect(),
        rows[:3] + rows[4:6] + rows[8:],
    )
    assert preserves_extra_columns(clean_df)
    assert drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).count() == len(rows)
    assert (
        with_benchmark_overlaps(make_documents_df(spark, []), benchmark_df).collect()
        == []
    )


def test_flags_exactly_the_contaminated_sample_documents(
    spark, sample_dir, sample_docs
):
    items = [
        text.split()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    ngrams = {tuple(item[i : i + 11]) for item in items for i in range(len(item) - 10)}
    contaminated_ids = [
        (doc["doc_id"],)
        for doc in sample_docs
        if not ngrams.isdisjoint(zip(*(doc["text"].split()[i:] for i in range(11))))
    ]
    flagged_df = queries.benchmark_overlaps(spark, sample_dir).filter("contaminated")
    assert collect_rows(flagged_df, "doc_id") == contaminated_ids != []
