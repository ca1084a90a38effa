"""Test line deduplication against a brute-force comparison of all pairs."""

import random
from bisect import bisect_left
from functools import cache

import pytest
from pyspark.sql import functions as F

from landledger.llm import line_dedup, linking, queries
from landledger.llm.line_arrays import NumPyLineRule
from landledger.llm.line_dedup import (
    LineRule,
    drop_repeated_lines,
    remove_repeated_lines,
)
from landledger.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    replace_words,
    runs_python,
    split_words,
)


@pytest.fixture(params=[LineRule, NumPyLineRule])
def rule(request):
    return request.param()


@cache
def shingles(line):
    return {line[i : i + 7] for i in range(max(len(line) - 6, 1))}


def jaccard(left, right):
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def test_keeps_first_line_of_each_connected_component(spark, stored_steps, rule):
    rng = random.Random(6)
    lines = ["", " ", "ok", "é😀", "Read more about us", "Read more about us!"]
    for seed, size in enumerate((12, 30, 30, 60, 200)):
        lines += [
            replace_words(generate_text(seed, size), *rng.sample(range(size), i % 6))
            for i in range(40)
        ]
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(120)]
    component_by_line = brute_force_components(
        "\n".join(texts).split("\n"), lambda left, right: jaccard(left, right) >= 0.8
    )
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            if split_words(line) and component_by_line[line] in seen:
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(component_by_line[line])
        expected.append((doc_id, "\n".join(retained_lines), removed_indices))
    result_df = remove_repeated_lines(make_documents_df(spark, texts), rule)
    assert collect_rows(result_df, "doc_id", "text", "removed_lines") == expected
    assert any(map(runs_python, [*stored_steps, result_df])) == isinstance(
        rule, NumPyLineRule
    )


def test_lsh_has_high_recall_just_above_threshold(spark, rule):
    originals = [generate_text(seed, 8 + seed % 80) for seed in range(2000)]
    pairs = [(line, line[: round(0.81 * (len(line) - 6)) + 6]) for line in originals]
    pairs = [pair for pair in pairs if jaccard(*pair) >= 0.8]
    lines_df = make_documents_df(
        spark, [line for pair in pairs for line in pair]
    ).select("text")
    buckets = {
        text: set(bucket_ids)
        for text, bucket_ids in rule.similarity().with_buckets(lines_df).collect()
    }
    assert len(pairs) > 1500
    assert sum(
        bool(buckets[left] & buckets[right]) for left, right in pairs
    ) >= 0.99 * len(pairs)


def test_handles_edge_case_rows(spark, rule):
    rows = make_edge_case_rows()
    result_df = drop_repeated_lines(make_documents_df(spark, rows), rule)
    # The only row whose line is removed has a null id, so it sorts after its duplicate.
    assert_same_rows(
        result_df.select("doc_id", "text", "lang", "source").collect(),
        rows[:4] + rows[5:],
    )
    assert preserves_extra_columns(result_df)
    assert remove_repeated_lines(make_documents_df(spark, []), rule).collect() == []


def test_deduplicates_non_blank_lines_regardless_of_first_character(spark):
    blank_lines = ["", " \t", "\r"]
    text = "\n".join([*blank_lines, "  indented", "\x01", "\u00a0", "😀"])
    result_df = remove_repeated_lines(make_documents_df(spark, [text, text]))
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, text),
        (1, "\n".join(blank_lines)),
    ]


def test_leaves_no_duplicate_lines_in_sample(spark, sample_dir, sample_docs):
    rows = queries.repeated_lines(spark, sample_dir).collect()
    output_lines = [
        line for row in rows for line in row.text.split("\n") if split_words(line)
    ]
    input_lines = [
        line
        for doc in sample_docs
        for line in doc["text"].split("\n")
        if split_words(line)
    ]
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(row.n_removed_lines for row in rows)
    )
    assert 0.9 * len(set(input_lines)) < len(output_lines) < len(set(input_lines))


def test_query_runs_no_python_on_executors(spark, stored_steps, tmp_path):
    texts = [generate_text(1, 200), replace_words(generate_text(1, 200), 7)]
    make_documents_df(spark, texts).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_lines(spark, str(tmp_path))
    assert collect_rows(result_df) == [(0, 0, texts[0]), (1, 1, "")]
    assert not any(map(runs_python, [*stored_steps, result_df]))


def test_binary_search_matches_bisect_left_for_any_array_size(spark):
    rows = [
        (list(range(0, 2 * size, 2)), list(range(-1, 2 * size + 1)))
        for size in range(1, 70)
    ]
    arrays_df = create_literal_df(
        spark, rows, "ordered array<bigint>, wanted array<bigint>"
    )
    results = arrays_df.select(
        "*", line_dedup._places(F.col("wanted"), F.col("ordered"))
    ).collect()
    assert len(results) == len(rows)
    for sorted_values, targets, positions in results:
        assert positions == [bisect_left(sorted_values, value) + 1 for value in targets]


def test_size_filter_prunes_candidate_pairs(spark, monkeypatch):
    # Synthetic input: every character is unique, so each adds exactly one shingle.
    line = "".join(map(chr, range(0x4E00, 0x4E00 + 46)))
    texts = [line[: size + 6] for size in (40, 32, 25, 10)]
    pair_counts, original_links = [], linking._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(linking, "_links", links_spy)
    result_df = remove_repeated_lines(
        make_documents_df(spark, texts), LineRule(bands=48, rows=1)
    )
    assert collect_rows(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, []),
        (3, []),
    ]
    assert sum(pair_counts) == 1


def test_typical_length_lines_get_same_buckets_without_binary_search(
    spark, monkeypatch
):
    texts = [generate_text(seed, seed) for seed in range(1, 150)] + [
        "ok",
        "-" * 300,
        generate_text(1, 12) * 9,
    ]
    lines_df = make_documents_df(spark, texts).select("text")
    with monkeypatch.context() as patch:
        patch.setattr(
            line_dedup, "_places", lambda *_: F.array(F.raise_error("slow").cast("int"))
        )
        linear_scan_buckets = dict(
            LineRule().similarity().with_buckets(lines_df).collect()
        )
    monkeypatch.setattr(line_dedup, "_SCANNED_HASHES", 0)
    assert linear_scan_buckets == dict(
        LineRule().similarity().with_buckets(lines_df).collect()
    )
    assert linear_scan_buckets.keys() == set(texts)


def test_compares_lines_with_repeated_shingles_without_array_distinct(
    spark, stored_steps
):
    # Synthetic input: cycles of 40 and 39 shingles, each paired with a copy that adds ten more.
    chars = "".join(map(chr, range(0x4E00, 0x4E00 + 99)))
    at_threshold = chars[:40] * 5
    below_threshold = chars[50:89] * 5
    texts = [
        at_threshold,
        at_threshold + chars[40:50],
        below_threshold,
        below_threshold + chars[89:],
    ]
    assert jaccard(*texts[2:]) < jaccard(*texts[:2]) == 0.8
    result_df = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_rows(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, []),
        (3, []),
    ]
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in stored_steps]
    comparison_plans = [plan for plan in plans if "array_union" in plan]
    assert comparison_plans and not any(
        "array_distinct" in plan for plan in comparison_plans
    )
