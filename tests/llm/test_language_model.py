"""Test the language model's token counts, probability normalisation and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landledger.llm import queries
from landledger.llm.language_model import score_documents, train_language_model
from landledger.llm.log_bilinear import Architecture, LogBilinear
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

SMALL_ARCHITECTURE = Architecture(classes=6)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(
                math.log10((count + 0.5) / smoothed_total) for count in token_counts
            ),
        )
        for doc_id, text, *_ in rows
        for token_counts in [[counts[token] for token in reference_tokenize(text)]]
    ]


def test_word_probabilities_sum_to_one_in_any_context(spark):
    model = train_language_model(
        make_documents_df(spark, [generate_text(seed, 100) for seed in range(30)]),
        SMALL_ARCHITECTURE,
    )
    words, counts = zip(*model.counts.collect())
    word_symbols = model.symbols.of(pa.array(words))
    oov_symbols = len(model.symbols.words) + np.arange(model.symbols.endings)
    network = LogBilinear(SMALL_ARCHITECTURE, model.masses, model.parameters)
    for context in ([0, 0, 0], [3, 35, 1]):
        stream = np.array(
            [[*context, symbol] for symbol in range(SMALL_ARCHITECTURE.symbols)]
        ).ravel()
        log_probs = network.log_probabilities(stream, np.arange(3, len(stream), 4))
        prob_per_count = np.exp(log_probs) / model.masses
        total = (
            prob_per_count[word_symbols] @ (np.array(counts) + 0.5)
            + 0.5 * prob_per_count[oov_symbols].sum()
        )
        assert total == pytest.approx(1, abs=1e-5)


def test_learns_dependency_between_words_two_positions_apart(spark):
    rng = random.Random(9)

    def make_text(shift):
        return " ".join(
            f"a{n} b{rng.randrange(5)} c{(n + shift) % 5}"
            for n in rng.choices(range(5), k=50)
        )

    model = train_language_model(
        make_documents_df(spark, [make_text(0) for _ in range(400)]), SMALL_ARCHITECTURE
    )
    scores = collect_rows(
        score_documents(make_documents_df(spark, [make_text(0), make_text(1)]), model),
        "doc_id",
        "score",
        "base_score",
    )
    (_, unshifted_score, unigram_score), (_, shifted_score, _) = scores
    assert (
        shifted_score < unigram_score < 1.25 * 100 * math.log10(1 / 5) < unshifted_score
    )


@pytest.mark.parametrize("training", [slice(None), slice(4, 7), slice(0)])
def test_scores_edge_case_rows_with_any_training_set(spark, training):
    rows = make_edge_case_rows()
    model = train_language_model(
        make_documents_df(spark, rows[training]), SMALL_ARCHITECTURE, passes=1
    )
    scored_rows = score_documents(make_documents_df(spark, rows), model).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows],
        reference_scores([row[1] for row in rows[training]], rows),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert score_documents(make_documents_df(spark, []), model).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_docs
):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [text for doc_id, text in docs if doc_id not in held_out_ids]
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows],
        reference_scores(training_texts, docs),
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(reference_tokenize(text)) for text in training_texts)
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out_rows)
