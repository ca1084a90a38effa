"""Test the classifier for held-out accuracy, invalid label handling and label leakage."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from landledger.llm import queries
from landledger.llm.classifier import ClassifierSettings, train_classifier, with_scores
from landledger.llm.corpus import read_table
from landledger.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)

FAST_SETTINGS = ClassifierSettings(buckets=1 << 14, epochs=2)


def make_labels_df(spark, *rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def test_classifies_unseen_words_by_subword_features(spark):
    def make_text(doc_id):
        return " ".join(
            f"{word}{doc_id}{'wax' if doc_id % 2 else 'chy'}"
            for word in generate_text(doc_id, 20).split()
        )

    docs_df = make_documents_df(spark, [make_text(doc_id) for doc_id in range(300)])
    labels_df = make_labels_df(spark, *((doc_id, doc_id % 2) for doc_id in range(200)))
    model = train_classifier(docs_df, labels_df, FAST_SETTINGS)
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in collect_rows(
            with_scores(docs_df, model), "doc_id", "score"
        )[200:]
    )
    assert np.array_equal(
        train_classifier(docs_df.repartition(7), labels_df, FAST_SETTINGS).parameters,
        model.parameters,
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    invalid_labels = [(None, 1), (2, None), (3, 7), (8, 0), (8, 1), (99, 1)]
    untrained_model = train_classifier(
        docs_df, make_labels_df(spark, *invalid_labels), FAST_SETTINGS
    )
    assert collect_rows(with_scores(docs_df, untrained_model), "score") == [(0.5,)] * 11

    trained_model = train_classifier(
        docs_df,
        make_labels_df(spark, *invalid_labels, (1, 0), (4, 1), (7, 1), (7, 1)),
        FAST_SETTINGS,
    )
    scored_df = with_scores(docs_df, trained_model)
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    assert 0 < scores[1] == scores[2] == scores[3] < 0.5 < scores[4] < 1
    assert preserves_extra_columns(scored_df, "score")
    empty_df = make_documents_df(spark, [])
    assert (
        with_scores(
            empty_df, train_classifier(empty_df, make_labels_df(spark), FAST_SETTINGS)
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_quality, tmp_path
):
    rows = collect_rows(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        predicted == sample_quality[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in sample_quality
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95

    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(queries.quality_scores(spark, str(tmp_path))) == rows
