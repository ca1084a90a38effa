"""Predefined queries for the corpus operators. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm import (
    classifier,
    decontamination,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    quality_rules,
    secret_scan,
    substring_dedup,
    token_counts,
)
from landledger.llm.corpus import read_table, repartition_if_small

QUALITY_THRESHOLD = 0.3
SECRET_MASK = "[REDACTED]"
WEIGHT_CYCLE = (1.0, 2.0, 3.0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold (of five). Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def tokens_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, then incrementally update the count after masking secrets."""
    tokenizer = token_counts.load_tokenizer()
    docs = secret_scan.with_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    tokenized_docs = token_counts.with_token_trees(docs, tokenizer).withColumn(
        "before", F.col("n_tokens")
    )
    edits = F.transform(
        "secrets", lambda span: span.withField("replacement", F.lit(SECRET_MASK))
    )
    return token_counts.apply_edits(tokenized_docs, edits, tokenizer).select(
        "doc_id",
        F.col("before").alias("n_tokens"),
        F.size("secrets").cast("long").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarise removed and kept bytes per document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return substring_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the base pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    base_kinds = secret_scan.BASE_KINDS
    return secret_scan.with_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's text statistics against others with the same language and source."""
    return quality_rules.assess_quality(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights 1, 2 and 3 assigned round-robin."""
    docs = _read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first, and return each document's remaining text."""
    return line_dedup.remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed_lines"), "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep in each class."""
    classes = near_dedup.with_duplicate_classes(_read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "class_size", "kept")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and largest word overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_benchmark_overlaps(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.coalesce(F.array_max("overlaps.matched_words"), F.lit(0)).alias(
            "matched_words"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1)
    model = language_model.train_language_model(
        repartition_if_small(docs.filter(~is_held_out))
    )
    return language_model.score_documents(repartition_if_small(docs), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on four of the five folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = classifier.train_classifier(docs, labels.filter(~is_held_out))
    return classifier.with_scores(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
