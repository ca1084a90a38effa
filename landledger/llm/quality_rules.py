"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules apply first: a minimum word count and a limit on repetition. The statistics of the
remaining documents are transformed to be approximately normal, and a document is rejected when its
Mahalanobis distance from the robust centre of its stratum is too large. Everything here runs in
the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    pack_and_join,
    group_key,
    bind_once,
    row_key,
    store,
    sanitize_text,
    unpack_row,
)
from landledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    join_strata,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Feature name -> (SQL expression over the text statistics, minimum standard deviation).
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.04),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.05),
    "variety": ("ln(n_distinct_words) / ln(n_words)", 0.025),
    "repeated_lines": ("n_dup_lines / n_lines", 0.15),
}

# Ratios are noisy for short texts. At this word count, the noise doubles their variance.
_NOISY_WORDS = 50

# Stratification columns, from finest to coarsest.
_STRATUM_LEVELS = (("lang", "source"), ("lang",), ())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def count_words_in_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1))
            )

        return bind_once(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_covered_words,
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, bind_once(F.sort_array(indexed), count_words_in_duplicates)
        ).otherwise(0)

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return bind_once(ngrams, count_from_ngrams)


def text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts for a non-null text column."""

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def compute_statistics(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return bind_once(
            F.array(words, lines), lambda pair: build_counts(text, pair[0], pair[1])
        )

    return bind_once(text, compute_statistics)


def _compute_verdicts(
    docs: DataFrame,
    support: float = 0.6,
    confidence: float = 0.9999,
    min_stratum: int = 30,
) -> DataFrame:
    stratum_keys = [F.xxhash64(group_key(*columns)) for columns in _STRATUM_LEVELS]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    doc_stats = docs.select(
        "doc_id",
        *row_key(group_key(*_STRATUM_LEVELS[0])),
        F.array(*stratum_keys).alias("strata"),
        F.inline(F.array(text_statistics(sanitize_text()))),
    )
    features = {
        name: F.when(~base_failed, F.expr(formula))
        for name, (formula, _) in FEATURES.items()
    }
    doc_stats = store(
        doc_stats.withColumns({"base_failed": base_failed, **features}),
        "text-statistics",
    )

    # Assign each document to its finest stratum that meets the minimum size.
    valid_docs = doc_stats.filter("NOT base_failed")
    points = valid_docs.select(F.explode("strata").alias("stratum"), *FEATURES)
    eligible_strata = store(
        points.groupBy("stratum").count().filter(F.col("count") >= min_stratum),
        "strata",
    )
    n_strata = eligible_strata.count()
    stratified_docs = doc_stats.withColumn("stratum", F.col("strata")[0])
    for level in range(1, len(_STRATUM_LEVELS)):
        resolved_stratum = F.nvl2("count", "stratum", F.col("strata")[level])
        with_counts = join_strata(stratified_docs, eligible_strata, n_strata, "left")
        stratified_docs = with_counts.withColumn("stratum", resolved_stratum).drop(
            "count"
        )

    ridges = {name: ridge for name, (_, ridge) in FEATURES.items()}
    estimates = fit_robust_estimates(
        join_strata(points, eligible_strata, n_strata, "left_semi"), ridges, support
    )
    squared_distance = F.col("squared_distance") * n_words / (n_words + _NOISY_WORDS)
    is_outlier = F.coalesce(
        squared_distance > chi_square_quantile(confidence, len(FEATURES)), F.lit(False)
    )
    return estimates.measure(stratified_docs, "left").select(
        "doc_id",
        *ROW_KEY,
        *STATISTICS,
        "base_failed",
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
        F.sqrt(squared_distance).alias("distance"),
    )


def assess_quality(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, `STATISTICS`, ``base_failed``, ``kept`` and ``distance``.

    Null or empty texts have no words and fail the base rules. Rows that fail them have a null
    distance and are excluded from the estimates. Texts are processed in full, regardless of length.
    A null language or source is treated as its own value. Duplicate rows are each counted and get
    the same verdict, as do all rows in a stratum with identical statistics. Other columns are
    ignored.

    Args:
        docs: Documents with ``lang`` and ``source`` columns.
        **options: ``support``, the fraction of each stratum assumed to be inliers (default 0.6);
            ``confidence``, the fraction of normally distributed documents that would be kept
            (default 0.9999); and ``min_stratum``, the minimum stratum size (default 30). A smaller
            (language, source) stratum falls back to the whole language, and then to the whole
            corpus. If the corpus is also too small, only the base rules apply.
    """
    return _compute_verdicts(docs, **options).drop(*ROW_KEY)


def drop_low_quality_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the unmodified rows that `assess_quality` marks as ``kept``."""
    verdicts = store(
        _compute_verdicts(docs, **options).select(*ROW_KEY, "kept"), "verdicts"
    )
    rejected = verdicts.filter("NOT kept").distinct()
    return unpack_row(
        pack_and_join(docs, rejected, group_key(*_STRATUM_LEVELS[0])).filter(
            F.col("kept").isNull()
        )
    )
