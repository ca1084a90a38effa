"""A fastText-style supervised subword classifier (Joulin et al., 2017).

Each word and its character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities. Two
special tokens capture information lost in mean pooling: one marks the end of each text, and one
marks each word that repeats the previous word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    sizes_to_offsets,
    decode_code_points,
    iter_row_blocks,
    mix64,
    iter_text_blocks,
    expand_runs,
)
from landledger.llm.averaging import train_averaged_epoch, parameter_views
from landledger.llm.corpus import store, sanitize_text
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_NUM_LABELS = 2
_EXAMPLES_PER_TASK = 2000

# Every example updates the output layer, so it uses a lower learning rate than the embeddings.
_OUTPUT_STEP = 0.05

# Words never contain whitespace, so these special tokens cannot collide with a real word.
_END, _AGAIN = "\n", "\t\v\f\r"


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    Attributes:
        buckets: The number of hash buckets (rows) in the embedding table.
        dimensions: The embedding size.
        gram_chars: The character n-gram lengths, including word boundary markers.
        epochs: The number of passes over the training examples.
        learning_rate: The initial SGD learning rate, which decays with each epoch.
        max_examples: The maximum number of labelled ids to train on, sampled by hash if exceeded.
        seed: The random seed for sampling, weight initialization and example order.
    """

    buckets: int = 1 << 17
    dimensions: int = 8
    gram_chars: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    learning_rate: float = 1.0
    max_examples: int = 12_000
    seed: int = 0

    @property
    def shapes(self) -> tuple[tuple[int, ...], ...]:
        """The shapes of the embedding table, output weights and output biases."""
        return (
            (self.buckets, self.dimensions),
            (self.dimensions, _NUM_LABELS),
            (_NUM_LABELS,),
        )


@dataclass(frozen=True)
class Classifier:
    """A trained classifier."""

    settings: ClassifierSettings
    parameters: np.ndarray


class _SubwordFeatures:
    """The tokens in a batch of texts and the hashed features of each distinct token.

    Attributes:
        tokens: The vocabulary index of each token.
        owners: The text index of each token.
        features: The embedding table row of each word or n-gram feature.
        holders: The vocabulary index of the word each feature belongs to.
        sizes: The feature count of each vocabulary word.
    """

    def __init__(self, texts: pa.Array, settings: ClassifierSettings) -> None:
        words = TokenizedTexts(texts)
        encoded = words.spellings().dictionary_encode()
        tokens = encoded.indices.to_numpy() + 2
        text_ids = expand_runs(np.diff(words.bounds))[0]
        repeat_text_ids = text_ids[1:][
            (tokens[1:] == tokens[:-1]) & (text_ids[1:] == text_ids[:-1])
        ]
        self.tokens = np.concatenate(
            (np.zeros(len(texts), int), np.ones(len(repeat_text_ids), int), tokens)
        )
        self.owners = np.concatenate((np.arange(len(texts)), repeat_text_ids, text_ids))

        vocabulary = pa.concat_arrays(
            [pa.array([_END, _AGAIN]), encoded.dictionary.cast(pa.string())]
        )
        chars, bounds = decode_code_points(
            pc.binary_join_element_wise(" ", vocabulary, " ", "")
        )
        char_word_ids = expand_runs(np.diff(bounds))[0]
        hashes = [TokenizedTexts(vocabulary, b"").hashes()]
        word_ids = [np.arange(len(vocabulary))]
        ngrams = np.ones(len(chars) + 1, np.uint64)
        for size in range(1, max(settings.gram_chars) + 1):
            ngrams = ngrams[:-1] * GOLDEN_GAMMA + chars[size - 1 :]
            if size in settings.gram_chars:
                within_word = np.flatnonzero(
                    char_word_ids[: len(ngrams)] == char_word_ids[size - 1 :]
                )
                hashes.append(mix64(ngrams[within_word]))
                word_ids.append(char_word_ids[within_word])
        high_bits = (np.concatenate(hashes) >> np.uint64(32)).view(np.int64)
        self.features = high_bits * settings.buckets >> 32
        self.holders = np.concatenate(word_ids)
        self.sizes = np.bincount(self.holders)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over the features of each text."""
        word_sums = np.bincount(self.holders, values[self.features])
        totals, counts = (
            np.bincount(self.owners, per_word[self.tokens])
            for per_word in (word_sums, self.sizes)
        )
        return totals / counts

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        offsets = sizes_to_offsets(self.sizes)
        features_by_word = self.features[np.argsort(self.holders, kind="stable")]
        tokens_by_text = self.tokens[np.argsort(self.owners, kind="stable")]
        for tokens in np.split(
            tokens_by_text, np.cumsum(np.bincount(self.owners))[:-1]
        ):
            words, counts = np.unique(tokens, return_counts=True)
            word_idx, position = expand_runs(self.sizes[words])
            buckets, inverse = np.unique(
                features_by_word[offsets[words][word_idx] + position],
                return_inverse=True,
            )
            weights = np.bincount(inverse, counts[word_idx])
            yield buckets, (weights / weights.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _run_sgd(
    settings: ClassifierSettings,
    rate: float,
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> int:
    embeddings, output_weights, biases = parameter_views(parameters, *settings.shapes)
    num_examples = 0
    for block in iter_row_blocks(batches):
        examples = zip(
            _SubwordFeatures(block["text"], settings).bags(), block["label"].to_pylist()
        )
        for (buckets, freqs), label in examples:
            vectors = embeddings.take(buckets, axis=0)
            hidden = freqs @ vectors
            grad = _softmax(hidden @ output_weights + biases)
            grad[label] -= 1
            # Divide by the squared norm of freqs so the mean's update is independent of text length.
            embeddings[buckets] = vectors - np.outer(
                freqs, rate / (freqs @ freqs) * (output_weights @ grad)
            )
            output_weights -= (
                rate * _OUTPUT_STEP * np.outer(hidden, grad) / (1 + hidden @ hidden)
            )
            biases -= rate * _OUTPUT_STEP * grad
        num_examples += len(block)
    return num_examples


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> Classifier:
    """Train a classifier on labelled documents, using their full text as the only input.

    Labels are dropped if they are not 0 or 1, have a null id, or conflict with each other. Examples
    are deduplicated. With no examples, every text scores 0.5. Training is deterministic regardless
    of input partitioning.

    Args:
        docs: The documents.
        labels: Rows of ``doc_id`` and ``label``.
        settings: The hyperparameters, including the model size and example limit.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = store(examples.drop("highest").distinct(), "examples")
    num_partitions = max(math.ceil(examples.count() / _EXAMPLES_PER_TASK), 1)

    parameters = np.zeros(sum(map(math.prod, settings.shapes)), np.float32)
    output_weights = parameter_views(parameters, *settings.shapes)[1]
    rng = np.random.default_rng(settings.seed)
    output_weights[:] = rng.normal(0, settings.dimensions**-0.5, output_weights.shape)
    for epoch in range(settings.epochs):
        shuffle_key = F.xxhash64(F.lit(settings.seed), F.lit(epoch), "doc_id", "text")
        partition_id = F.pmod(shuffle_key, num_partitions).cast("int")
        shuffled = examples.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(shuffle_key)
        rate = settings.learning_rate * (1 - epoch / settings.epochs)
        parameters = train_averaged_epoch(
            shuffled, parameters, partial(_run_sgd, settings, rate)
        )
    return Classifier(settings, parameters)


def with_scores(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for the full, untruncated text.

    Null or empty text is scored from the end-of-text token alone. Identical texts get the same
    score, and other columns are preserved.
    """
    settings = classifier.settings
    embeddings, output_weights, biases = parameter_views(
        classifier.parameters, *settings.shapes
    )
    # The output layer is linear, so it can be applied to the embeddings before mean pooling.
    projected = docs.sparkSession.sparkContext.broadcast(
        (embeddings @ output_weights).T.copy()
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = (
            _SubwordFeatures(block, settings) for block in iter_text_blocks(texts)
        )
        means = np.hstack(
            [[block.means(values) for values in projected.value] for block in blocks]
        )
        return pa.array(_softmax(means.T + biases)[:, 1])

    return docs.withColumn("score", score(sanitize_text()))
