"""Score documents by their probability under a language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. Each frequent token has
its own symbol in a `LogBilinear` model. Rare tokens are hashed by suffix into shared symbols, and
a shared symbol's probability is divided among its tokens by their exact training counts, with
add-0.5 smoothing and a pseudocount of 0.5 for an unknown word. The model is therefore normalised
over the full vocabulary, which stays in a DataFrame regardless of its size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    sliding_uint64_view,
    flatten_bytes,
    iter_row_blocks,
    mix64,
)
from landledger.llm.averaging import train_averaged_epoch
from landledger.llm.corpus import store, sanitize_text
from landledger.llm.log_bilinear import Architecture, LogBilinear
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Words are never empty, so this is a safe end marker. Its symbol also left-pads each text.
END_TOKEN = b""

_MAX_SYMBOL_BYTES = 64
_SUFFIX_BYTES = 3
_SYMBOLS_PER_SUFFIX = 9

# Row indices within a block must fit in 16 bits.
_BLOCK_BYTES = 14 * 1024 * 1024
_ROW_BYTES = _BLOCK_BYTES >> 16

# Mini-batches start small so that a task learns even from few rows, then grow with the tokens seen.
_LEAST_STEP = 256
_GREATEST_STEP = 8192
_STEP_GROWTH = 16


@dataclass(frozen=True)
class SymbolTable:
    """Symbols for the frequent ``words`` (with ``counts``), then ``endings`` suffix hash buckets."""

    words: pa.Array
    counts: np.ndarray
    endings: int

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id of each word."""
        data, bounds = flatten_bytes(words)
        sizes = np.minimum(np.diff(bounds), _SUFFIX_BYTES)
        suffixes = sliding_uint64_view(data)[bounds[1:] - sizes] & (
            (1 << 8 * sizes) - 1
        ).view(np.uint64)
        suffix_ids = len(self.words) + (mix64(suffixes) % np.uint64(self.endings)).view(
            np.int64
        )
        word_ids = (
            pc.index_in(words.cast(pa.large_binary()), self.words)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(word_ids < 0, suffix_ids, word_ids)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only ``counts``, with one row per distinct token, is unbounded in size."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    symbols: SymbolTable
    masses: np.ndarray
    design: Architecture
    parameters: np.ndarray

    @property
    def smoothed_total(self) -> float:
        """Total token count, plus 0.5 for each known token type and for one unknown token."""
        return self.n_tokens + 0.5 * (self.n_types + 1)


class _TokenBlock:
    """A block of tokenized rows, dictionary-encoded against a block-local ``vocabulary``."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        words = TokenizedTexts(pc.ascii_lower(rows["text"]))
        encoded = words.spellings().dictionary_encode()
        self.rows = rows
        self.vocabulary = pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], pa.large_binary())]
        )
        self.tokens = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
        )
        self.sizes = np.diff(words.bounds) + 1
        self.owners = np.repeat(np.arange(len(rows), dtype=np.int32), self.sizes)

    def stream(
        self, symbol_ids: np.ndarray, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol sequence, with each text left-padded, and the token positions in it."""
        positions = np.arange(len(self.tokens)) + context_size * (self.owners + 1)
        stream = np.zeros(positions[-1] + 1, np.int64)
        stream[positions] = symbol_ids[self.tokens]
        return stream, positions

    def per_row(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1])

    def postings(self, word_mask: np.ndarray) -> pa.Array:
        """Return each selected word's posting list: one packed 16-bit row index per occurrence."""
        selected = np.flatnonzero(word_mask[self.tokens])
        packed = np.sort(
            self.tokens[selected].astype(np.int64) << 16 | self.owners[selected]
        )
        offsets = 2 * sizes_to_offsets(
            np.bincount(packed >> 16, minlength=len(word_mask))[word_mask]
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(packed.astype("<u2")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    return map(_TokenBlock, iter_row_blocks(batches, _BLOCK_BYTES, _ROW_BYTES))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_token_blocks(batches):
            words = block.vocabulary.cast(pa.binary())
            yield pa.record_batch({"word": words, "count": np.bincount(block.tokens)})

    partial_counts = texts.mapInArrow(count_partition, "word binary, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_symbol_table(counts: DataFrame, architecture: Architecture) -> SymbolTable:
    n_suffix_buckets = architecture.symbols // _SYMBOLS_PER_SUFFIX
    top_words = (
        counts.filter(F.length("word") <= _MAX_SYMBOL_BYTES)
        .orderBy(F.length("word") > 0, F.desc("count"), "word")
        .limit(architecture.symbols - n_suffix_buckets)
    )
    words, word_counts = zip(*(top_words.collect() or [(END_TOKEN, 0)]))
    return SymbolTable(
        pa.array(map(bytes, words), pa.large_binary()),
        np.array(word_counts),
        n_suffix_buckets,
    )


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    passes: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and train a language model for one epoch over all documents.

    A null or empty text contributes only its end token, and duplicate rows each count. Empty input
    gives a model with no known tokens. The weights depend on the seed and the input partitioning;
    the counts depend on neither.

    Args:
        docs: The training documents.
        architecture: The dimensions of the neural model.
        passes: Number of shards the documents are split into and trained on in turn. The per-task
            models are averaged after each shard.
        seed: Random seed for weight initialisation, token shuffling and noise sampling.
    """
    texts = docs.select(sanitize_text().alias("text"))
    counts = store(_count_tokens(texts), "token-counts")
    symbols = _build_symbol_table(counts, architecture)

    @F.arrow_udf("bigint")
    def lookup_symbols(words: pa.Array) -> pa.Array:
        return pa.array(symbols.of(words))

    token_counts, type_counts = np.zeros((2, architecture.symbols), np.int64)
    symbol_counts = counts.groupBy(lookup_symbols("word")).agg(
        F.sum("count"), F.count("*")
    )
    for symbol, *totals in symbol_counts.collect():
        token_counts[symbol], type_counts[symbol] = totals
    masses = token_counts + 0.5 * type_counts
    masses[0] = symbols.counts[0] + 0.5
    masses[len(symbols.words) :][: symbols.endings] += 0.5

    def train_partition(
        shard: int, parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> int:
        rng = np.random.default_rng([seed, shard, TaskContext.get().partitionId()])
        network = LogBilinear(architecture, masses, parameters)
        tokens_seen = 0
        for block in _iter_token_blocks(batches):
            stream, positions = block.stream(
                symbols.of(block.vocabulary), architecture.context
            )
            rng.shuffle(positions)
            while len(positions):
                batch_size = min(
                    _LEAST_STEP + tokens_seen // _STEP_GROWTH,
                    _GREATEST_STEP,
                    len(positions),
                )
                network.learn(stream, positions[:batch_size], rng)
                positions = positions[batch_size:]
                tokens_seen = tokens_seen + batch_size
        return tokens_seen

    parameters = architecture.initial_parameters(seed)
    for shard in range(passes):
        shard_texts = texts.filter(
            F.pmod(F.xxhash64(F.lit(seed), "text"), passes) == shard
        )
        parameters = train_averaged_epoch(
            shard_texts, parameters, partial(train_partition, shard)
        )
    return LanguageModel(
        counts,
        int(token_counts.sum()),
        int(type_counts.sum()),
        symbols,
        masses,
        architecture,
        parameters,
    )


def _score_symbols(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """For each block, emit a ``scored`` struct per row and a ``rare`` struct per rare word."""
    symbols = model.symbols
    masses = model.masses
    architecture = model.design
    total = model.smoothed_total
    parameters = texts.sparkSession.sparkContext.broadcast(model.parameters)

    def build_batch(block_id: int, scored: pa.Array, rare: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": np.full(len(rare), block_id), "scored": scored, "rare": rare}
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(architecture, masses, parameters.value)
        for block_id, block in enumerate(
            _iter_token_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            symbol_ids = symbols.of(block.vocabulary)
            is_rare = symbol_ids >= len(symbols.words)
            is_known = ~is_rare & (symbols.counts.take(symbol_ids, mode="clip") > 0)
            log_probs = network.log_probabilities(
                *block.stream(symbol_ids, architecture.context)
            ) / math.log(10)
            unigram_log_probs = np.log10(masses[symbol_ids] / total)
            scored = {
                "kept": block.rows["kept"],
                "place": np.arange(len(block.rows)),
                "n_tokens": block.sizes,
                "lift": block.per_row(log_probs - unigram_log_probs[block.tokens]),
                "n_known": block.per_row(is_known.astype(np.int64)[block.tokens]),
                "base_score": block.per_row(
                    (unigram_log_probs * ~is_rare)[block.tokens]
                ),
            }
            rare = {
                "word": block.vocabulary.filter(is_rare).cast(pa.binary()),
                "places": block.postings(is_rare),
            }
            scored, rare = (
                pa.record_batch(columns).to_struct_array() for columns in (scored, rare)
            )
            yield build_batch(block_id, scored, pa.nulls(len(scored), rare.type))
            yield build_batch(block_id, pa.nulls(len(rare), scored.type), rare)

    passthrough_ddl = texts.select("kept").schema.toNullable().toDDL()
    return texts.mapInArrow(
        score_partition,
        f"block bigint, scored struct<{passthrough_ddl}, place bigint, n_tokens bigint, lift double, "
        "n_known bigint, base_score double>, rare struct<word binary, places binary>",
    )


def _add_rare_words(rows: pa.Table, rare_words: pa.Table, total: float) -> pa.Table:
    packed, bounds = flatten_bytes(rare_words["places"].combine_chunks())
    counts = np.repeat(
        rare_words["count"].fill_null(0).to_numpy(), np.diff(bounds) // 2
    )
    # Sort first so that the floating-point sums are deterministic regardless of input order.
    sorted_keys = np.sort(counts << 16 | packed.view("<u2"))
    counts = sorted_keys >> 16
    token_rows = sorted_keys & 0xFFFF
    row_indices = rows["place"].to_numpy()
    for name, values in (
        ("n_known", counts > 0),
        ("base_score", np.log10((counts + 0.5) / total)),
    ):
        sums = rows[name].to_numpy()
        sums = sums + np.bincount(token_rows, values, len(rows))[row_indices].astype(
            sums.dtype
        )
        rows = rows.set_column(rows.schema.get_field_index(name), name, [sums])
    return rows


def score_documents(
    docs: DataFrame, model: LanguageModel, passthrough_cols: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``passthrough_cols`` with its token counts and log10 probabilities.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
    ``score`` comes from the model, and ``base_score`` from a unigram baseline with the same
    smoothing. A null or empty text is scored as a single end token. Long texts are not truncated,
    and every row is scored independently, including duplicates.
    """
    texts = docs.select(
        F.struct(*passthrough_cols).alias("kept"), sanitize_text().alias("text")
    )
    symbol_scores = store(_score_symbols(texts, model), "symbol-scores")
    doc_scores = symbol_scores.filter("scored IS NOT NULL").select("block", "scored.*")
    # Each rare word is looked up once per block, and the block size bounds the size of each cogroup.
    rare_words = symbol_scores.filter("rare IS NOT NULL").select("block", "rare.*")
    with_counts = rare_words.join(model.counts.hint("shuffle_hash"), "word", "left")
    rare_words = with_counts.selectExpr("block AS of_block", "places", "count")
    blocks = doc_scores.groupBy("block").cogroup(rare_words.groupBy("of_block"))
    total = model.smoothed_total
    scores = blocks.applyInArrow(
        lambda rows, words: _add_rare_words(rows, words, total), doc_scores.schema
    )
    return scores.selectExpr(
        "kept.*", "n_tokens", "n_known", "base_score", "base_score + lift AS score"
    )
