"""NumPy utilities for Arrow string arrays: size-bounded blocks, tokenization and 64-bit hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

WHITESPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a zero-padded uint64 view at every byte offset, including the end offset."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of the texts and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into a flat code point array and their offsets. Texts must be non-null."""
    utf32 = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def iter_block_slices(
    texts: pa.Array, max_bytes: int, row_overhead: int
) -> Iterator[slice]:
    """Yield slices of up to ``max_bytes``, counting ``row_overhead`` extra bytes per text."""
    bounds = flatten_bytes(texts)[1] + row_overhead * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(texts: pa.Array, row_overhead: int = 0) -> Iterator[pa.Array]:
    """Split texts into blocks of about `BLOCK_BYTES`, adding ``row_overhead`` bytes per text."""
    return (texts[span] for span in iter_block_slices(texts, BLOCK_BYTES, row_overhead))


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    row_overhead: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of up to ``max_bytes`` of text. Longer texts get their own block."""
    return (
        batch[span]
        for batch in batches
        for span in iter_block_slices(batch["text"], max_bytes, row_overhead)
    )


class TokenizedTexts:
    """Texts tokenized into words and stored in a contiguous byte array.

    Attributes:
        letters: The concatenated bytes of all words.
        offsets: The start offset of each word in ``letters``, followed by the total byte length.
        bounds: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        data, text_bounds = flatten_bytes(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        after_boundary = np.concatenate(([True], ~in_word))
        after_boundary[text_bounds] = True
        is_word_start = in_word & after_boundary[:-1]
        self.letters = data[in_word]
        self.offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(self.letters)
        )
        self.bounds = np.searchsorted(np.flatnonzero(is_word_start), text_bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Hash every word to 64 bits, eight bytes at a time."""
        lengths = np.diff(self.offsets)
        chunk_counts = (lengths + 7) >> 3
        word_ids, chunk_idx = expand_runs(chunk_counts)
        values = sliding_uint64_view(self.letters)[
            self.offsets[word_ids] + 8 * chunk_idx
        ]
        remaining = lengths[word_ids] - 8 * chunk_idx
        values &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        mixed = mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA)
        return np.add.reduceat(mixed, sizes_to_offsets(chunk_counts)[:-1])
