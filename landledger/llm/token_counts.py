"""Incremental token counts that avoid re-encoding a whole document after each edit.

A byte-pair encoder first splits text into pre-tokens and never merges across them. When a text is
split at safe pre-token boundaries, its token count is therefore the sum of its segments' counts.
Each document stores a segment tree of character and token counts. An edit descends the tree to find
the affected segments, re-encodes only those, and updates the sums in their ancestors.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.errors import SettingError
from landledger.llm.corpus import pack_row, sanitize_text, unpack_row
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_RANKS_BYTES = 32 * 1024 * 1024

# The standard pre-tokenization pattern for byte-level rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that depend only on the two adjacent characters: before whitespace, and
# before a full stop or comma that follows a letter or digit (for scripts without spaces).
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[.,。，、])"

# tiktoken's regex engine overflows on whitespace runs much longer than this.
_MAX_SPLIT_LENGTH = 100_000

_TREE_SCHEMA = "struct<chars: array<bigint>, tokens: array<bigint>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int64()), "tokens": pa.list_(pa.int64())}
)

Leaf = tuple[int, int]
Edit = tuple[int, int, str]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level vocabulary and the minimum segment length, in characters, for its trees."""

    ranks: bytes = field(repr=False)
    segment_chars: int = 256


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``.tiktoken`` rank file, by default from the ``TOKENIZER_DIR`` directory.

    The contents are serialized with the tasks, so executors do not need a copy of the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SettingError(
            f"give the path of a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANKS_FILE))
    if file.stat().st_size > MAX_RANKS_BYTES:
        raise SettingError(f"{file} is too large to be sent to every executor")
    return Tokenizer(file.read_bytes())


class _Encoder:
    """Splits text into segments at pre-token boundaries and counts the tokens in each."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        entries = map(bytes.split, tokenizer.ranks.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encodings = {}
        min_chars = tokenizer.segment_chars
        self._segments = re.compile(
            rf".{{{min_chars}}}.*?(?:{_SAFE_SPLIT_PATTERN}|\Z)|.+", re.DOTALL
        )

    def _encode(self, text: str, pattern: str) -> int:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return len(self._encodings[pattern].encode_ordinary(text))

    def _count(self, segment: str) -> int:
        if len(segment) <= _MAX_SPLIT_LENGTH:
            return self._encode(segment, PRE_TOKEN_PATTERN)
        return sum(
            self._encode(match[0], "(?s).+")
            for match in regex.finditer(PRE_TOKEN_PATTERN, segment)
        )

    def leaves(self, text: str) -> list[Leaf]:
        return [
            (len(segment), self._count(segment))
            for segment in self._segments.findall(text)
        ]


class _SegmentTree:
    """Character and token sums in heap layout: the root at index 1, leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "_SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        for node, leaf in enumerate(leaves, width):
            tree.chars[node], tree.tokens[node] = leaf
        for node in range(width - 1, 0, -1):
            tree._sum_children(node)
        return tree

    def _sum_children(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``offset``, clamped to the text."""
        offset = min(max(offset, 0), self.chars[1] - 1)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(self, changes: dict[range, list[Leaf]]) -> "_SegmentTree":
        """Replace ranges of leaves in place, or return a rebuilt tree if they do not fit."""
        if any(len(leaves) > len(nodes) for nodes, leaves in changes.items()):
            slots = [[leaf] for leaf in zip(self.chars, self.tokens)]
            for nodes, leaves in changes.items():
                slots[nodes.start : nodes.stop] = [leaves] + [[]] * (len(nodes) - 1)
            return self.over(
                [leaf for slot in slots[self.width :] for leaf in slot if leaf[0]]
            )
        for nodes, leaves in changes.items():
            for node, leaf in zip_longest(nodes, leaves, fillvalue=(0, 0)):
                self.chars[node], self.tokens[node] = leaf
                while node := node // 2:
                    self._sum_children(node)
        return self


def _sort_edits(edits: list[dict | None] | None, text_length: int) -> list[Edit]:
    spans = [
        (
            start,
            min(max(edit["end"] or 0, start), text_length),
            edit["replacement"] or "",
        )
        for edit in edits or ()
        if edit and edit["start"] is not None
        for start in [min(max(edit["start"], 0), text_length)]
    ]
    merged_edits: list[Edit] = []
    for start, end, replacement in sorted(spans, key=lambda span: span[:2]):
        if merged_edits and start < merged_edits[-1][1]:
            start, prev_end, replacement = merged_edits.pop()
            end = max(end, prev_end)
        merged_edits.append((start, end, replacement))
    return merged_edits


def _rewrite_range(text: str, edits: Sequence[Edit], start: int, end: int) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_document_edits(
    encoder: _Encoder, text: str, tree: _SegmentTree, edits: Sequence[Edit]
) -> tuple:
    # Segment boundaries depend on one character on each side, so widen each edit to include both.
    regions: list[list[Edit]] = []
    for edit in edits:
        if regions and tree.locate(edit[0] - 1) <= tree.locate(regions[-1][-1][1]):
            regions[-1].append(edit)
        else:
            regions.append([edit])
    changes = {}
    for region in regions:
        (first_leaf, start), (last_leaf, last_start) = map(
            tree.locate, (region[0][0] - 1, region[-1][1])
        )
        rewritten = _rewrite_range(
            text, region, start, last_start + tree.chars[last_leaf]
        )
        changes[range(first_leaf, last_leaf + 1)] = encoder.leaves(rewritten)
    tree = tree.replaced(changes)
    reencoded_chars = sum(chars for leaves in changes.values() for chars, _ in leaves)
    return (
        _rewrite_range(text, edits, 0, len(text)),
        (tree.chars, tree.tokens),
        reencoded_chars,
    )


def with_token_trees(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that `apply_edits` updates incrementally.

    The count matches encoding the full text, regardless of length, with special tokens treated as
    ordinary text. Null or empty text has zero tokens. Rows are counted independently, including
    duplicates, and other columns pass through unchanged. The result can be stored as Parquet.
    """

    @F.arrow_udf(_TREE_SCHEMA)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(tokenizer)
        for texts in batches:
            trees = (_SegmentTree.over(encoder.leaves(text.as_py())) for text in texts)
            yield pa.array(
                [(tree.chars, tree.tokens) for tree in trees], _TREE_ARROW_TYPE
            )

    trees_df = docs_df.withColumn("token_tree", build_trees(sanitize_text()))
    return trees_df.withColumn("n_tokens", F.col("token_tree.tokens")[1])


def apply_edits(docs_df: DataFrame, edits: Column, tokenizer: Tokenizer) -> DataFrame:
    """Edit each ``text``, update ``token_tree`` and ``n_tokens``, and add ``reencoded_chars``.

    Rows with a null or empty edit list are unchanged, including those with null text. The result
    can be edited again.

    Args:
        docs_df: Output of `with_token_trees` or of a previous call.
        edits: Per-row array of (start, end, replacement), in any order. Offsets are in code points
            of the current text and are clamped to its bounds; ends are exclusive. Overlapping edits
            are merged into one that spans them all and uses the first replacement. Insertions at
            the same offset keep their order. A null end is an insertion, a null replacement is a
            deletion, and an edit with a null start is ignored.
        tokenizer: The tokenizer used to build the trees.
    """
    result_type = pa.struct(
        {"text": pa.string(), "tree": _TREE_ARROW_TYPE, "encoded": pa.int64()}
    )

    @F.arrow_udf(f"struct<text: string, tree: {_TREE_SCHEMA}, encoded: bigint>")
    def edit_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(tokenizer)

        def edit_row(text: str, tree: dict, edits: list) -> tuple:
            return _apply_document_edits(
                encoder, text, _SegmentTree(**tree), _sort_edits(edits, len(text))
            )

        for batch in batches:
            yield pa.array(
                [edit_row(**row.as_py()) if row.is_valid else None for row in batch],
                result_type,
            )

    edit_structs = F.transform(
        edits,
        lambda edit: F.struct(
            *(edit[f].alias(f) for f in ("start", "end", "replacement"))
        ),
    )
    udf_input = F.struct(
        sanitize_text().alias("text"),
        F.col("token_tree").alias("tree"),
        edit_structs.alias("edits"),
    )
    tree = F.coalesce("edited.tree", "row.token_tree")
    return unpack_row(
        pack_row(
            docs_df,
            edit_documents(F.when(F.size(edits) > 0, udf_input)).alias("edited"),
        ),
        text=F.coalesce("edited.text", "row.text"),
        token_tree=tree,
        n_tokens=tree["tokens"][1],
        reencoded_chars=F.coalesce("edited.encoded", F.lit(0)),
    )
