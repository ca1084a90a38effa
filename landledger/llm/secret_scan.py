"""Detect credentials in text, including multi-part credentials identifiable only from context.

Matches of the three *base* patterns are always reported. Short passwords, random-looking strings,
usernames and hosts are *weak* candidates, reported only when a complementary match occurs nearby
in the same scope (a paragraph or an INI section). Scopes never span documents, so the interval join
runs within each row and the scan needs no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.corpus import sanitize_text
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

BASE_KINDS = ("assign", "access", "hex")

# Maps each weak kind to the kinds it can pair with to form a credential.
COMPLEMENTS = {
    "weak_secret": ("access", "identifier", "endpoint"),
    "opaque": ("access", "identifier"),
    "identifier": ("assign", "hex", "weak_secret", "opaque"),
    "endpoint": ("assign", "access", "hex", "weak_secret"),
}
KINDS = (*BASE_KINDS, *COMPLEMENTS)

Span = tuple[int, int]

_CASE_INSENSITIVE = re.ASCII | re.IGNORECASE
_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_MIN_ASSIGNED_CHARS = 6

_ASSIGN_PATTERN = re.compile(
    rf"(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}([A-Za-z0-9+/_.=-]+)",
    _CASE_INSENSITIVE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_OPAQUE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_OPAQUE_REQUIRED_PATTERNS = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]")))
_SCOPE_BREAK_PATTERN = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]*\][ \t\r]*\n)")

# Patterns for weak candidates containing a colon or an equals sign. Group names are span kinds.
_MARKER_PATTERNS = tuple(
    re.compile(pattern, _CASE_INSENSITIVE)
    for pattern in (
        rf"(?<![a-z])(?P<weak_secret>(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api)?key)"
        rf"""{_ASSIGN_OPERATOR}[^\s"',;]{{3,}})""",
        rf"(?<![a-z])(?P<identifier>(?:user_?(?:name|id)?|uid|login|(?:client|account|app|key)_?id)"
        rf"{_ASSIGN_OPERATOR}[\w.@+-]{{2,}})",
        rf"(?<![a-z])(?P<endpoint>(?:host(?:name)?|server){_ASSIGN_OPERATOR}[\w.-]{{3,}}(?::\d+)?)",
        r"\b(?P<endpoint>[a-z][a-z0-9+]{1,15}://"
        r"(?:(?P<identifier>[^\s/:@]+):(?P<weak_secret>[^\s/@]+)@)?[\w.-]+(?::\d+)?)",
        r"\b(?P<endpoint>\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})\b",
    )
)


class _IntervalIndex:
    """A sorted index of spans for overlap and containment lookups in an interval join."""

    def __init__(self, spans: Iterable[Span]) -> None:
        sorted_spans = sorted(spans)
        self._starts = [start for start, _ in sorted_spans]
        self._furthest = [-1, *accumulate((end for _, end in sorted_spans), max)]

    def overlap(self, start: int, end: int) -> bool:
        return self._furthest[bisect_left(self._starts, end)] > start

    def cover(self, start: int, end: int) -> bool:
        return self._furthest[bisect_right(self._starts, start)] >= end


def _find_candidates(text: str) -> dict[str, list[Span]]:
    candidates = {kind: [] for kind in KINDS}
    for token in _OPAQUE_PATTERN.finditer(text):
        # Access keys and hex strings always fall within a match of the opaque pattern.
        candidates["access"] += (
            match.span() for match in _ACCESS_KEY_PATTERN.finditer(text, *token.span())
        )
        candidates["hex"] += (
            match.span() for match in _HEX_PATTERN.finditer(text, *token.span())
        )
        if all(pattern.search(token[0]) for pattern in _OPAQUE_REQUIRED_PATTERNS):
            candidates["opaque"].append(token.span())
    if ":" in text or "=" in text:
        assignments = _ASSIGN_PATTERN.finditer(text)
        candidates["assign"] += (
            m.span() for m in assignments if len(m[2]) >= _MIN_ASSIGNED_CHARS
        )
        for pattern in _MARKER_PATTERNS:
            for match in pattern.finditer(text):
                for kind in filter(match.group, pattern.groupindex):
                    candidates[kind].append(match.span(kind))
    return candidates


def _find_linked_spans(
    text: str, candidates: dict[str, list[Span]], reach: int
) -> Iterator[tuple[str, Span]]:
    base_index = _IntervalIndex(
        span for kind in BASE_KINDS for span in candidates[kind]
    )
    spans_by_kind = candidates | {
        kind: [s for s in candidates[kind] if not base_index.cover(*s)]
        for kind in COMPLEMENTS
    }
    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)),
        len(text),
    ]
    for kind, complements in COMPLEMENTS.items():
        complement_index = _IntervalIndex(
            span for other_kind in complements for span in spans_by_kind[other_kind]
        )
        for start, end in spans_by_kind[kind]:
            scope = bisect_right(scope_bounds, start)
            search_range = max(start - reach - 1, scope_bounds[scope - 1]), min(
                end + reach + 1, scope_bounds[scope]
            )
            if complement_index.overlap(*search_range):
                yield kind, (start, end)


def _find_secrets(text: str, reach: int) -> list[tuple[str, int, int]]:
    candidates = _find_candidates(text)
    spans = [(kind, *span) for kind in BASE_KINDS for span in candidates[kind]]
    if any(candidates[kind] for kind in COMPLEMENTS):
        spans += [
            (kind, *span) for kind, span in _find_linked_spans(text, candidates, reach)
        ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def with_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end) spans, sorted by start and then `KINDS` order.

    Offsets are in code points, and end offsets are exclusive. An assignment's span runs from its
    keyword to the end of its value. Base spans are always reported, and those of different kinds
    may overlap. Each row is scanned independently and in full, regardless of length, so duplicate
    rows get the same spans. Null or empty texts have no spans. Other columns pass through.

    Args:
        docs: Documents with a ``text`` column.
        reach: Maximum number of characters between two parts of the same credential.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_secrets(text.as_py(), reach) for text in texts], spans_type
        )

    return docs.withColumn("secrets", scan(sanitize_text()))
