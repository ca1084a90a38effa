"""Small synthetic corpora and helpers for the corpus tests."""

import random
import re
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.sources.tables import create_literal_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their own columns, and two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_high",
        "text_low",
        "node",
        "count",
        "size",
        "group",
        "start",
        "end",
        "kept",
    ),
    *("hits", "removed", "score", "stratum", "weight", "Copies", "a.b", "with space"),
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def words(seed: int, count: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(("the", "of", "and", "to"))
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of `count` space-separated random words."""
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"x{i}x" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def make_documents_df(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Build a documents DataFrame with `CONFLICTING_COLUMNS` appended.

    Each row is either a text or a tuple of the leading `SCHEMA` fields.
    """
    partial_rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    full_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in partial_rows]
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_literal_df(spark, full_rows, SCHEMA)
        .repartition(3)
        .select("*", *extra_columns)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate ids and rows."""
    return [
        (1, None, None, None),
        (2, "", "en", None),
        (3, " \t\r\n\n ", None, "web"),
        (4, generate_text(904, 60_000), "en", "web"),
        (None, generate_text(905, 80), "en", "web"),
        (None, generate_text(906, 80), None, None),
        (7, generate_text(907, 80), "fr", "wiki"),
        (7, generate_text(907, 80), "fr", "wiki"),
        (7, generate_text(908, 80), "fr", "wiki"),
        (8, generate_text(905, 80), "en", "web"),
        (9, "\0 😀 é\x1f", "en", "web"),
    ]


def brute_force_components(
    items: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each item to the first item in its connected component by comparing all pairs."""
    nodes = list(dict.fromkeys(items))
    roots = list(range(len(nodes)))
    for i, j in combinations(range(len(nodes)), 2):
        if roots[i] != roots[j] and has_edge(nodes[i], nodes[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return {item: nodes[root] for item, root in zip(nodes, roots)}


def preserves_extra_columns(df: DataFrame, *overwritten: str) -> bool:
    """Check that column names are unique and extra columns not in `overwritten` are unchanged."""
    names = [name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten]
    values = df.select(*(f"`{name}`" for name in names)).distinct().collect()
    has_unique_names = len({name.lower() for name in df.columns}) == len(df.columns)
    return has_unique_names and [tuple(row) for row in values] == [
        ("extra",) * len(names)
    ]


def runs_python(rows: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
