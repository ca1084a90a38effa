"""Tests for column expressions, using exact arithmetic and string edge cases."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from landledger.functions.numbers import (
    parse_count,
    parse_number,
    parse_whole_number,
    percent,
)
from landledger.functions.periods import end_year, start_year
from landledger.functions.text import (
    clean_label,
    composed,
    export_period,
    misread_as_latin1,
    top_folder,
)
from landledger.sources.tables import create_literal_df
from landledger.study import Study

BLANK_VALUES = [None, "", " "]
NON_NUMERIC_VALUES = [
    *BLANK_VALUES,
    "-",
    ".",
    "1,5",
    "n/d",
    "NaN",
    "Infinity",
    "1d",
    "0x1",
    "1\n",
    "8 (1)",
]

# The mojibake and Unicode-decomposed names are synthetic test data.
CASES = {
    parse_number: {
        " 12.5 ": Decimal("12.5"),
        "+.5": Decimal("0.5"),
        "-7.": Decimal(-7),
        "420892e-2": Decimal("4208.92"),
        "0.0000005": Decimal("0.000001"),
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
        **dict.fromkeys([*NON_NUMERIC_VALUES, "1e999", "1e999999999"]),
    },
    parse_whole_number: {
        "35.9999999": 35,
        "-2.9": -2,
        "3.5e6": 3_500_000,
        "00116": 116,
        **dict.fromkeys([*NON_NUMERIC_VALUES, "1e30"]),
    },
    parse_count: {
        **dict.fromkeys(["35", "035", "35.0", " 35.99 "], 35),
        **dict.fromkeys([*NON_NUMERIC_VALUES, "-35", "1e3", "1234567890"]),
    },
    clean_label: {'""Soja""': "Soja", " Cana ": " Cana ", 'a"b': 'a"b', '""': None},
    top_folder: {"a/b/c.csv": "a", "a.csv": None},
    export_period: {
        "a/2015-2025 (1).csv": "2015-2025 (1)",
        "a/x.csv.csv": "x.csv",
        **dict.fromkeys(
            ["a/.csv", "/x.csv", "x.csv", "a/b/x.csv", "a/x.CSV", "a/x.csv\n"]
        ),
    },
    start_year: {"1985-1995": 1985, "1985_1995": None},
    end_year: {"1985-1995": 1995, "1985-1995 (1)": None},
    misread_as_latin1: {"Café": "CafÃ©", "Alto": "Alto"},
    composed: {"Cafe\N{COMBINING ACUTE ACCENT}": "Café", None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    df = create_literal_df(spark, [(text,) for text in CASES[function]], "text string")
    assert dict(df.select("text", function(F.col("text"))).collect()) == CASES[function]


def compute_expected_percent(numerator, denominator):
    if numerator is None or not denominator:
        return None
    tenths = 1000 * Fraction(numerator) / Fraction(denominator)
    rounded = math.floor(abs(tenths) + Fraction(1, 2))
    return Fraction(rounded if tenths > 0 else -rounded, 10)


def test_percent_rounds_exact_quotient(spark):
    rng = random.Random(1)
    edge_cases = [
        ("49", "400"),
        ("1224999.99", "10000000"),
        ("1", "0"),
        ("1e20", "1e-6"),
        ("0", "5"),
    ]
    pairs = [
        (Decimal(a) * s, Decimal(b) * t)
        for a, b in edge_cases
        for s in (1, -1)
        for t in (1, -1)
    ]
    for _ in range(500):
        denominator = Decimal(rng.randrange(1, 10**9))
        rounding_boundary = denominator * (2 * rng.randrange(-3000, 3000) + 1) / 2000
        pairs.append(
            (
                rounding_boundary + Decimal(rng.choice(["-1e-6", "0", "1e-6"])),
                denominator,
            )
        )
    pairs.append((None, Decimal(1)))
    df = create_literal_df(spark, pairs, "part decimal(38,6), whole decimal(38,6)")
    for numerator, denominator, result in df.select(
        "*", percent(df.part, df.whole)
    ).collect():
        assert result == compute_expected_percent(numerator, denominator)


def test_study_periods_cover_only_complete_decades():
    study = Study(first_year=2000, last_year=2023)
    assert (study.decades, study.full_span) == (["2000-2010", "2010-2020"], "2000-2020")


@pytest.mark.parametrize("parameters", [{"peer_count": 0}, {"first_year": 2020}])
def test_study_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError):
        Study(**parameters)
