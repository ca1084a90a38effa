"""Tests for data quality checks using injected errors. The corrupt strings are synthetic."""

import pytest

from landledger.quality import queries
from tests.compare import collect_rows
from tests.delivery import (
    CLASSES,
    DECADES,
    make_transition_row,
    place,
    make_sheet_row,
    write_source_tables,
)

FIRST_DECADE = DECADES[0]
COVERAGE_SHEET_ROWS = [
    make_sheet_row(1, "urban", {1985: 100, 1995: 110}),
    make_sheet_row(1, "pasture", {}),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        default_tables = {
            "municipalities": list(map(place, range(1, 5))),
            "coverage_sheet": COVERAGE_SHEET_ROWS,
        }
        return query(spark, write_source_tables(tmp_path, **default_tables | tables))

    return run_query


def make_rules(measure, *rule_specs):
    return [
        {"rule_id": rule_id, "measure": measure} | spec
        for rule_id, spec in enumerate(rule_specs)
    ]


def test_sheet_row_count_check_uses_latest_expectation(run):
    expected_counts = [(1, 99), (1, 2), (2, 5)]
    expectations = make_rules(
        "coverage_rows", *({"sheet_id": s, "expected": n} for s, n in expected_counts)
    )
    coverage_rows = [*COVERAGE_SHEET_ROWS, COVERAGE_SHEET_ROWS[0] | {"sheet_id": 3}]
    report_df = run(
        queries.check_sheet_row_counts,
        coverage_sheet=coverage_rows,
        expectations=expectations,
    )
    assert collect_rows(report_df, "sheet_id", "observed", "status") == [
        (1, 2, "ok"),
        (2, 0, "refused"),
        (3, 1, "unchecked"),
    ]


def test_area_conservation_uses_tightest_exclusive_bounds(run):
    bounds = [{"geocode": 1, "low_ha": 1, "high_ha": 11}, {"geocode": 1, "low_ha": 9}]
    totals = [(1, "a", 9), (1, "b", 9.000001), (1, "c", 11), (2, "a", 500)]
    report_df = run(
        queries.check_area_conservation,
        transition_rows=[
            make_transition_row(geocode, period, "urban", "urban", ha)
            for geocode, period, ha in totals
        ],
        expectations=make_rules("territory_area", *bounds),
    )
    assert [row[-1] for row in collect_rows(report_df)] == [
        "too_small",
        "ok",
        "too_large",
        "unchecked",
    ]


def test_spot_check_fails_when_coverage_is_missing(run):
    base_rule = {"geocode": 1, "class_name": CLASSES["urban"].name, "year": 1985}
    rule_specs = [
        base_rule | {"low_ha": 99},
        base_rule | {"high_ha": 100},
        base_rule | {"year": 2026},
    ]
    report_df = run(
        queries.check_spot_values, expectations=make_rules("class_area", *rule_specs)
    )
    assert [row[2:] for row in collect_rows(report_df)] == [
        (100, True),
        (100, False),
        (None, False),
    ]


def test_name_encoding_check_distinguishes_error_types(run):
    spellings = [
        (1, "Ubá"),
        (1, "UBÁ"),
        (2, "Uba\N{COMBINING ACUTE ACCENT}"),
        (3, "UbÃ¡"),
    ]
    report_df = run(
        queries.check_name_encoding,
        municipalities=[
            *(place(geocode, "Ubá") for geocode in range(1, 5)),
            place(5, "Alto"),
        ],
        coverage_sheet=[
            make_sheet_row(geocode, "cane", {}, municipality=name)
            for geocode, name in spellings
        ],
    )
    assert [row[2:] for row in collect_rows(report_df)] == [
        ("ok", 1),
        ("decomposed", 1),
        ("garbled", 1),
        ("missing", 0),
    ]


@pytest.mark.parametrize(("inflow", "agrees"), [(13, True), (13.000001, False)])
def test_stock_flow_reconciliation_has_one_hectare_tolerance(run, inflow, agrees):
    transitions = [
        make_transition_row(1, FIRST_DECADE, "pasture", "urban", inflow),
        make_transition_row(1, FIRST_DECADE, "urban", "pasture", 2),
        make_transition_row(1, FIRST_DECADE, "urban", "urban", 98),
    ]
    report_df = run(queries.reconcile_stock_and_flow, transition_rows=transitions)
    assert collect_rows(report_df, "stock_change_ha", "agrees") == [(10, agrees)]
