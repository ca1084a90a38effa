"""Tests for dashboard data and derived reports on a synthetic region that can be checked by hand."""

import pytest

from landledger.analysis import queries
from landledger.modelling import queries as modelling
from tests.compare import assert_same_rows, collect_rows
from tests.delivery import (
    CLASSES,
    DECADES,
    YEARS,
    make_transition_row,
    place,
    make_sheet_row,
    write_source_tables,
)

FIRST, SECOND, _, LAST = DECADES
PASTURE, CANE, URBAN = (CLASSES[kind].label for kind in ("pasture", "cane", "urban"))

SELECTIONS = [
    (1, 1, None, None),
    (2, 1, ["Alto", "Alto", None, "Nenhures"], SECOND),
    (3, 1, [], "1900-1910"),
    (4, 404, None, None),
]


@pytest.fixture(scope="module")
def region(tmp_path_factory):
    columns = ("selection_id", "anchor_geocode", "cities", "period")
    return write_source_tables(
        tmp_path_factory.mktemp("region"),
        municipalities=[
            place(1, "Alto"),
            place(2, "Águas"),
            place(3, "Alto", state="MG"),
        ],
        coverage_sheet=[
            make_sheet_row(1, "urban", {1985: 100, 1995: 200, 2005: 400}),
            make_sheet_row(1, "pasture", {1985: 600}),
            make_sheet_row(1, "cane", {}),
            make_sheet_row(2, "urban", dict.fromkeys(YEARS, 100)),
            make_sheet_row(3, "urban", {1995: 400, 2005: 800}),
        ],
        transition_rows=[
            make_transition_row(1, FIRST, "pasture", "urban", 30),
            make_transition_row(1, FIRST, "cane", "urban", 10),
            make_transition_row(1, SECOND, "pasture", "urban", 10),
            make_transition_row(1, SECOND, "cane", "urban", 10),
            make_transition_row(1, SECOND, "pasture", "cane", 9),
            make_transition_row(1, SECOND, "cane", "pasture", 2),
            make_transition_row(1, LAST, "pasture", "urban", 5),
            make_transition_row(1, LAST, "pasture", "cane", 4),
            make_transition_row(1, LAST, "cane", "pasture", 4),
            make_transition_row(2, FIRST, "pasture", "urban", 60),
            make_transition_row(3, FIRST, "pasture", "urban", 10),
            make_transition_row(3, FIRST, "cane", "urban", 90),
        ],
        dashboard_selections=[dict(zip(columns, row)) for row in SELECTIONS],
    )


def test_origin_preference_is_relative_to_all_non_urban_land(spark, region):
    preference_df = queries.urban_origin_preference(spark, region).filter(
        f"geocode = 1 AND period = '{SECOND}'"
    )
    expected = [(CANE, 12, 10, 10 / 12, 31 / 24), (PASTURE, 19, 10, 10 / 19, 31 / 38)]
    assert [row[2:] for row in collect_rows(preference_df)] == [
        pytest.approx(row) for row in expected
    ]


def test_reliance_trend_compares_only_consecutive_decades(spark, region):
    assert collect_rows(
        queries.pasture_reliance_trend(spark, region).filter("geocode = 1")
    ) == [
        (1, FIRST, 75, None, PASTURE),
        (1, SECOND, 50, -25, CANE),
        (1, LAST, 100, None, PASTURE),
    ]


def test_share_matrix_averages_cities_with_same_name(spark, region):
    assert collect_rows(queries.pasture_share_matrix(spark, region)) == [
        ("Alto", 42.5, 50, None, 100),
        ("Águas", 100, None, None, None),
    ]


def test_rollup_uses_ratio_of_sums_and_totals_match_across_grains(spark, region):
    rollup_df = queries.pasture_share_rollup(spark, region)
    assert collect_rows(
        rollup_df.filter("period IS NULL"), "state", "pastagem_ha", "pastagem_pct"
    ) == [
        ("MG", 10, 10),
        ("SP", 105, 84),
        (None, 115, pytest.approx(100 * 115 / 225)),
    ]
    assert [
        total for _, total in collect_rows(rollup_df.groupBy("grain").sum("total_ha"))
    ] == [225] * 4


def test_shares_sum_to_one_at_each_hierarchy_level(spark, region):
    rollup_df = queries.coverage_hierarchy_rollup(spark, region).filter(
        "state = 'SP' AND year = 1985"
    )
    leaves = [(CLASSES["pasture"].name, 600, 0.75), (CLASSES["urban"].name, 200, 0.25)]
    assert collect_rows(
        rollup_df.filter("area_ha > 0"), "class_level", "label", "area_ha", "area_share"
    ) == [
        (0, "All", 800, 1),
        *((level, *leaf) for level in range(1, 5) for leaf in leaves),
    ]


def test_trend_fit_recovers_growth_rate_regardless_of_scale(spark, region):
    expected = [(1, 3, 2**0.1, 3200.0), (2, 41, 1.0, 100.0), (3, 2, 2**0.1, 6400.0)]
    assert_same_rows(modelling.urban_trend_fit(spark, region).collect(), expected)


def test_uniform_flows_balance_to_product_of_marginals(spark, tmp_path):
    areas_by_class = {"cane": {1985: 20, 1995: 40}, "pasture": {1985: 80, 1995: 60}}
    source_dir = write_source_tables(
        tmp_path,
        municipalities=[place(1)],
        coverage_sheet=[
            make_sheet_row(1, kind, areas) for kind, areas in areas_by_class.items()
        ],
        transition_rows=[
            make_transition_row(1, FIRST, origin, target, 1)
            for origin in areas_by_class
            for target in areas_by_class
        ],
    )
    balanced_areas = [
        row[-1]
        for row in collect_rows(modelling.balance_flows_to_stocks(spark, source_dir))
    ]
    assert balanced_areas == pytest.approx([8, 12, 32, 48])
