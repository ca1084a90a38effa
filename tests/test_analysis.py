"""Test the eight standard queries on the worked example, from raw tables and from a warehouse."""

from dataclasses import replace
from decimal import Decimal
from itertools import groupby

import pytest

from landledger.analysis import origins, queries
from landledger.model import SourceModel, StoredModel
from landledger.peers import find_anchor_group, build_comparison_groups
from tests.compare import collect_rows
from tests.delivery import CLASSES
from tests.worked_example import ALFA, BETA, DELTA, EPSILON, FIRST, GAMA, LAST, STUDY

ALFA_FILTER = f"geocode = {ALFA}"
COMPARISON_GROUP_FILTER = f"anchor_geocode = {ALFA}"
MAPPED_YEARS_FILTER = "year IN (1985, 2005, 2025)"


@pytest.fixture(scope="module", params=["sources", "warehouse"])
def model(request, spark, example_dir, example_warehouse):
    if request.param == "sources":
        return SourceModel(spark, example_dir, STUDY)
    return StoredModel(example_warehouse.snapshot(), STUDY)


def test_peer_selection_breaks_ties_by_lowest_geocode(model):
    expected = [(ALFA,), (BETA,), (GAMA,), (DELTA,), (EPSILON,)]
    assert (
        collect_rows(
            build_comparison_groups(model.municipalities, 4).filter(
                COMPARISON_GROUP_FILTER
            ),
            "geocode",
        )
        == expected
    )
    assert collect_rows(find_anchor_group(model.municipalities, ALFA, 4)) == expected


def test_origins_exclude_urban_and_untranslated_classes(model):
    origins_df = (
        origins.compute_urban_origins(model)
        .filter(ALFA_FILTER)
        .filter(f"period = '{LAST}'")
    )
    assert collect_rows(origins_df, "origin_class", "area_ha") == [
        ("Córrego, Lagoa e Baía", 20),
        ("Mosaico de Usos", 200),
        ("Pastagem", 280),
    ]


def test_pasture_share_per_period(model):
    shares_df = origins.compute_share_by_period(model).filter(ALFA_FILTER)
    assert collect_rows(shares_df) == [
        (ALFA, FIRST, 840, 1000, 84),
        (ALFA, LAST, 280, 500, 56),
    ]


def test_pasture_share_is_null_without_transitions_from_pasture(model):
    shares_df = origins.compare_share_to_peers(model).filter(COMPARISON_GROUP_FILTER)
    assert collect_rows(shares_df, "municipality", "period", "pastagem_pct") == [
        ("Alfa", FIRST, 84),
        ("Alfa", LAST, 56),
        ("Beta", FIRST, Decimal("33.3")),
        ("Gama", FIRST, 100),
        ("São Delta", FIRST, 100),
        ("São Delta", LAST, None),
    ]


def test_overall_share_is_a_ratio_of_sums(model):
    overall_share_df = origins.compute_overall_share(model).filter(ALFA_FILTER)
    assert collect_rows(overall_share_df) == [(ALFA, 2, 1120, 1500, Decimal("74.7"))]


def test_study_classes_are_configurable(spark, example_dir):
    model = SourceModel(spark, example_dir, replace(STUDY, urban=CLASSES["cane"]))
    assert collect_rows(origins.compute_share_by_period(model)) == [
        (ALFA, FIRST, 500, 500, 100)
    ]
