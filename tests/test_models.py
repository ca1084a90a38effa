"""Tests for approximations and fitted models: invariants and accuracy on held-out or exact data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from landledger.analysis import queries as analysis
from landledger.model import SourceModel
from landledger.modelling import landscapes, pasture_led
from landledger.modelling import queries as modelling
from landledger.modelling.unusual_exports import score_exports
from tests import brute_force
from tests.compare import collect_rows
from tests.delivery import (
    DECADES,
    YEARS,
    make_transition_row,
    place,
    make_sheet_row,
    write_source_tables,
)


def test_approx_reach_is_close_to_exact_distinct_count(spark, large_dir):
    changes = brute_force.table("positive_flows", large_dir).query(
        "class_from != class_to"
    )
    expected = {}
    for pdf in (changes, changes.assign(period="ever")):
        groups = pdf.groupby(["class_from", "class_to", "period"])
        expected |= {
            key: (group.area_ha.sum(), group.geocode.nunique()) for key, group in groups
        }
    actual = (
        analysis.approx_transition_reach(spark, large_dir)
        .fillna({"period": "ever"})
        .collect()
    )
    assert len(actual) == len(expected)
    for row in actual:
        area, geocode_count = expected[row[:3]]
        assert row.area_ha == pytest.approx(area)
        assert row.approx_geocodes == pytest.approx(geocode_count, rel=0.05, abs=2)


def test_saturated_sketch_estimate_ignores_row_order_and_duplicates(spark, tmp_path):
    municipalities = [place(geocode) for geocode in range(20_000)]
    transitions = [
        make_transition_row(row["geocode"], DECADES[0], "pasture", "urban", 1)
        for row in municipalities
    ]
    coverage_rows = [make_sheet_row(1, "pasture", {}), make_sheet_row(1, "urban", {})]
    estimates = set()
    for name, rows in {
        "plain": transitions,
        "repeated": transitions[::-1] + transitions[:5000],
    }.items():
        tables = {
            "municipalities": municipalities,
            "coverage_sheet": coverage_rows,
            "transition_rows": rows,
        }
        reach_df = analysis.approx_transition_reach(
            spark, write_source_tables(tmp_path / name, **tables)
        )
        estimates.update(row.approx_geocodes for row in reach_df.collect())
    assert list(estimates) == [pytest.approx(len(municipalities), rel=0.05)]


def test_projection_and_origin_tracing_follow_multi_step_transitions(spark, tmp_path):
    by_decade = [
        [("cane", "pasture", 30), ("pasture", "pasture", 10)],
        [("pasture", "pasture", 40)],
        [("cane", "cane", 5)],
        [("pasture", "urban", 20), ("pasture", "pasture", 20), ("cane", "urban", 5)],
    ]
    data_dir = write_source_tables(
        tmp_path,
        municipalities=[place(1)],
        coverage_sheet=[
            make_sheet_row(1, land_class, {})
            for land_class in ("pasture", "cane", "urban")
        ],
        transition_rows=[
            make_transition_row(1, period, *row)
            for period, rows in zip(DECADES, by_decade)
            for row in rows
        ],
    )
    origins_df = modelling.trace_urban_land_to_1985(spark, data_dir)
    assert collect_rows(origins_df) == [(1, "Cana", 20), (1, "Pastagem", 5)]
    projected_df = modelling.project_land_cover(spark, data_dir).where("year = 2055")
    assert collect_rows(projected_df, "class_name", "area_ha") == [
        ("Cana", 0),
        ("Pastagem", 2.5),
        ("Área Urbanizada", 42.5),
    ]


def test_long_run_mix_matches_markov_chain_time_average(spark, sample_dir):
    municipalities = SourceModel(spark, sample_dir).municipalities.toPandas()
    transitions = brute_force.table("positive_flows", sample_dir).query(
        "period == '2015-2025'"
    )
    result = modelling.long_run_land_mix(spark, sample_dir).toPandas()
    for state, state_transitions in transitions.merge(municipalities).groupby("state"):
        labels = sorted({*state_transitions.class_from, *state_transitions.class_to})
        areas = state_transitions.pivot_table(
            "area_ha", "class_from", "class_to", "sum"
        )
        areas = areas.reindex(index=labels, columns=labels).fillna(0).to_numpy()
        current_shares = areas.sum(axis=0) / areas.sum()
        matrix_power = areas + np.diag(areas.sum(axis=1) == 0)
        matrix_power = matrix_power / matrix_power.sum(axis=1, keepdims=True)
        mean_shares = current_shares
        for _ in range(28):
            mean_shares = (mean_shares + mean_shares @ matrix_power) / 2
            matrix_power = matrix_power @ matrix_power
        actual = result[result.state == state].sort_values("class_name")
        assert actual.class_name.tolist() == labels
        assert actual.current_share.tolist() == pytest.approx(current_shares)
        assert actual.long_run_share.tolist() == pytest.approx(mean_shares, abs=1e-5)


def test_approx_land_mix_peers_have_high_recall(spark, large_dir):
    profiles = brute_force.compute_class_shares(large_dir)
    distances = brute_force.pairwise_distances(profiles.to_numpy())
    peers = modelling.approx_land_mix_peers(spark, large_dir).toPandas()
    peers = peers.sort_values(["geocode", "distance", "peer_geocode"])
    query_idx, peer_idx = (
        profiles.index.get_indexer(peers[column])
        for column in ("geocode", "peer_geocode")
    )
    assert peers.peer_rank.tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert not peers.duplicated(["geocode", "peer_geocode"]).any()
    assert peers.distance.tolist() == pytest.approx(
        distances[query_idx, peer_idx], abs=1e-12
    )
    assert (
        np.mean(distances[query_idx, peer_idx] <= np.sort(distances)[query_idx, 4])
        >= 0.97
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_landscape_clustering_cost_is_close_to_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = brute_force.compute_class_shares(data_dir)
    clustering = landscapes.cluster_landscapes(SourceModel(spark, data_dir))
    members = clustering.members.toPandas().set_index("geocode").sort_index()
    means = profiles.groupby(members.cluster_id).mean()
    distances = np.linalg.norm(
        profiles - means.loc[members.cluster_id].to_numpy(), axis=1
    )
    centroids = (
        clustering.centres.toPandas()
        .pivot_table("share", "cluster_id", "class_name")
        .fillna(0)
    )

    assert means.index.tolist() == list(range(6))
    assert members.main_class.tolist() == profiles.idxmax(axis=1).tolist()
    assert members.distance.tolist() == pytest.approx(distances, abs=1e-12)
    assert centroids.to_numpy() == pytest.approx(means.to_numpy(), abs=1e-12)
    assert np.square(distances).sum() <= 1.05 * brute_force.best_kmeans_cost(
        profiles.values, 6
    )


def test_cities_with_equal_class_shares_are_in_same_cluster(spark, tmp_path):
    sizes = range(1, 60)
    coverage_rows = [
        make_sheet_row(size, land_class, {2025: size * area / 1000})
        for size in sizes
        for land_class, area in {"urban": 1, "pasture": 7, "cane": 13}.items()
    ]
    municipalities = list(map(place, sizes))
    data_dir = write_source_tables(
        tmp_path, municipalities=municipalities, coverage_sheet=coverage_rows
    )
    members_df = modelling.cluster_land_profiles(spark, data_dir)
    assert collect_rows(members_df, "cluster_id") == [(0,)] * len(sizes)


def test_clustering_and_peer_search_handle_high_dimensional_profiles(spark, tmp_path):
    land_classes = ["urban", "pasture", "cane", "coffee", "citrus", "mosaic"]
    geocodes = range(60)
    coverage_rows = [
        make_sheet_row(geocode, land_classes[geocode % 6], {2025: 200})
        for geocode in geocodes
    ]
    coverage_rows += [
        make_sheet_row(i % 60, "water", {2025: 1}, class_level_4=str(i))
        for i in range(12_000)
    ]
    data_dir = write_source_tables(
        tmp_path,
        municipalities=list(map(place, geocodes)),
        coverage_sheet=coverage_rows,
    )

    members = modelling.cluster_land_profiles(spark, data_dir).collect()
    class_cluster_pairs = {(row.main_class, row.cluster_id) for row in members}
    assert sorted(cluster_id for _, cluster_id in class_cluster_pairs) == list(range(6))
    # Each city has 200 exclusive classes with a share of 1/400 each. Each cluster has ten cities.
    assert [row.distance for row in members] == pytest.approx(
        [(200 * 0.9) ** 0.5 / 400] * 60
    )
    peers = modelling.approx_land_mix_peers(spark, data_dir).collect()
    assert [row.distance for row in peers] == pytest.approx([400**0.5 / 400] * 300)


def test_forecast_ignores_data_after_base_year(spark, tmp_path):
    def run_forecast(future_scale):
        def compute_area(geocode, year):
            return math.exp(geocode * (year - 1985) / 500) * (
                future_scale if year > 2015 else 1
            )

        coverage_rows = [
            make_sheet_row(g, "urban", {y: compute_area(g, y) for y in YEARS})
            for g in range(20)
        ]
        tables = {
            "municipalities": list(map(place, range(20))),
            "coverage_sheet": coverage_rows,
        }
        data_dir = write_source_tables(tmp_path / str(future_scale), **tables)
        return collect_rows(
            modelling.forecast_urban_area(spark, data_dir), "geocode", "predicted_ha"
        )

    baseline = run_forecast(1)
    assert baseline == run_forecast(0)
    assert dict(baseline) == pytest.approx(
        {g: math.exp(g * 40 / 500) for g in range(20)}, rel=0.01
    )


def test_pasture_led_probability_has_no_target_leakage(spark, tmp_path):
    def predict_probabilities(last_origin):
        transitions = [
            make_transition_row(
                geocode,
                period,
                origin,
                "urban",
                1 + (geocode * factor + int(period[2])) % 7,
            )
            for geocode in range(12)
            for period in DECADES[:3]
            for origin, factor in {"pasture": 1, "cane": 3}.items()
        ]
        transitions += [
            make_transition_row(geocode, DECADES[3], last_origin, "urban", 5)
            for geocode in range(13)
        ]
        data_dir = write_source_tables(
            tmp_path / last_origin,
            municipalities=list(map(place, range(13))),
            coverage_sheet=[
                make_sheet_row(1, land_class, {})
                for land_class in ("pasture", "cane", "urban")
            ],
            transition_rows=transitions,
        )
        return collect_rows(
            modelling.predict_pasture_led_growth(spark, data_dir).drop("pasture_led")
        )

    baseline = predict_probabilities("pasture")
    assert len(baseline) == 13 and baseline == predict_probabilities("cane")


def test_corrupt_exports_have_high_anomaly_scores(spark, large_dir):
    model = SourceModel(spark, large_dir)
    transitions_df = model.sources["transition_rows"]
    baseline = score_exports(model, transitions_df).toPandas().sort_values("score")
    assert (
        len(baseline)
        == transitions_df.select("export_id", "geocode", "period").distinct().count()
    )

    # Inject a synthetic anomaly into each of four normal exports from different cities.
    sample = (
        baseline.dropna()
        .drop_duplicates("geocode")
        .query("geocode != 3500001")
        .iloc[100:104]
    )
    is_scaled, is_all_quarry, is_to_quarry, is_uppercased = (
        F.col("export_id") == n for n in sample.export_id.tolist()
    )
    area = F.col("area_ha")
    origin = F.col("class_from")
    destination = F.col("class_to")
    corrupt_df = transitions_df.withColumns(
        {
            "area_ha": F.when(is_scaled, 5 * area).otherwise(area),
            "class_from": F.when(is_all_quarry, "Pedreira")
            .when(is_uppercased, F.upper(origin))
            .otherwise(origin),
            "class_to": F.when(is_all_quarry | is_to_quarry, "Pedreira").otherwise(
                destination
            ),
        }
    )
    scored = (
        score_exports(model, corrupt_df)
        .toPandas()
        .set_index("export_id")
        .loc[sample.export_id]
    )

    assert (scored.score > baseline.score.quantile(0.9)).all()
    assert scored.stands_out_in.tolist()[:3] == ["cover", "cover", "rates"]
    assert scored.unknown_share.iloc[3] == pytest.approx(1)
