"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from landledger.analysis import queries as analysis
from landledger.catalog import QUERIES
from landledger.plans.views import publish_views
from landledger.quality import queries as quality
from landledger.session import session_settings
from tests.worked_example import ALFA, STUDY

REPORT_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (analysis.__name__, quality.__name__)
]


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning a query's plan, with auto-broadcast off to mimic large tables."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_use_only_equi_joins_and_no_unexpected_python_udfs(
    spark, example_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, example_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert bool(re.search("Python|Pandas|InArrow", plan)) == (
        name == "check_name_encoding"
    )


@pytest.mark.parametrize("name", ["run_quality_gate"])
def test_large_tables_are_scanned_once(spark, example_dir, monkeypatch, name):
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    captured_dfs.append(QUERIES[name](spark, example_dir))
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "999",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, full_plan_conf):
        plans = (
            df.select("*")._jdf.queryExecution().executedPlan() for df in captured_dfs
        )
        plan_text = "".join(plan.toString() for plan in plans)
    assert [
        plan_text.count(f"/{table}.parquet")
        for table in ("coverage_sheet", "transition_rows")
    ] == [1, 1]


def test_population_peers_avoids_single_partition_exchange(spark, example_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        analysis.population_peers(spark, example_dir)
    )


def test_urban_trend_fit_reuses_coverage_aggregation_shuffle(
    spark, example_dir, plan_of
):
    plan = plan_of(QUERIES["urban_trend_fit"](spark, example_dir))
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "geocode",
        "geocode",
    ]


@pytest.mark.parametrize("view", ["pasture_share_by_period"])
def test_view_pushes_geocode_filter_down_to_fact_scan(
    spark, example_warehouse, plan_of, view
):
    publish_views(example_warehouse.snapshot(), STUDY)
    plan = plan_of(spark.sql(f"SELECT * FROM {view} WHERE geocode = {ALFA}"))
    assert re.search(rf"/fact_\w+/.*\nPushedFilters: .*EqualTo\(geocode,{ALFA}\)", plan)
