"""Tests comparing scalable operators with brute-force results on data with ties, nulls and skew."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landledger.errors import LoadRefusedError
from landledger.operators.constraints import (
    validate_constraints,
    find_constraint_violations,
)
from landledger.operators.joins import lookup_join, salted_join
from landledger.operators.ordered import (
    sum_within_range,
    with_nearest,
    with_global_rank,
)
from landledger.operators.reshape import (
    first_per_key,
    pivot_mean,
    pivot_unique,
    unpivot_years,
)
from landledger.schemas import Table
from landledger.session import session_settings
from landledger.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def points():
    """Return (key, group, value) rows: about a third each of tied, clustered and spread values."""
    rng = random.Random(2)

    def sample_value():
        return rng.choice(
            [5000, rng.randint(90_000, 110_000), int(2 ** rng.uniform(-1, 30))]
        )

    rows = [
        (key, rng.choice("aab"), sample_value())
        for key in rng.sample(range(10_000), 900)
    ]
    return [
        *rows,
        (10_001, "alone", 5),
        (10_002, "pair", 0),
        (10_003, "pair", 2**31 - 1),
    ]


@pytest.fixture(scope="module")
def point_rows(spark, points):
    return create_literal_df(
        spark, points, "id bigint, team string, value int"
    ).repartition(5)


@pytest.mark.parametrize("count", [1, 5])
def test_with_nearest_matches_brute_force(points, point_rows, count):
    actual = with_nearest(point_rows, "id", "team", "value", count).collect()
    assert len(actual) == len(points)
    for row in actual:
        candidates = [
            (abs(v - row.value), k)
            for k, t, v in points
            if t == row.team and k != row.id
        ]
        assert row.nearest == sorted(candidates)[:count]


def test_global_rank_matches_brute_force(spark, points):
    values = [value - 100_000 for _, _, value in points] + [None, None]
    df = create_literal_df(spark, [(value,) for value in values], "value bigint")
    expected = [
        (
            value,
            None if value is None else 1 + sum(other > value for other in values[:-2]),
        )
        for value in values
    ]
    assert_same_rows(with_global_rank(df, "value", "rank").collect(), expected)


def test_sum_within_range_matches_brute_force(points, point_rows):
    range_sums_df = sum_within_range(
        point_rows, ["team"], "value", F.expr("value div 200"), ["id"]
    )
    expected = {
        (
            team,
            value,
            sum(
                k for k, t, v in points if t == team and abs(v - value) <= value // 200
            ),
        )
        for _, team, value in points
    }
    assert_same_rows(range_sums_df.collect(), list(expected))


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    tags = [(7, "a"), (7, "b"), (8, "c"), (99, "d"), (None, "e")]
    lookup_df = create_literal_df(spark, tags, "key bigint, tag string")
    return spark.range(3000).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup_df = skewed
    salted_df = salted_join(df, lookup_df, ["key"], how, rows_per_shard=15)
    assert collect_rows(salted_df) == collect_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, skewed):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = salted_join(*skewed, ["key"], "left", rows_per_shard=15)
        grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
        partitions_per_key = dict(grouped.agg(F.count_distinct("task")).collect())
    assert partitions_per_key[7] == partitions_per_key[None] == 8


def test_lookup_join_salts_only_above_broadcast_threshold(spark, skewed, capsys):
    for threshold, is_salted in [("1MB", False), ("16", True)]:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            lookup_join(*skewed, ["key"]).explain()
        assert ("_shard" in capsys.readouterr().out) == is_salted


def test_unpivot_and_pivot_round_trip_except_for_nulls(spark):
    wide_df = create_literal_df(
        spark, [("a", 1, 2), (None, None, 4)], "name string, y2000 int, y2001 int"
    )
    long_df = unpivot_years(wide_df, [2000, 2001])
    column_names = {2000: "4.2. first", 2001: "second", 2002: "absent"}
    pivoted_df = pivot_unique(long_df, ["name"], "year", "area_ha", column_names)
    assert collect_rows(pivoted_df) == [("a", 1, 2, None), (None, 0, 4, None)]


def test_pivot_unique_rejects_duplicates_and_pivot_mean_averages_them(spark):
    rows = [("a", "x", 1), ("a", "x", 2), ("b", "x", None), ("c", "other", 5)]
    df = create_literal_df(spark, rows, "name string, side string, value int")
    assert collect_rows(pivot_mean(df, ["name"], "side", "value", {"x": "x"})) == [
        ("a", 1.5)
    ]
    with pytest.raises(PySparkException, match="two values for x"):
        pivot_unique(df, ["name"], "side", "value", {"x": "x"}).collect()


def test_first_per_key_keeps_whole_rows_with_nulls_first(spark):
    rows = [("z", 1, 1), ("a", 1, 2), ("m", 2, None), ("b", 2, 0)]
    df = create_literal_df(spark, rows, "name string, key int, place int")
    assert collect_rows(first_per_key(df, ["key"], ["place"])) == [
        ("m", 2, None),
        ("z", 1, 1),
    ]


def test_violations_are_counted_for_every_constraint_type(spark):
    parent = Table("parent", {"id": "int"}, key=("id",))
    child = Table(
        "child",
        {"id": "int", "name": "string", "parent_id": "int"},
        optional=("name",),
        key=("id",),
        unique=("name",),
        parents={"parent_id": parent},
    )
    child_rows = [(1, None, 1), (2, None, 9), (2, "x", 9), (3, "x", None), (4, "x", 1)]
    tables = {
        parent: create_literal_df(spark, [(1,)], parent.ddl),
        child: create_literal_df(spark, child_rows, child.ddl),
    }
    assert dict(find_constraint_violations(child, tables.get).collect()) == {
        "parent_id is required": 1,
        "(id) is unique": 2,
        "(name) is unique": 3,
        "parent_id is in parent": 2,
    }
    validate_constraints(parent, tables.get)
    with pytest.raises(LoadRefusedError, match="child: 2 rows break"):
        validate_constraints(child, tables.get)
