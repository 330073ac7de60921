"""Tests that lookup_join returns the same rows as a plain join under every join strategy."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join, estimate_size_bytes
from tests.builders import physical_plan, table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    return spark.range(0, 1_200, 1, 8).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(key, f"name {key}") for key in [*range(40), 1, 5, None]]
    return table(spark, "key bigint, name string", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_join_matches_plain_join(facts, lookup, how, broadcast_bytes):
    joined_df = lookup_join(facts, lookup, ["key"], how, broadcast_bytes)
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == bool(broadcast_bytes)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(facts, lookup, as_on_a_cluster):
    joined_df = lookup_join(facts, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_key[1] > 1 and partitions_per_key[None] > 1
    assert partitions_per_key[2] == 1


def test_size_estimate_includes_long_strings(spark):
    assert (
        estimate_size_bytes(table(spark, "key int, name string", [(1, "é" * 5_000)]))
        > 10_000
    )


@pytest.mark.parametrize(
    "value",
    [
        "sequence(1, 2000)",
        "array(struct(repeat('x', 10000)))",
        "map(1, sequence(1, 2000))",
    ],
)
def test_size_estimate_includes_nested_values(spark, value):
    assert estimate_size_bytes(spark.sql(f"SELECT {value} AS value")) > 10_000
