"""Tests that distributed running totals and quantiles match local reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators.ordering import exact_quantile, in_order, rank_distinct_values
from tests.builders import session_settings, table
from tests.comparison import assert_same_rows

GROUPS = ["large"] * 6 + ["small", None]


def sample_rows(count=300):
    rng = random.Random(3)
    return [
        (rng.choice(GROUPS), key, rng.randint(-9, 9))
        for key in rng.sample(range(999), count)
    ]


def iter_sorted_groups(rows):
    for group in set(GROUPS):
        yield sorted((row for row in rows if row[0] == group), key=lambda row: -row[1])


def compute_value_ranks(df, key):
    return rank_distinct_values(
        df.groupBy(key, "value").agg(F.count("value").alias("copies")), [key]
    )


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_running_totals_are_independent_of_partition_count(
    spark, as_on_a_cluster, ranges
):
    rows = sample_rows()
    expected = [
        (*row, total, sum(member[2] for member in group_rows))
        for group_rows in iter_sorted_groups(rows)
        for row, total in zip(
            group_rows, accumulate(member[2] for member in group_rows)
        )
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        ordered = in_order(
            table(spark, "g string, key int, x int", rows), [F.desc("key")], ["g"]
        )
        assert_same_rows(ordered.running_totals(so_far=F.col("x")), expected)


def test_with_next_crosses_partitions_but_not_groups(spark, as_on_a_cluster):
    rows = sample_rows()
    expected = [
        (row[1], next_row and next_row[1])
        for group_rows in iter_sorted_groups(rows)
        for row, next_row in zip(group_rows, [*group_rows[1:], None])
    ]
    ordered = in_order(
        table(spark, "g string, key int, x int", rows), [F.desc("key")], ["g"]
    )
    assert_same_rows(
        ordered.with_next("next", F.col("key")).rows.select("key", "next"), expected
    )


def test_skewed_group_is_split_across_partitions(spark, as_on_a_cluster):
    ordered = in_order(
        table(spark, "g string, key int, x int", sample_rows()), ["key"], ["g"]
    )
    partition_sizes = ordered.rows.groupBy(F.spark_partition_id()).count().collect()
    assert max(size["count"] for size in partition_sizes) < 100


def test_duplicate_rows_span_partitions_and_get_unique_row_numbers(
    spark, as_on_a_cluster
):
    ordered = in_order(
        spark.range(0, 400, 1, 8).selectExpr("id DIV 400 AS key"), ["key"]
    )
    assert ordered.rows.select(F.spark_partition_id()).distinct().count() == 4
    row_numbers = ordered.running_totals(place=F.lit(1)).select("place")
    assert_same_rows(row_numbers, [(row_number,) for row_number in range(1, 401)])


def test_exact_quantiles_match_numpy(spark, as_on_a_cluster):
    probabilities = [0, 0.01, 1 / 3, 0.5, 0.8, 1]
    rows = [(group, float(x * abs(x))) for group, _, x in sample_rows()] + [
        ("single", 4.0)
    ]
    null_rows = [("large", None), ("no values", None)]
    ranked = compute_value_ranks(
        table(spark, "g string, value double", rows + null_rows), "g"
    )
    expected = [
        (
            group,
            *np.quantile([x for g, x in rows if g == group], probabilities).tolist(),
        )
        for group in {group for group, _ in rows}
    ]
    assert_same_rows(
        ranked.groupBy("g").agg(*map(exact_quantile, probabilities)),
        [*expected, ("no values", *[None] * len(probabilities))],
    )


def test_quantile_at_integer_rank_has_no_interpolation_error(spark):
    rows = [(size, 0.1 * n) for size in range(6, 200, 5) for n in range(size)]
    ranked = compute_value_ranks(table(spark, "size int, value double", rows), "size")
    for size, quantile in ranked.groupBy("size").agg(exact_quantile(0.8)).collect():
        assert quantile == 0.1 * ((size - 1) * 4 // 5)
