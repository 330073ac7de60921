"""Tests for the client profiles table and the scans needed to build it. All data is synthetic."""

from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins
from holdfast.operators.segments import client_profiles, with_product_family
from holdfast.schemas import ACCOUNTS, BRANCHES, PRODUCTS
from tests.builders import day, physical_plan, table
from tests.comparison import assert_same_rows

LINES_SCHEMA = """
    client_id bigint, date_order date, sales_net decimal(18,4), product_id bigint, branch_id bigint
"""


def make_sale(client_id, order_day, amount, product, branch) -> tuple:
    return (
        client_id,
        day(order_day),
        None if amount is None else Decimal(amount),
        product,
        branch,
    )


LINES = [
    # Client 1: product families tie on amount. A duplicate line determines the top branch.
    *[make_sale(1, 0, 5, 1, 2)] * 2,
    make_sale(1, 40, 10, 2, 1),
    # Client 2: null product and branch. The later return does not prevent churn.
    make_sale(2, 39, 7, None, None),
    make_sale(2, 300, -7, 1, 1),
    # Client 3: latest purchase overall, with a null branch. No product families; branches tie.
    make_sale(3, 100, 1, 3, None),
    make_sale(3, 90, 1, 4, 9),
    make_sale(3, 90, 1, 4, 8),
    # Not valid purchases: null client, null date, zero amount or null amount.
    make_sale(None, 400, 1, 1, 1),
    make_sale(4, None, 1, 1, 1),
    make_sale(4, 400, 0, 1, 1),
    make_sale(4, 400, None, 1, 1),
]


def build_profiles(lines_df):
    spark = lines_df.sparkSession
    return client_profiles(
        lines_df,
        table(
            spark,
            ACCOUNTS,
            [(1, "roofer", "small"), *[(2, None, "large")] * 2, (4, "", "")],
        ),
        table(spark, PRODUCTS, [(1, "tiles"), (2, "paint"), (3, None)]),
        table(spark, BRANCHES, [(1, "north"), (2, "south")]),
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_handles_edge_cases_and_empty_input(spark, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert build_profiles(table(spark, LINES_SCHEMA, [])).collect() == []
    assert_same_rows(
        build_profiles(table(spark, LINES_SCHEMA, LINES)),
        [
            (1, "roofer", "small", 2, "south", "paint", day(0), day(40), 20, 2, False),
            *[(2, None, "large", None, None, None, day(39), day(39), 7, 0, True)] * 2,
            (3, None, None, 8, None, None, day(90), day(100), 3, 2, False),
        ],
    )


def test_scans_lines_once_for_products_and_once_for_branches(spark):
    sc = spark.sparkContext
    rows_read = sc.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    lines_df = spark.createDataFrame(
        sc.parallelize(LINES, 2).map(count_read), LINES_SCHEMA
    )
    build_profiles(lines_df).collect()
    assert rows_read.value == 2 * len(LINES)


def test_detects_hot_product_keys_without_reaggregating_lines(spark, as_on_a_cluster):
    with patch.object(
        joins, "_hot_key_hashes", wraps=joins._hot_key_hashes
    ) as hot_key_spy:
        build_profiles(table(spark, LINES_SCHEMA, LINES))
    (scanned_df,) = [
        call.args[0]
        for call in hot_key_spy.call_args_list
        if call.args[1] == ["product_id"]
    ]
    assert "Exchange" not in physical_plan(scanned_df)


def test_hot_product_totals_are_spread_across_partitions(spark, as_on_a_cluster):
    lines_df = spark.range(4000).selectExpr(
        "id % 2000 AS client_id", "1L AS product_id"
    )
    totals_df = lines_df.groupBy("client_id", "product_id").count()
    joined_df = with_product_family(
        totals_df, table(spark, PRODUCTS, [(1, "tiles")]), totals_of=lines_df
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row.product_family for row in rows] == ["tiles"] * 2000
    assert len({row.task for row in rows}) > 1
