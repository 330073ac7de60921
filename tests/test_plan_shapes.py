"""Tests for physical plan properties that matter at scale but go unnoticed on small tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.operators import features, ordering
from holdfast.operators.folds import build_rolling_folds, get_fold_snapshots
from holdfast.operators.ordering import in_order
from holdfast.plans.catalog import named_queries
from holdfast.sources.inputs import DataFolder
from holdfast.workspace import materialize
from tests.builders import physical_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each file scan in a formatted plan."""
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    ("name", "extra_columns", "shuffle_count"),
    [
        ("churn_labels", set(), 1),
        ("client_return_stats", set(), 1),
        ("recent_history_shares", {"quantity"}, 1),
        ("daily_client_rollup", {"quantity", "order_channel"}, 1),
        ("late_feature_corrections", {"load_date"}, 1),
        ("slow_clients", set(), 2),
    ],
)
def test_query_prunes_columns_and_scans_once(
    spark, small_dir, name, extra_columns, shuffle_count
):
    df = named_queries()[name](spark, small_dir)
    required_columns = {"client_id", "date_order", "sales_net"} | extra_columns
    assert get_scanned_columns(physical_plan(df, "formatted")) == [required_columns]
    assert count_shuffles(physical_plan(df)) == shuffle_count


@pytest.mark.parametrize(
    "name", ["window_totals", "churn_by_branch", "confusion_by_run"]
)
def test_data_derived_date_filters_are_pushed_down(spark, small_dir, name):
    plan = physical_plan(named_queries()[name](spark, small_dir), "formatted")
    for predicate in (
        "GreaterThanOrEqual(date_order",
        "LessThan(date_order",
        "GreaterThan(sales_net",
    ):
        assert predicate in plan


@pytest.mark.parametrize("folds", [1, 5])
def test_snapshots_share_one_scan_without_joins(spark, small_dir, monkeypatch, folds):
    monkeypatch.setattr(features, "materialize", lambda df: df)
    lines = DataFolder(spark, small_dir).lines()
    df = features.build_labelled_features(
        lines, get_fold_snapshots(build_rolling_folds(lines, folds))
    )
    plan = physical_plan(df)
    assert (plan.count("FileScan"), count_shuffles(plan), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_running_totals_use_one_sort_and_one_balanced_shuffle(
    spark, as_on_a_cluster, monkeypatch
):
    checkpoint_plans = []

    def materialize_spy(df):
        checkpoint_plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    totals = in_order(spark.range(100), ["id"]).running_totals(total=F.col("id"))
    plan = physical_plan(totals)
    assert [
        re.findall(r"Exchange (\w+)", input_plan) for input_plan in checkpoint_plans
    ] == [["rangepartitioning"]]
    # The hash shuffle comes from the totals per range partition.
    assert (plan.count("Exchange shufflepartitionid"), count_shuffles(plan)) == (1, 1)
    assert "SortMergeJoin" not in plan
    sizes = Counter(
        row.task for row in totals.withColumn("task", F.spark_partition_id()).collect()
    )
    assert list(sizes.values()) == [25] * 4
