"""Tests for features, labels and folds, using handcrafted lines and hand-computed results."""

import pytest
from pyspark.sql import functions as F

from holdfast.errors import NotEnoughHistoryError, SchemaError, SetupError
from holdfast.functions.lines import channel_column, channel_columns
from holdfast.operators import sets
from holdfast.operators.features import (
    feature_schema,
    build_feature_snapshot,
    build_labelled_features,
)
from holdfast.operators.folds import (
    Fold,
    build_monthly_snapshots,
    build_rolling_folds,
    get_fold_snapshots,
)
from holdfast.operators.lines import (
    filter_before_cutoff,
    one_hot_encode_channels,
    discover_channels,
)
from holdfast.sources.inputs import DataFolder
from tests.builders import BOUNDARY_LINES, day, line, make_lines_df
from tests.comparison import assert_same_rows
from tests.odd_tables import LAST_DAY


@pytest.fixture(scope="module")
def boundary(spark):
    return make_lines_df(spark, BOUNDARY_LINES)


@pytest.fixture(scope="module")
def odd_lines(spark, odd_dir):
    return DataFolder(spark, odd_dir).lines()


def test_train_and_test_sets_at_date_boundaries(boundary):
    splits_df = sets.build_train_test_sets(boundary, channels=["store", "web"])
    assert_same_rows(
        splits_df.drop("cutoff"),
        [
            ("train", 1, 100, 1.0, 0, 1, 1.0, 1.0, 1.0, 230.0, 0, 0.0, 0, 0.0, False),
            ("train", 3, 60, 3.0, 0, 1, 0.6, 0.75, 0.5, 30.0, 0, 0.0, 0, 0.0, True),
            (
                "train",
                6,
                100,
                1.0,
                1,
                0,
                1 / 6,
                1 / 6,
                0.5,
                430.0,
                1,
                0.5,
                1,
                1.0,
                False,
            ),
            ("test", 1, 400, 4.0, 1, 2, 0.8, 0.8, 0.75, 59.0, 0, 0.0, 0, 0.0, False),
            ("test", 2, 80, 2.0, 1, 0, 1.0, 1.0, 1.0, 113.0, 2, 2.0, 2, 2.0, True),
            ("test", 5, 50, 0.0, 0, 0, 1.0, None, 1.0, 113.0, 0, 0.0, 0, 0.0, False),
            ("test", 6, 400, 4.0, 0, 1, 0.4, 0.4, 1 / 3, 250.0, 1, 1 / 3, 0, 0.0, True),
        ],
    )
    assert_same_rows(
        sets.summarize_splits(splits_df),
        [
            ("train", day("2024-03-01"), 3, 1, 1 / 3),
            ("test", day("2024-04-30"), 4, 2, 0.5),
        ],
    )


def test_every_known_client_gets_both_labels(boundary):
    assert_same_rows(
        sets.churn_labels(boundary, Fold(day("2024-06-29"))),
        [
            (1, False, False),
            (2, False, True),
            (3, True, True),
            (4, True, True),
            (5, False, False),
            (6, False, True),
        ],
    )


def test_features_do_not_leak_data_on_or_after_cutoff(odd_lines):
    cutoff = day("2025-03-15")
    features_df = build_feature_snapshot(odd_lines, cutoff, horizon=45)
    assert features_df.count() > 10
    assert_same_rows(
        features_df,
        build_feature_snapshot(filter_before_cutoff(odd_lines, cutoff), cutoff, 45),
    )


def test_feature_types_match_schema(boundary):
    expected_types = {
        field.name: field.dataType.simpleString() for field in feature_schema()
    }
    assert dict(build_feature_snapshot(boundary).dtypes) == expected_types


def test_cadence_stays_null_when_no_client_has_purchase_interval(spark):
    features_df = build_feature_snapshot(
        make_lines_df(spark, [line(1, 5), line(1, 5), line(2, 9)])
    )
    assert [row.avg_time_purchase for row in features_df.collect()] == [None, None]


def test_batched_snapshots_match_individual_snapshots(odd_lines):
    # The 30-day train cutoff is also the 60-day test cutoff, and 150 days span several date buckets.
    snapshots = get_fold_snapshots(
        [Fold(LAST_DAY, horizon) for horizon in (30, 60, 150)]
    )
    batched_df = build_labelled_features(odd_lines, snapshots)
    expected_rows = [
        row
        for snapshot in snapshots
        for row in build_labelled_features(odd_lines, [snapshot]).collect()
    ]
    assert_same_rows(batched_df, expected_rows)


def test_older_fold_matches_latest_fold_as_of_next_cutoff(odd_lines):
    next_cutoff = build_rolling_folds(odd_lines, 2)[1].test.cutoff
    assert_same_rows(
        sets.rolling_fold_sets(odd_lines, folds=3).filter("fold = 2").drop("fold"),
        sets.build_train_test_sets(odd_lines, as_of=next_cutoff),
    )


def test_folds_skip_days_without_purchases(spark):
    lines_df = make_lines_df(
        spark, [line(1, n) for n in range(100) if not 85 <= n < 89]
    )
    folds = build_rolling_folds(lines_df, count=3, horizon=10)
    assert [fold.last_purchase for fold in folds] == [day(99), day(84), day(73)]


def test_insufficient_history_error_identifies_fold(spark):
    lines_df = make_lines_df(spark, [line(1, n) for n in range(200)])
    with pytest.raises(NotEnoughHistoryError, match="fold 2.*train"):
        build_rolling_folds(lines_df)


def test_monthly_cutoffs_skip_months_without_clients(spark):
    order_dates = ["1900-01-01", "2024-01-01", "2024-01-31"]
    snapshots = build_monthly_snapshots(
        make_lines_df(spark, [line(1, order_date) for order_date in order_dates])
    )
    assert [str(s.cutoff) for s in snapshots] == [
        "1900-02-01",
        "1900-03-01",
        "2024-02-01",
    ]


def test_build_train_test_sets_rejects_schema_mismatch(boundary):
    invalid_df = boundary.drop("quantity").withColumn(
        "sales_net", F.expr("double(sales_net)")
    )
    with pytest.raises(SchemaError, match="sales_net is double.*quantity is missing"):
        sets.build_train_test_sets(invalid_df)


def test_similar_channel_names_map_to_distinct_columns():
    names = channel_columns(
        ["web", "Web", "web ", "", "é", "è", "trade_fair", "trade fair"]
    )
    assert names[0] == "channel_web"
    assert all(name.isidentifier() and name.isascii() for name in names)
    with pytest.raises(ValueError, match="share a column"):
        channel_columns(["web", "web"])


def test_discovers_channels_from_data(spark):
    rows = [line(1, 0, channel=channel) for channel in ("web", "Web", "web", None)]
    lines_df = make_lines_df(spark, [*rows, line(1, 0, -5, channel="returns desk")])
    totals_df = one_hot_encode_channels(lines_df).select(
        F.sum("channel_web"), F.sum(channel_column("Web")), F.sum("nr_orders")
    )
    assert discover_channels(lines_df) == ["Web", "web"]
    assert totals_df.first() == (2, 1, 4)
    with pytest.raises(SetupError, match="more than 1 channels"):
        discover_channels(lines_df, at_most=1)
