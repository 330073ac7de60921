"""Tests for purchases with the sentinel dates 0001-01-01 and 9999-12-31."""

from datetime import date

import pytest

from holdfast.functions.days import first_of_next_month, add_days
from holdfast.plans import features, targeting
from tests.builders import line
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory) -> str:
    lines = [
        line(1, date.min),
        line(2, "2024-01-15"),
        line(3, "9999-10-01"),
        line(3, date.max),
    ]
    return write_tables(tmp_path_factory.mktemp("edges"), {"transaction_lines": lines})


def test_out_of_range_dates_sort_and_round_trip():
    before_min = add_days(date.min, -367)
    after_max = add_days(date.max, 1)
    assert (str(before_min), str(after_max)) == ("-0001-12-31", "+10000-01-01")
    assert sorted([after_max, date.min, before_min, date.max]) == [
        before_min,
        date.min,
        date.max,
        after_max,
    ]
    assert (add_days(after_max, -1), first_of_next_month(date.max)) == (
        date.max,
        after_max,
    )


def test_backfill_includes_cutoffs_after_both_sentinel_dates(spark, edge_dir):
    backfill_df = features.monthly_feature_backfill(spark, edge_dir)
    assert_same_rows(
        backfill_df.selectExpr("string(cutoff)", "client_id", "perc_sales_net"),
        [
            ("0001-02-01", 1, 1.0),
            ("0001-03-01", 1, 1.0),
            ("2024-02-01", 2, 1.0),
            ("2024-03-01", 2, 1.0),
            ("9999-11-01", 3, 1.0),
            ("+10000-01-01", 3, 0.5),
        ],
    )


def test_max_date_ends_test_period(spark, edge_dir):
    labels_df = features.churn_labels(spark, edge_dir)
    assert_same_rows(labels_df, [(1, True, True), (2, True, True), (3, False, False)])
    for query in (features.client_return_stats, features.history_totals):
        assert_same_rows(query(spark, edge_dir).select("client_id"), [(1,), (2,), (3,)])
    assert_same_rows(
        targeting.client_potential_revenue(spark, edge_dir), [(3, 1, 10, None, None)]
    )
