"""Tests for cadence and lifecycle metrics on hand-written sales lines."""

import pytest

from holdfast.operators import cadence, lifecycle
from tests.builders import BOUNDARY_LINES, day, line, make_lines_df
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def buyers(spark):
    return cadence.client_cadence(make_lines_df(spark, BOUNDARY_LINES))


def test_cadence_is_floored_mean_gap(buyers):
    assert_same_rows(
        buyers.select("client_id", "cadence"),
        [(1, 60), (2, None), (3, 30), (5, 30), (6, 250)],
    )


def test_slow_clients_excludes_cadence_at_threshold(buyers):
    assert_same_rows(cadence.slow_clients(buyers), [(6, 250, 3)])


def test_mean_gap_is_pooled_over_all_gaps(buyers):
    assert_same_rows(cadence.gap_summary(buyers), [(5, 1, 0.2, 7, 740 / 7)])


def test_one_time_buyer_revenue_is_assigned_to_slowest_cadence(buyers):
    curves = cadence.cadence_curves(buyers).select(
        "cadence", "client_share_cum", "revenue_cum"
    )
    assert_same_rows(curves, [(30, 0.5, 160), (60, 0.75, 710), (250, 1.0, 1790)])


def test_threshold_impact_supports_unobserved_cadences(buyers):
    assert_same_rows(
        cadence.threshold_impact(buyers, [1, 61, 250]),
        [
            (1, 0.0, 1.0, 5.0, 1790, 1.0),
            (61, 0.75, 0.25, 1.25, 1080, 1080 / 1790),
            (250, 1.0, 0.0, 0.0, 0, 0.0),
        ],
    )


def test_histogram_range_is_widened_for_single_cadence(spark):
    buyers = cadence.client_cadence(make_lines_df(spark, [line(1, 0), line(1, 7)]))
    assert_same_rows(
        cadence.cadence_histogram(buyers, 2), [(1, 6.5, 7.0, 0), (2, 7.0, 7.5, 1)]
    )


def test_purchase_days_are_counted_across_blocks_and_before_epoch(spark):
    days = range(-19_800, -19_600, 3)
    buyers = cadence.client_cadence(
        make_lines_df(spark, [line(1, n) for n in days] * 2)
    )
    assert_same_rows(buyers.select("purchase_days", "cadence"), [(len(days), 3)])


@pytest.mark.parametrize("horizon", [1, 7, 60, 90])
def test_activity_spell_ends_only_when_gap_exceeds_horizon(spark, horizon):
    days = [0, horizon, 2 * horizon + 1]
    lines = make_lines_df(
        spark, [*[line(1, n) for n in days], line(2, 3 * horizon + 1)]
    )
    spells = lifecycle.build_activity_spells(lines, horizon)
    assert_same_rows(
        spells.select("client_id", "spell_no", "purchase_days", "outcome"),
        [(1, 1, 2, "won_back"), (1, 2, 1, "churned"), (2, 1, 1, "active")],
    )


def test_daily_active_client_changes_include_days_without_sales(spark):
    lines = make_lines_df(spark, [line(1, 0), line(2, 1), line(1, 5)])
    assert_same_rows(
        lifecycle.daily_active_client_changes(lines, horizon=2),
        [
            (day(0), 1, 1, 0, 0),
            (day(1), 2, 1, 0, 0),
            (day(2), 1, 0, 0, 1),
            (day(3), 0, 0, 0, 1),
            (day(4), 0, 0, 0, 0),
            (day(5), 1, 0, 1, 0),
        ],
    )


def test_censored_intervals_count_as_at_risk(spark):
    lines = make_lines_df(spark, [line(1, 0), line(1, 2), line(1, 10), line(2, 5)])
    assert_same_rows(
        lifecycle.repurchase_survival(lines), [(2, 3, 1, 2 / 3), (8, 1, 1, 0.0)]
    )
