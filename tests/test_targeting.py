"""Tests for valuation, tiers and budgets, and for the knapsack solver against a reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from holdfast.config import TierRule
from holdfast.jobs.campaign import CampaignTerms
from holdfast.operators import budget, tiers
from holdfast.operators.knapsack import select_optimal_contacts
from holdfast.operators.valuation import get_valuation_dates, estimate_potential_revenue
from holdfast.plans import targeting
from tests.builders import BOUNDARY_LINES, day, make_lines_df, table
from tests.comparison import assert_same_rows

CLIENTS = [
    (1, "Agreeable client", 9_999.0, 0.5),
    (2, "Agreeable client", 10_000.0, 0.5),
    (3, "Demanding client", 9_499.0, 0.1),
    (4, "Demanding client", 9_500.0, 0.8),
    (5, "Difficult client", 9_800.0, 0.9),
    (6, "Difficult client", 9_799.0, 0.9),
    (7, None, 50_000.0, 0.9),
    (8, "Agreeable client", 10_000.0, 0.5),
    (9, "Agreeable client", -1_000.0, 0.2),
    (10, "Agreeable client", None, 0.9),
]
OFFER_SCHEMA = (
    "priority bigint, client_id bigint, client_rank string, cost_intervention int, "
)
OFFER_SCHEMA += "expected_value double"


@pytest.fixture(scope="module")
def clients(spark):
    schema = "client_id bigint, quali_relation string, potential_revenue double, preds double"
    return table(spark, schema, CLIENTS)


@pytest.fixture(scope="module")
def curve(clients):
    return budget.budget_curve(CampaignTerms().price_contacts(clients))


def test_potential_revenue_uses_net_sales_tenure_and_purchase_interval(spark):
    lines_df = make_lines_df(spark, BOUNDARY_LINES)
    dates = get_valuation_dates(lines_df)
    assert (dates.history_end, dates.anchor) == (day("2024-05-05"), day("2024-04-30"))
    assert_same_rows(
        estimate_potential_revenue(lines_df, dates),
        [
            (1, 120, 500, 59.0, 500 / 120 * 365 / 60),
            (2, 50, 50, 113.0, 50 / 50 * 365 / 114),
            (5, 30, 60, 113.0, 60 / 30 * 365 / 114),
            (6, 365, 400, 250.0, 400 / 365 * 365 / 251),
        ],
    )


def test_valuation_can_exclude_the_label_period(spark):
    lines_df = make_lines_df(spark, BOUNDARY_LINES)
    dates = get_valuation_dates(lines_df, stop_at_cutoff=True)
    assert (dates.history_end, dates.anchor) == (day("2024-04-30"), day("2024-04-29"))
    assert (
        estimate_potential_revenue(lines_df, dates)
        .filter("client_id = 5")
        .first()
        .sales_last_year
        == 50
    )


def test_budget_curve_is_ordered_by_return_per_cost_then_client_id(curve):
    rows = curve.orderBy("priority").collect()
    assert [row.client_id for row in rows] == [1, 2, 8, 4, 5, 3, 9]
    assert [row.cost_sum for row in rows] == [25, 125, 225, 475, 875, 975, 1_000]
    assert rows[0].expected_value == pytest.approx(2_467.6987)


def test_budget_is_exclusive_and_may_include_negative_value_contacts(curve):
    assert_same_rows(
        budget.contact_list(curve, 475).select("client_id"), [(1,), (2,), (8,)]
    )
    assert budget.value_at_budgets(curve, [25, 2_000]).collect() == [
        (25, 0, 0, None),
        (2_000, 7, 1_000, pytest.approx(14_802.6487)),
    ]


def test_optimal_budget_stops_before_the_first_negative_value_contact(curve):
    assert budget.optimal_budget(curve).collect() == [(6, 975, pytest.approx(14_934.7))]


def test_optimal_budget_returns_all_tied_rows(spark, as_on_a_cluster):
    values = [0.1 * n for n in range(1, 30)] + [0.0] * 30 + [-1.0]
    schema = "client_id int, client_rank string, cost_intervention int, expected_value double"
    targets_df = table(
        spark, schema, [(n, "", 1, value) for n, value in enumerate(values)]
    )
    curve_df = budget.budget_curve(
        targets_df.selectExpr("*", "expected_value AS return_per_cost")
    )
    optimal_rows = budget.optimal_budget(curve_df).collect()
    assert sorted(row.contacts for row in optimal_rows) == [*range(29, 60)]


def test_tier_rules_and_pricing_factors_are_configurable(clients):
    rules = [
        TierRule("Difficult client", "from", 9_800, 10, "Top"),
        TierRule("Difficult client", "from", 0, 20, "Rest"),
    ]
    df = CampaignTerms(rules=rules, gain_factor=1, model_accuracy=0.5).price_contacts(
        clients
    )
    assert_same_rows(
        df.select("client_id", "client_rank", "expected_value"),
        [(5, "Top", 0.9 * 9_800 - 20), (6, "Rest", 0.9 * 9_799 - 40)],
    )


def test_client_at_the_quantile_threshold_is_in_the_upper_tier(clients):
    quantile_rules = tiers.rules_at_quantile(
        clients.filter("client_id IN (1, 2, 9)"), quantile=0.5
    )
    assert_same_rows(
        tiers.compare_tiers(clients, quantile_rules),
        [("Prime", 9_999.0, 3, 300, 1), ("Low Hanging Fruits", 9_999.0, 1, 25, 0)],
    )


def test_tier_rule_requires_a_positive_cost():
    with pytest.raises(ValueError, match="positive"):
        TierRule("Agreeable client", "from", 0, 0, "Free")


def reference_knapsack_value(offers, limit: int) -> float:
    """Return the optimal multiple-choice knapsack value by dynamic programming over total spend."""
    offers_by_client = defaultdict(list)
    for _, client, _, cost, value in offers:
        offers_by_client[client].append((cost, value))
    best_values = {0: 0.0}
    for client_offers in offers_by_client.values():
        for spend, total in list(best_values.items()):
            for cost, value in client_offers:
                if spend + cost < limit and total + value > best_values.get(
                    spend + cost, 0
                ):
                    best_values[spend + cost] = total + value
    return max(best_values.values())


def assert_optimal_selection(selected, offers, limit: int) -> None:
    assert set(map(tuple, selected)) <= set(map(tuple, offers))
    assert len({row.client_id for row in selected}) == len(selected)
    assert all(row.expected_value > 0 for row in selected)
    assert sum(row.cost_intervention for row in selected) < limit
    assert sum(row.expected_value for row in selected) == pytest.approx(
        reference_knapsack_value(offers, limit)
    )


def make_ranked_offers(priced_offers) -> list[tuple]:
    ranked = sorted(priced_offers, key=lambda offer: -offer[2] / offer[1])
    return [
        (rank, client, "", cost, value)
        for rank, (client, cost, value) in enumerate(ranked)
    ]


@pytest.mark.parametrize(
    ("costs", "clients", "limit"),
    [
        ((25, 100, 250, 400), 300, 10_000),
        ((250, 400), 200, 20_051),
        ((25, 100, 250, 400), 12, 426),
        ((25, 100, 250, 400), 12, 25),
        ((25, 100, 250, 400), 12, 10**12),
        ((37, 101, 399), 150, 4_000),
    ],
)
def test_knapsack_matches_the_reference_optimum(spark, costs, clients, limit):
    rng = random.Random(limit)
    priced_offers = [
        (
            client,
            cost,
            cost * rng.choice([2.0, rng.uniform(1.9, 2.1), rng.uniform(-1, 3)]),
        )
        for client in range(clients)
        for cost in rng.choices(costs, k=rng.randint(1, 4))
    ]
    offers = make_ranked_offers(priced_offers)
    selected = select_optimal_contacts(
        table(spark, OFFER_SCHEMA, offers), limit
    ).collect()
    assert_optimal_selection(selected, offers, limit)


def test_knapsack_handles_coprime_costs(spark):
    rng, limit = random.Random(1), 100_000
    costs = rng.choices((29, 99, 101, 249, 1201), k=6_000)
    offers = make_ranked_offers(
        [(n, cost, cost * rng.uniform(1, 1.2)) for n, cost in enumerate(costs)]
    )
    best_values = np.zeros(limit)
    for *_, cost, value in offers:
        best_values[cost:] = np.maximum(best_values[cost:], best_values[:-cost] + value)
    selected = select_optimal_contacts(
        table(spark, OFFER_SCHEMA, offers), limit
    ).collect()
    assert sum(row.cost_intervention for row in selected) < limit
    assert sum(row.expected_value for row in selected) == pytest.approx(
        best_values[-1], rel=1e-8
    )


def test_budget_curve_prunes_partitions_beyond_the_budget(spark, as_on_a_cluster):
    targets_df = spark.range(400).selectExpr(
        "id AS client_id",
        "'' AS client_rank",
        "10 AS cost_intervention",
        "double(id) AS expected_value",
        "id / 10 AS return_per_cost",
    )
    pruned_df = budget.budget_curve(targets_df, budget=1_500)
    assert_same_rows(
        pruned_df, budget.contact_list(budget.budget_curve(targets_df), 1_500)
    )
    assert (pruned_df.count(), pruned_df.rdd.getNumPartitions()) == (149, 2)


def test_knapsack_prefers_total_value_over_return_per_cost(spark):
    offers = make_ranked_offers([(1, 25, 100.0), (2, 400, 1_000.0)])
    assert select_optimal_contacts(
        table(spark, OFFER_SCHEMA, offers), 401
    ).collect() == [offers[1]]


def test_best_value_contact_list_is_optimal_on_edge_case_tables(
    spark, odd_dir, as_on_a_cluster
):
    terms = CampaignTerms(budget=777)
    df = targeting.best_value_contact_list(spark, odd_dir, terms=terms)
    offers = (
        targeting.budget_curve(spark, odd_dir, terms=terms).select(df.columns).collect()
    )
    assert_optimal_selection(df.collect(), offers, terms.budget)


def test_best_value_contact_list_is_empty_for_empty_tables(spark, empty_dir):
    assert targeting.best_value_contact_list(spark, empty_dir).collect() == []
