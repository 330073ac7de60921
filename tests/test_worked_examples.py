"""Query tests on a synthetic dataset small enough to compute every expected row by hand.

Day numbers are offsets from 2024-01-01. The latest purchase is on day 180, so the test cutoff is
day 120, the test window is days 60 to 119, and the training window is days 0 to 59.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timedelta
from decimal import Decimal

import pytest

from holdfast.jobs.campaign import CampaignTerms
from holdfast.plans.catalog import named_queries
from tests.builders import day
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables


def make_sale(
    client, order_day, amount, product=1, branch=1, channel="web", loaded=None
) -> tuple:
    load_date = day(order_day + 1 if loaded is None else loaded)
    return (
        day(order_day),
        None,
        product,
        client,
        Decimal(amount),
        1.0,
        channel,
        branch,
        load_date,
    )


MIDNIGHT = datetime.combine(day(120), time())
JUST_BEFORE_MIDNIGHT = MIDNIGHT - timedelta(microseconds=1)

TABLES = {
    "transaction_lines": [
        # Client 1 buys again on the cutoff date, at another branch. Prior interval: 72 days.
        make_sale(1, 28, 100),
        make_sale(1, 100, 620, product=2, channel="phone"),
        make_sale(1, 120, 10, branch=2),
        # Client 2 is retained only by a purchase on the last day. The purchase interval is 4 days,
        # and one line has both an exact duplicate and a late-arriving duplicate.
        make_sale(2, 90, 100, branch=2),
        make_sale(2, 94, 50, branch=2, channel=None),
        make_sale(2, 94, 50, branch=2, channel=None),
        make_sale(2, 94, 50, branch=2, channel=None, loaded=121),
        make_sale(2, 180, 30, branch=2),
        # Client 3 has a single, late-arriving purchase, followed only by returns.
        make_sale(3, 61, 78, product=9, branch=9, loaded=130),
        make_sale(3, 70, -39, product=2, branch=9),
        make_sale(3, 150, -5, product=2, branch=9),
        # Client 4 churned long ago, and client 5 is new.
        make_sale(4, 10, 40, product=None),
        make_sale(5, 170, 60),
    ],
    "client_relations": [
        (1, "Agreeable client"),
        (2, "Demanding client"),
        (2, "Demanding client"),
        (3, "Agreeable client"),
        (8, "Difficult client"),
    ],
    "relation_updates": [
        (1, 1, MIDNIGHT, False, "too late"),
        (2, 2, JUST_BEFORE_MIDNIGHT, False, "loses the tie"),
        (3, 2, JUST_BEFORE_MIDNIGHT, False, "edited"),
        (4, 3, JUST_BEFORE_MIDNIGHT, True, None),
    ],
    "score_feed": [
        # Client 2's next purchase is 61 days after this scoring run and 60 days after the next.
        (2, day(119), 0.9),
        (3, day(119), 0.2),
        (1, day(120), 0.2),
        (2, day(120), 0.1),
        (2, day(120), 0.8),
        (3, day(120), 0.5),
        (4, day(120), 0.5),
        (5, day(120), 1.5),
    ],
    "client_accounts": [(1, "roofer", "small"), (3, "roofer", None)],
    "product_catalog": [(1, "tiles"), (2, "tools"), (3, "paint")],
    "branch_directory": [(1, "north"), (2, "south")],
}

# Valuations are as of day 100, the last transaction date before the cutoff:
#   client 1: 720 / 72 days * 365 / 73 = 50, score 0.2, cost 25
#   client 2: 250 / 10 days * 365 / 5 = 1825, score 0.8, cost 100, duplicated in client_relations
#   client 3: 39 / 39 days * 365 / 39, imputing the mean interval of 38 days, score 0.5, cost 25
THIRD = 365 / 39
TERMS = CampaignTerms(budget=226, model_accuracy=0.5)

OPTIONS = {
    "campaign_hindsight": {"terms": TERMS},
    "branch_contact_lists": {"terms": TERMS},
    "campaign_sensitivity": {
        "terms": TERMS,
        "gain_factors": (0.1, 1),
        "model_accuracies": (0.5,),
    },
}
# For wide or long results, compare only a subset of columns or rows.
RESULT_SELECTORS = {
    "scored_client_history": lambda df: df.select("client_id", "sales_net"),
    "feature_drift": lambda df: df.filter(
        "feature IN ('sales_net', 'avg_time_purchase')"
    ),
    "repeated_line_report": lambda df: df.filter(
        "line_count > 1 OR surplus_sales_net != 0"
    ),
    "cohort_retention": lambda df: df.filter("cohort_month < '2024-06-01'").drop(
        "cohort_month"
    ),
}
EXPECTED = {
    "confusion_by_run": [(day(119), 0, 0, 1, 1, 0.5), (day(120), 1, 1, 0, 2, 0.75)],
    "auroc_by_run": [(day(119), 2, 0, None), (day(120), 2, 2, 0.5)],
    "at_risk_clients": [
        (2, day(120), 0.8, 0.9, False),
        (3, day(120), 0.5, 0.2, True),
        (4, day(120), 0.5, None, True),
    ],
    "score_lift_deciles": [
        (day(119), 1, 1, 0.9, 1.0, 1.0, 0.5),
        (day(119), 6, 1, 0.2, 1.0, 1.0, 1.0),
        (day(120), 1, 1, 0.8, 0.0, 0.0, 0.0),
        (day(120), 3, 1, 0.5, 1.0, 2.0, 0.5),
        (day(120), 6, 1, 0.5, 1.0, 2.0, 1.0),
        (day(120), 8, 1, 0.2, 0.0, 0.0, 1.0),
    ],
    "relationship_as_of_scores": [
        (day(119), 2, 0.9, "Demanding client", "base"),
        (day(119), 3, 0.2, "Agreeable client", "base"),
        (day(120), 1, 0.2, "Agreeable client", "base"),
        (day(120), 2, 0.8, "edited", "edit"),
        (day(120), 3, 0.5, None, "withdrawn"),
        (day(120), 4, 0.5, None, "none"),
    ],
    "scored_client_history": [
        (1, 100),
        (1, 620),
        (2, 100),
        *[(2, 50)] * 3,
        (3, 78),
        (3, -39),
    ],
    # Revenue change from days 61-120 to days 121-180.
    "revenue_bridge": [
        ("churned", 2, 708, 0, -708),
        ("contracted", 1, 250, 30, -220),
        ("new", 1, 0, 60, 60),
    ],
    "delivery_delay_profile": [
        (1, 9, 1060, 9 / 11, 1060 / 1188),
        (27, 1, 50, 10 / 11, 1110 / 1188),
        (69, 1, 78, 1.0, 1.0),
    ],
    "campaign_sensitivity": [
        (0.1, 0.5, 2 * (146.0 - 200) + (1 - 50), 3, 0, 0, 0.0),
        (1.0, 0.5, 2 * (1460.0 - 200) + (10 - 50), 1, 2, 200, 2520.0),
    ],
    "campaign_hindsight": [
        ("Nice to Have", True, 2, 0, 2 * (730.0 - 200), -400.0),
        ("Low Hanging Fruits", True, 1, 0, 5.0 - 50, -50.0),
        ("Low Hanging Fruits", False, 1, 1, THIRD / 4 - 50, THIRD / 2 - 50),
    ],
    "branch_contact_lists": [
        (1, 2, "Nice to Have", 100, 2, 1, 100),
        (2, 2, "Nice to Have", 100, 2, 2, 200),
        (3, 1, "Low Hanging Fruits", 25, 1, 1, 25),
    ],
    "potential_revenue_hindsight": [
        (1, 1, 0, 1825.0, 30, 30.0, 30 / 35),
        (4, 1, 0, 50.0, 10, 10.0, 40 / 35),
        (7, 1, 1, THIRD, -5, None, 1.0),
    ],
    # The January cohort is clients 1 and 4; the March cohort is clients 2 and 3.
    "cohort_retention": [
        *[
            (month, 2, buyers, buyers / 2)
            for month, buyers in enumerate([2, 0, 0, 1, 0, 0])
        ],
        *[(month, 2, buyers, buyers / 2) for month, buyers in enumerate([2, 1, 0, 1])],
    ],
    "churn_definition_agreement": [
        ("regular", False, 2, 1010),
        ("regular", True, 0, 0),
        ("slow", False, 0, 0),
        ("slow", True, 0, 0),
        ("one_time", False, 1, 60),
        ("one_time", True, 2, 118),
    ],
    # Training sales are 40 and 100; test sales are 78, 250 and 620.
    # No client has a purchase interval as of day 60.
    "feature_drift": [
        ("sales_net", 2, 3, 70.0, 316.0, 2 / 3),
        ("avg_time_purchase", 0, 3, None, 38.0, None),
    ],
    "client_profile_table": [
        (1, "roofer", "small", 1, "north", "tools", day(28), day(120), 730, 2, False),
        (2, None, None, 2, "south", "tiles", day(90), day(180), 280, 1, False),
        (3, "roofer", None, 9, None, None, day(61), day(61), 78, 1, True),
        (4, None, None, 1, "north", None, day(10), day(10), 40, 0, True),
        (5, None, None, 1, "north", "tiles", day(170), day(170), 60, 1, False),
    ],
    "churn_by_segment": [
        ("both", "roofer", "small", 1, 0, 0.0, 0),
        ("both", "roofer", "(unknown)", 1, 1, 1.0, 78),
        ("both", "(unknown)", "(unknown)", 1, 0, 0.0, 0),
        ("trade", "roofer", "(all)", 2, 1, 0.5, 78),
        ("trade", "(unknown)", "(all)", 1, 0, 0.0, 0),
        ("size_band", "(all)", "small", 1, 0, 0.0, 0),
        ("size_band", "(all)", "(unknown)", 2, 1, 0.5, 78),
        ("total", "(all)", "(all)", 3, 1, 1 / 3, 78),
    ],
    "churn_by_branch": [
        (1, "north", 1, 0, 1, 0.0, 0),
        (2, "south", 1, 0, 0, 0.0, 0),
        (9, None, 1, 1, 0, 1.0, 78),
    ],
    "churn_by_product_family": [
        ("tools", "purchase", 1, 0, 0.0, 0.0),
        ("tiles", "purchase", 1, 0, 0.0, 0.0),
        ("(unknown)", "purchase", 1, 1, 1.0, 3.0),
        ("tools", "return", 1, 1, 1.0, 3.0),
    ],
    "repeated_line_report": [(day(95), 2, 0, 1, 50), (day(121), 2, 1, 0, 50)],
    "unmatched_key_report": [
        ("client_relations", 0, 2, 2, 1, 1),
        ("client_accounts", 0, 7, 3, 0, 0),
        ("product_catalog", 1, 1, 1, 1, 0),
        ("branch_directory", 0, 3, 1, 0, 0),
    ],
    "late_feature_corrections": [
        (2, 3, 4, 200, 250, False, day(121)),
        (3, 0, 1, 0, 78, True, day(130)),
    ],
    "client_channel_mix": [
        (1, "phone", 1, 1.0),
        (2, "web", 1, 0.25),
        (3, "web", 1, 1.0),
    ],
    "value_frequencies": [
        ("order_channel", "web", 9, 1),
        ("order_channel", "phone", 1, 2),
        ("client_id", "2", 5, 1),
        ("client_id", "1", 3, 2),
        ("client_id", "3", 3, 2),
        ("client_id", "4", 1, 4),
        ("client_id", "5", 1, 4),
        ("quali_relation", "Agreeable client", 2, 1),
        ("quali_relation", "Demanding client", 2, 1),
        ("quali_relation", "Difficult client", 1, 3),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(name: str) -> list:
        result_df = named_queries()[name](spark, data_dir, **OPTIONS.get(name, {}))
        return RESULT_SELECTORS.get(name, lambda df: df)(result_df).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
