"""DuckDB SQL for the exact queries in :mod:`holdfast.plans.targeting`, with default parameters."""

from holdfast.plans.cadence_sql import CHURN_THRESHOLD_STUDY
from holdfast.plans.evaluation_sql import CONFUSION_BY_RUN, ROC_CURVE_POINTS, RUN_SCORES
from holdfast.plans.features_sql import (
    FEATURE_SNAPSHOT,
    IMPUTED_CADENCE,
    IN_TEST_WINDOW,
    LATEST_PURCHASE,
    LINE_COLUMNS,
    PURCHASES,
    RETAINED_CLIENTS,
    TEST_CUTOFF,
)

SCORED_CLIENT_HISTORY = f"""
SELECT {LINE_COLUMNS}
FROM transaction_lines
WHERE client_id IN (SELECT client_id FROM ({PURCHASES}) WHERE {IN_TEST_WINDOW})
  AND date_order < (SELECT max(date_order) FROM transaction_lines) - 60
"""

CLIENT_POTENTIAL_REVENUE = f"""
WITH history AS (
    SELECT *, max(date_order) OVER () - date_order AS age FROM ({SCORED_CLIENT_HISTORY})
), clients AS (
    SELECT client_id, greatest(1, least(365, max(age)))::INT AS nr_days_client,
           sum(coalesce(sales_net, 0)) FILTER (age <= 365) AS sales_last_year
    FROM history GROUP BY client_id
)
SELECT client_id, nr_days_client, sales_last_year, avg_time_purchase,
       (sales_last_year::DOUBLE / nr_days_client) * (365 / (avg_time_purchase + 1))
           AS potential_revenue
FROM clients JOIN ({IMPUTED_CADENCE}) USING (client_id)
"""

POTENTIAL_REVENUE_HINDSIGHT = f"""
WITH ranked AS (
    SELECT client_id, potential_revenue,
           row_number() OVER (ORDER BY potential_revenue DESC, client_id) - 1 AS place,
           count(*) OVER () AS clients
    FROM ({CLIENT_POTENTIAL_REVENUE}) WHERE potential_revenue IS NOT NULL
), outcomes AS (
    SELECT client_id, sum(sales_net) AS sales, max(sales_net) > 0 AS stayed
    FROM transaction_lines WHERE date_order BETWEEN {TEST_CUTOFF} AND {LATEST_PURCHASE}
    GROUP BY client_id
), deciles AS (
    SELECT (10 * place // clients + 1)::INT AS decile, count(*) AS client_count,
           count(*) FILTER (stayed IS NOT TRUE) AS churned,
           sum(potential_revenue) AS potential_revenue, coalesce(sum(sales), 0) AS realised_sales,
           avg(sales::DOUBLE) FILTER (stayed) AS mean_retained_sales
    FROM ranked LEFT JOIN outcomes USING (client_id) GROUP BY decile
)
SELECT *, (sum(realised_sales) OVER (ORDER BY decile))::DOUBLE
          / nullif(sum(realised_sales) OVER (), 0)::DOUBLE AS captured_share
FROM deciles
"""

RISK_VALUE_TABLE = f"""
SELECT client_id, quali_relation, preds, potential_revenue, preds > 0.2 AS at_risk
FROM ({CLIENT_POTENTIAL_REVENUE})
JOIN (
    SELECT client_id, arg_max(preds, score_date) AS preds
    FROM ({RUN_SCORES}) WHERE score_date <= {TEST_CUTOFF} GROUP BY client_id
) USING (client_id)
LEFT JOIN client_relations USING (client_id)
"""

REVENUE_QUANTILE_BY_RELATIONSHIP = f"""
SELECT quali_relation, count(potential_revenue) AS value_count,
       quantile_cont(potential_revenue, 0.8) AS revenue_p80
FROM ({RISK_VALUE_TABLE})
WHERE quali_relation IS NOT NULL
GROUP BY quali_relation
"""

# Default tier rules. A rule applies at or above its limit if ``upper_band`` is true, else below it.
TIER_RULES = """
(VALUES ('Agreeable client', false, 10000, 25, 'Low Hanging Fruits'),
        ('Agreeable client', true, 10000, 100, 'Prime'),
        ('Demanding client', false, 9500, 100, 'Nice to Have'),
        ('Demanding client', true, 9500, 250, 'Valuable'),
        ('Difficult client', true, 9800, 400, 'High Efforts & Return')
) rules(rating, upper_band, revenue_limit, cost, tier)
"""

TIERED_CLIENTS = f"""
SELECT clients.*, cost AS cost_intervention, coalesce(tier, '') AS client_rank
FROM ({RISK_VALUE_TABLE}) clients
LEFT JOIN {TIER_RULES}
    ON rating = quali_relation AND upper_band = (potential_revenue >= revenue_limit)
"""

CURRENT_POTENTIAL_REVENUE = f"""
SELECT client_id,
       ((sum(sales_net) FILTER (age <= 365))::DOUBLE / greatest(1, least(365, max(age))))
           * (365 / (avg_time_purchase + 1)) AS potential_revenue
FROM (SELECT client_id, avg_time_purchase FROM ({FEATURE_SNAPSHOT}))
JOIN (SELECT *, {LATEST_PURCHASE} - date_order AS age FROM transaction_lines) USING (client_id)
WHERE age >= 0
GROUP BY client_id, avg_time_purchase
"""

# Rows of the two plans that train a model, restricted to the model-independent columns.
TARGETABLE_TEST_CLIENTS, TARGETABLE_CURRENT_CLIENTS = (f"""
    SELECT client_id, quali_relation, tier AS client_rank, cost AS cost_intervention,
           potential_revenue
    FROM ({valuation_sql})
    JOIN client_relations USING (client_id)
    JOIN {TIER_RULES}
        ON rating = quali_relation AND upper_band = (potential_revenue >= revenue_limit)
    """ for valuation_sql in (CLIENT_POTENTIAL_REVENUE, CURRENT_POTENTIAL_REVENUE))

CLIENT_TIERS = f"SELECT * EXCLUDE (preds, at_risk) FROM ({TIERED_CLIENTS})"

QUANTILE_BASED_TIERS = f"""
SELECT tier AS client_rank, revenue_p80 AS revenue_limit, count(*) AS client_count,
       sum(cost)::BIGINT AS total_cost, count(*) FILTER (clients.client_rank <> tier) AS moved_in
FROM ({TIERED_CLIENTS}) clients
JOIN ({REVENUE_QUANTILE_BY_RELATIONSHIP}) USING (quali_relation)
JOIN {TIER_RULES} ON rating = quali_relation AND upper_band = (potential_revenue >= revenue_p80)
GROUP BY tier, revenue_p80
"""

TARGET_EXPECTED_VALUES = f"""
SELECT client_id, client_rank, cost_intervention, preds, potential_revenue,
       0.5::DOUBLE * preds * potential_revenue AS expected_gain,
       expected_gain - cost_intervention / 0.78::DOUBLE AS expected_value,
       expected_value / cost_intervention AS return_per_cost
FROM ({TIERED_CLIENTS})
WHERE cost_intervention IS NOT NULL
"""

RANKED_TARGETS = f"""
SELECT *, (sum(cost_intervention) OVER (ORDER BY priority))::BIGINT AS cost_sum,
       sum(expected_value) OVER (ORDER BY priority) AS expected_value_sum,
       sum(return_per_cost) OVER (ORDER BY priority) AS return_per_cost_sum
FROM (
    SELECT row_number() OVER (ORDER BY return_per_cost DESC, client_id, client_rank) AS priority, *
    FROM ({TARGET_EXPECTED_VALUES})
)
"""

BUDGET_CURVE = f"SELECT * EXCLUDE (preds, potential_revenue, expected_gain) FROM ({RANKED_TARGETS})"

CONTACT_LIST = f"""
SELECT priority, client_id, client_rank, preds, potential_revenue, cost_intervention,
       expected_value, cost_sum
FROM ({RANKED_TARGETS})
WHERE cost_sum < 100000
"""

CONTACT_TIER_MIX = f"""
SELECT client_rank, count(*) AS contacts, sum(cost_intervention)::BIGINT AS spend,
       sum(expected_value) AS expected_value
FROM ({CONTACT_LIST})
GROUP BY client_rank
"""

VALUE_AT_BUDGETS = f"""
SELECT budget, count(priority) AS contacts, coalesce(arg_max(cost_sum, priority), 0) AS spend,
       arg_max(expected_value_sum, priority) AS expected_value_sum
FROM (SELECT unnest([10000, 50000, 100000, 300000, 600000, 1000000])::BIGINT AS budget)
LEFT JOIN ({BUDGET_CURVE}) ON cost_sum < budget
GROUP BY budget
"""

OPTIMAL_BUDGET = f"""
SELECT priority AS contacts, cost_sum AS spend, expected_value_sum AS peak_value
FROM ({BUDGET_CURVE})
QUALIFY expected_value_sum = max(expected_value_sum) OVER ()
"""

CAMPAIGN_SENSITIVITY = f"""
WITH cases AS (
    SELECT *, unnest([0.6, 0.78, 0.9])::DOUBLE AS model_accuracy
    FROM (SELECT *, unnest([0.05, 0.1, 0.25, 0.5])::DOUBLE AS gain_factor FROM ({RANKED_TARGETS}))
)
SELECT gain_factor, model_accuracy,
       coalesce(sum(net) FILTER (cost_sum < 100000), 0) AS value_at_budget,
       count(*) FILTER (cost_sum < 100000 AND net < 0) AS losing_contacts,
       count(*) FILTER (net > 0) AS paying_contacts,
       coalesce(sum(cost_intervention) FILTER (net > 0), 0)::BIGINT AS paying_spend,
       coalesce(sum(net) FILTER (net > 0), 0) AS paying_value
FROM (
    SELECT *, gain_factor * preds * potential_revenue - cost_intervention / model_accuracy AS net
    FROM cases
)
GROUP BY gain_factor, model_accuracy
"""

BRANCH_CONTACT_LISTS = f"""
WITH homes AS (
    SELECT client_id, branch_id
    FROM ({PURCHASES})
    WHERE date_order < {TEST_CUTOFF} AND branch_id IS NOT NULL
    GROUP BY client_id, branch_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, branch_id) = 1
)
SELECT priority, client_id, client_rank, cost_intervention, branch_id,
       row_number() OVER in_branch AS branch_priority,
       (sum(cost_intervention) OVER in_branch)::BIGINT AS branch_cost_sum
FROM ({CONTACT_LIST}) LEFT JOIN homes USING (client_id)
WINDOW in_branch AS (PARTITION BY branch_id ORDER BY priority)
"""

CAMPAIGN_HINDSIGHT = f"""
SELECT client_rank, cost_sum < 100000 AS contacted, count(*) AS client_count,
       count(*) FILTER (churn) AS churned, sum(expected_value) AS expected_value,
       sum(0.5::DOUBLE * churn::INT * potential_revenue - cost_intervention / 0.78::DOUBLE)
           AS hindsight_value
FROM (SELECT *, client_id NOT IN {RETAINED_CLIENTS} AS churn FROM ({RANKED_TARGETS}))
GROUP BY client_rank, contacted
"""

PUBLISH_RESULT_TABLES = f"""
SELECT 'confusion' AS table_name, count(*) AS row_count, 6 AS column_count FROM ({CONFUSION_BY_RUN})
UNION ALL SELECT 'roc', count(*), 6 FROM ({ROC_CURVE_POINTS})
UNION ALL SELECT 'cadence', count(*), 6 FROM ({CHURN_THRESHOLD_STUDY})
UNION ALL SELECT 'budget', count(*), 9 FROM ({BUDGET_CURVE})
"""
