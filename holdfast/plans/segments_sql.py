"""DuckDB SQL for the exact queries in :mod:`holdfast.plans.segments`, with default parameters."""

from holdfast.plans.features_sql import (
    IN_TEST_WINDOW,
    PURCHASES,
    RETAINED_CLIENTS,
    TEST_CUTOFF,
    TRAIN_TEST_SETS,
)

ACTIVE_CLIENTS = f"""
SELECT client_id, sum(sales_net) AS window_sales, client_id NOT IN {RETAINED_CLIENTS} AS churn
FROM ({PURCHASES})
WHERE {IN_TEST_WINDOW}
GROUP BY client_id
"""

CLIENT_PROFILE_TABLE = f"""
WITH purchases AS ({PURCHASES}),
buyers AS (
    SELECT client_id, min(date_order) AS first_purchase, max(date_order) AS last_purchase,
           sum(sales_net) AS revenue, count(DISTINCT product_id) AS product_count
    FROM purchases GROUP BY client_id
), homes AS (
    SELECT client_id, branch_id
    FROM purchases WHERE branch_id IS NOT NULL GROUP BY client_id, branch_id
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, branch_id) = 1
), families AS (
    SELECT client_id, product_family
    FROM purchases JOIN product_catalog USING (product_id)
    WHERE product_family IS NOT NULL GROUP BY client_id, product_family
    QUALIFY row_number() OVER (
        PARTITION BY client_id ORDER BY sum(sales_net) DESC, product_family
    ) = 1
)
SELECT client_id, trade, size_band, branch_id AS main_branch_id, sales_area,
       product_family AS main_family, first_purchase, last_purchase, revenue, product_count,
       last_purchase < {TEST_CUTOFF} AS churn
FROM buyers
LEFT JOIN client_accounts USING (client_id)
LEFT JOIN homes USING (client_id)
LEFT JOIN branch_directory USING (branch_id)
LEFT JOIN families USING (client_id)
"""

CHURN_BY_SEGMENT = f"""
WITH clients AS (
    SELECT coalesce(trade, '(unknown)') AS trade, coalesce(size_band, '(unknown)') AS size_band,
           window_sales, churn
    FROM ({ACTIVE_CLIENTS}) LEFT JOIN client_accounts USING (client_id)
)
SELECT breakdown, trade, size_band, count(*) AS client_count, count(*) FILTER (churn) AS churned,
       avg(churn::INT) AS churn_rate, coalesce(sum(window_sales) FILTER (churn), 0) AS churned_sales
FROM (
    SELECT 'both' AS breakdown, * FROM clients
    UNION ALL SELECT 'trade', trade, '(all)', window_sales, churn FROM clients
    UNION ALL SELECT 'size_band', '(all)', size_band, window_sales, churn FROM clients
    UNION ALL SELECT 'total', '(all)', '(all)', window_sales, churn FROM clients
)
GROUP BY breakdown, trade, size_band
"""

CHURN_BY_BRANCH = f"""
WITH visits AS (
    SELECT client_id, branch_id, sum(sales_net) AS amount
    FROM ({PURCHASES}) WHERE {IN_TEST_WINDOW} AND branch_id IS NOT NULL
    GROUP BY client_id, branch_id
), later_visits AS (
    SELECT DISTINCT client_id, branch_id, true AS came_back
    FROM ({PURCHASES}) WHERE date_order >= {TEST_CUTOFF}
)
SELECT branch_id, sales_area, count(*) AS client_count, count(*) FILTER (churn) AS churned,
       count(*) FILTER (NOT churn AND came_back IS NULL) AS moved, avg(churn::INT) AS churn_rate,
       coalesce(sum(amount) FILTER (churn), 0) AS churned_sales
FROM visits
JOIN ({ACTIVE_CLIENTS}) USING (client_id)
LEFT JOIN later_visits USING (client_id, branch_id)
LEFT JOIN branch_directory USING (branch_id)
GROUP BY branch_id, sales_area
"""

CHURN_BY_PRODUCT_FAMILY = f"""
WITH clients AS ({ACTIVE_CLIENTS})
SELECT coalesce(product_family, '(unknown)') AS product_family,
       CASE WHEN sales_net > 0 THEN 'purchase' ELSE 'return' END AS line_kind,
       count(DISTINCT client_id) AS client_count,
       count(DISTINCT client_id) FILTER (churn) AS churned,
       churned / client_count AS churn_rate,
       churn_rate / (SELECT nullif(avg(churn::INT), 0) FROM clients) AS lift
FROM transaction_lines JOIN clients USING (client_id) LEFT JOIN product_catalog USING (product_id)
WHERE sales_net <> 0 AND {IN_TEST_WINDOW}
GROUP BY 1, 2
"""

CLUSTER_FEATURES_SQL = f"""
SELECT client_id, ln(1 + sales_net) AS log_sales, perc_sales_net AS recent_share,
       coalesce(ln(1 + avg_time_purchase), 0) AS log_cadence, least(ret_pct_now, 1) AS return_rate,
       family_count, churn
FROM ({TRAIN_TEST_SETS})
JOIN (
    SELECT client_id, count(DISTINCT product_family)::INT AS family_count
    FROM ({PURCHASES}) LEFT JOIN product_catalog USING (product_id)
    WHERE {IN_TEST_WINDOW}
    GROUP BY client_id
) USING (client_id)
WHERE split = 'test'
"""
