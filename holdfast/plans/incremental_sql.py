"""DuckDB SQL for the queries in :mod:`holdfast.plans.incremental`, with default parameters.

Each statement fully recomputes the result that the corresponding query builds incrementally.
"""

from holdfast.plans.cadence_sql import CLIENT_CADENCE, PURCHASE_DAYS
from holdfast.plans.evaluation_sql import BASE_RATINGS
from holdfast.plans.features_sql import LATEST_PURCHASE
from holdfast.plans.ingest_sql import (
    INGEST_TRANSACTION_FILES,
    REJECTED_TRANSACTION_LINES,
)

CLIENT_ACTIVITY = """
SELECT * FROM transaction_lines
WHERE sales_net <> 0 AND client_id IS NOT NULL AND date_order IS NOT NULL
"""

DAILY_ROLLUP_MERGE = f"""
SELECT client_id, date_order,
       coalesce(sum(sales_net) FILTER (sales_net > 0), 0) AS sales_net,
       coalesce(sum(quantity) FILTER (sales_net > 0 AND NOT isnan(quantity)), 0) AS quantity,
       count(*) FILTER (sales_net > 0) AS nr_orders,
       count(*) FILTER (sales_net < 0) AS return_count,
       max(load_date) AS last_load_date
FROM ({CLIENT_ACTIVITY})
GROUP BY client_id, date_order
"""

RELATIONSHIP_UPSERT = f"""
WITH deciding AS (
    SELECT * FROM relation_updates
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT client_id, quali_relation, changed_at FROM deciding WHERE NOT is_deleted
UNION ALL
SELECT client_id, quali_relation, NULL FROM ({BASE_RATINGS}) ANTI JOIN deciding USING (client_id)
"""

STREAM_FILE_INGEST = f"""
SELECT file_name, count(*) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       coalesce(sum(sales_net), 0) AS sales_net,
       min(date_order) AS first_order, max(date_order) AS last_order
FROM (({INGEST_TRANSACTION_FILES}) UNION ALL BY NAME ({REJECTED_TRANSACTION_LINES}))
GROUP BY file_name
"""

STREAM_CLIENT_STATE = f"""
SELECT client_id, nr_orders, return_count, totals.revenue,
       first_day AS first_purchase, last_day AS last_purchase,
       coalesce(purchase_days, 0) AS purchase_days, cadence
FROM (
    SELECT client_id, sum(nr_orders)::BIGINT AS nr_orders,
           sum(return_count)::BIGINT AS return_count, sum(sales_net) AS revenue
    FROM ({DAILY_ROLLUP_MERGE}) GROUP BY client_id
) totals LEFT JOIN ({CLIENT_CADENCE}) USING (client_id)
"""

STREAM_WINDOW_FEATURES = f"""
SELECT client_id, window_start, window_start + 60 AS window_end,
       coalesce(sum(sales_net) FILTER (sales_net > 0), 0) AS sales_net,
       count(*) FILTER (sales_net > 0) AS nr_orders,
       count(*) FILTER (sales_net < 0) AS return_count,
       return_count / nullif(nr_orders, 0) AS ret_pct
FROM (
    SELECT *, DATE '1970-01-01'
              + 30 * (floor((date_order - DATE '1970-01-01') / 30)::INT - unnest([0, 1]))
                  AS window_start
    FROM ({CLIENT_ACTIVITY})
    WHERE load_date - date_order <= 30
)
GROUP BY client_id, window_start
"""

STREAM_CHURN_ALERTS = f"""
SELECT client_id, date_order AS last_purchase, date_order + 60 AS alert_date,
       lead(date_order) OVER (PARTITION BY client_id ORDER BY date_order) AS won_back_on
FROM ({PURCHASE_DAYS})
QUALIFY (won_back_on IS NULL OR won_back_on > alert_date) AND alert_date <= {LATEST_PURCHASE}
"""

STREAM_RISK_ALERTS = """
SELECT client_id, quali_relation, min(score_date) AS first_alert, max(score_date) AS last_alert,
       count(DISTINCT score_date) AS alert_runs, max(preds) AS peak_preds
FROM score_feed JOIN client_relations USING (client_id)
WHERE NOT isnan(preds) AND preds > 0.2 AND preds <= 1
  AND quali_relation IN ('Agreeable client', 'Demanding client', 'Difficult client')
GROUP BY client_id, quali_relation
"""
