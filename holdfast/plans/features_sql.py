"""DuckDB SQL for the queries in :mod:`holdfast.plans.features`, with default parameters."""

LINE_COLUMNS = "date_order, date_invoice, product_id, client_id, sales_net, quantity, order_channel, branch_id"

PURCHASES = """
SELECT * REPLACE (CASE WHEN isnan(quantity) THEN 0 ELSE coalesce(quantity, 0) END AS quantity)
FROM transaction_lines
WHERE sales_net > 0 AND client_id IS NOT NULL AND date_order IS NOT NULL
"""

LATEST_PURCHASE = f"(SELECT max(date_order) FROM ({PURCHASES}))"
TEST_CUTOFF = f"({LATEST_PURCHASE} - 60)"
IN_TEST_WINDOW = f"(date_order >= {TEST_CUTOFF} - 60 AND date_order < {TEST_CUTOFF})"
RETAINED_CLIENTS = (
    f"(SELECT client_id FROM ({PURCHASES}) WHERE date_order >= {TEST_CUTOFF})"
)

PURCHASE_TOTALS = """
sum(sales_net) AS sales_net,
sum(quantity) AS quantity,
count(*) FILTER (order_channel = 'counter') AS channel_counter,
count(*) FILTER (order_channel = 'phone') AS channel_phone,
count(*) FILTER (order_channel = 'web') AS channel_web,
count(*) FILTER (order_channel = 'rep') AS channel_rep,
count(*) FILTER (order_channel = 'edi') AS channel_edi,
count(*) AS nr_orders
"""

PURCHASE_LINES = f"SELECT {LINE_COLUMNS} FROM transaction_lines WHERE sales_net > 0"

RETURN_LINES = f"SELECT {LINE_COLUMNS} FROM transaction_lines WHERE sales_net < 0"

BEFORE_CUTOFF = (
    f"SELECT {LINE_COLUMNS} FROM transaction_lines WHERE date_order < {TEST_CUTOFF}"
)

TIME_WINDOW = f"SELECT {LINE_COLUMNS} FROM transaction_lines WHERE {IN_TEST_WINDOW}"

CHANNEL_INDICATORS = """
SELECT client_id, date_order, sales_net, quantity,
       (order_channel IS NOT DISTINCT FROM 'counter')::BIGINT AS channel_counter,
       (order_channel IS NOT DISTINCT FROM 'phone')::BIGINT AS channel_phone,
       (order_channel IS NOT DISTINCT FROM 'web')::BIGINT AS channel_web,
       (order_channel IS NOT DISTINCT FROM 'rep')::BIGINT AS channel_rep,
       (order_channel IS NOT DISTINCT FROM 'edi')::BIGINT AS channel_edi,
       1::BIGINT AS nr_orders
FROM transaction_lines
WHERE sales_net > 0
"""

CLIENT_UNIVERSE = (
    "SELECT DISTINCT client_id FROM transaction_lines WHERE client_id IS NOT NULL"
)

SPLIT_DATES = f"""
SELECT day - 180 AS train_window_start, day - 120 AS train_cutoff, day - 60 AS test_cutoff,
       day AS last_purchase_date
FROM (SELECT {LATEST_PURCHASE} AS day)
"""

DAILY_CLIENT_ROLLUP = f"""
SELECT client_id, date_order, {PURCHASE_TOTALS} FROM ({PURCHASES}) GROUP BY client_id, date_order
"""

WINDOW_TOTALS = f"""
SELECT client_id, {PURCHASE_TOTALS} FROM ({PURCHASES}) WHERE {IN_TEST_WINDOW} GROUP BY client_id
"""

HISTORY_TOTALS = f"""
SELECT client_id, sum(sales_net) AS sales_net, sum(quantity) AS quantity, count(*) AS nr_orders
FROM ({PURCHASES})
WHERE date_order < {TEST_CUTOFF}
GROUP BY client_id
"""

CLIENT_CHANNEL_MIX = f"""
SELECT client_id, order_channel, count(*) AS nr_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS order_share
FROM ({PURCHASES})
WHERE {IN_TEST_WINDOW}
GROUP BY client_id, order_channel
QUALIFY order_channel IS NOT NULL
"""

RECENT_HISTORY_SHARES = f"""
SELECT client_id, w.sales_net, w.quantity, w.nr_orders,
       h.sales_net AS history_sales_net, h.quantity AS history_quantity,
       h.nr_orders AS history_nr_orders,
       w.sales_net::DOUBLE / h.sales_net::DOUBLE AS perc_sales_net,
       w.quantity / nullif(h.quantity, 0) AS perc_quantity,
       w.nr_orders / h.nr_orders AS perc_nr_orders
FROM ({WINDOW_TOTALS}) w JOIN ({HISTORY_TOTALS}) h USING (client_id)
"""

IMPUTED_CADENCE = f"""
WITH gaps AS (
    SELECT *, date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order) AS gap
    FROM (SELECT DISTINCT client_id, date_order FROM ({PURCHASES}) WHERE date_order < {TEST_CUTOFF})
), cadences AS (
    SELECT client_id, count(*) AS purchase_days, floor(avg(gap))::INT AS cadence
    FROM gaps GROUP BY client_id
)
SELECT *, coalesce(cadence, (SELECT avg(cadence) FROM cadences)) AS avg_time_purchase
FROM cadences
WHERE client_id IN (SELECT client_id FROM gaps WHERE {IN_TEST_WINDOW})
"""

CLIENT_RETURN_STATS = f"""
SELECT client_id,
       count(*) FILTER (sales_net < 0) AS return_count,
       return_count / nullif(count(*) FILTER (sales_net > 0), 0) AS ret_pct,
       count(*) FILTER (sales_net < 0 AND recent) AS return_count_now,
       return_count_now / nullif(count(*) FILTER (sales_net > 0 AND recent), 0) AS ret_pct_now
FROM (SELECT *, {IN_TEST_WINDOW} AS recent FROM transaction_lines)
WHERE client_id IS NOT NULL AND sales_net <> 0 AND date_order < {TEST_CUTOFF}
GROUP BY client_id
"""

CHURN_LABELS = f"""
SELECT client_id,
       client_id NOT IN (SELECT client_id FROM ({PURCHASES}) WHERE {IN_TEST_WINDOW}) AS train_churn,
       client_id NOT IN {RETAINED_CLIENTS} AS test_churn
FROM ({CLIENT_UNIVERSE})
"""

# Computes features for each ``cutoff`` in ``cutoffs``, a CTE that the outer query must define.
FEATURES_AT_CUTOFFS = f"""
WITH bought AS (
    SELECT cutoff, p.* FROM cutoffs JOIN ({PURCHASES}) p ON date_order < cutoff
), recent AS (
    SELECT cutoff, client_id, {PURCHASE_TOTALS}
    FROM bought WHERE date_order >= cutoff - 60 GROUP BY cutoff, client_id
), history AS (
    SELECT cutoff, client_id, {PURCHASE_TOTALS} FROM bought GROUP BY cutoff, client_id
), gaps AS (
    SELECT *, date_order
              - lag(date_order) OVER (PARTITION BY cutoff, client_id ORDER BY date_order) AS gap
    FROM (SELECT DISTINCT cutoff, client_id, date_order FROM bought)
), cadences AS (
    SELECT cutoff, client_id, floor(avg(gap)) AS cadence FROM gaps GROUP BY cutoff, client_id
), fills AS (
    SELECT cutoff, avg(cadence) AS mean_cadence FROM cadences GROUP BY cutoff
), returned AS (
    SELECT cutoff, client_id, count(*) AS ever,
           count(*) FILTER (date_order >= cutoff - 60) AS lately
    FROM cutoffs JOIN transaction_lines ON date_order < cutoff
    WHERE sales_net < 0
    GROUP BY cutoff, client_id
)
SELECT client_id, cutoff, recent.sales_net, recent.quantity,
       recent.channel_counter, recent.channel_phone, recent.channel_web, recent.channel_rep,
       recent.channel_edi,
       recent.sales_net::DOUBLE / history.sales_net::DOUBLE AS perc_sales_net,
       recent.quantity / nullif(history.quantity, 0) AS perc_quantity,
       recent.nr_orders / history.nr_orders AS perc_nr_orders,
       coalesce(cadence, mean_cadence) AS avg_time_purchase,
       coalesce(ever, 0) AS return_count,
       coalesce(ever, 0) / history.nr_orders AS ret_pct,
       coalesce(lately, 0) AS return_count_now,
       coalesce(lately, 0) / recent.nr_orders AS ret_pct_now
FROM recent
JOIN history USING (cutoff, client_id)
JOIN cadences USING (cutoff, client_id)
JOIN fills USING (cutoff)
LEFT JOIN returned USING (cutoff, client_id)
"""

FEATURE_SNAPSHOT = f"""
WITH cutoffs AS (SELECT {LATEST_PURCHASE} + 1 AS cutoff) SELECT * FROM ({FEATURES_AT_CUTOFFS})
"""

MONTHLY_FEATURE_BACKFILL = f"""
WITH cutoffs AS (
    SELECT day::DATE AS cutoff
    FROM (
        SELECT unnest(generate_series(min(date_order) + 1, max(date_order) + 1, INTERVAL 1 DAY))
        FROM ({PURCHASES})
    ) calendar(day)
    WHERE dayofmonth(day) = 1
)
SELECT cutoff, * EXCLUDE (cutoff) FROM ({FEATURES_AT_CUTOFFS})
"""

FOLD_DATES = f"""
WITH RECURSIVE days AS (SELECT DISTINCT date_order FROM ({PURCHASES})),
folds(fold, last_purchase) AS (
    SELECT 0, max(date_order) FROM days
    UNION ALL
    SELECT fold + 1, (SELECT max(date_order) FROM days WHERE date_order < last_purchase - 60)
    FROM folds WHERE fold < 4
)
SELECT fold, 'test' AS split, last_purchase, last_purchase - 60 AS cutoff,
       last_purchase AS last_label_day
FROM folds
UNION ALL
SELECT fold, 'train', last_purchase, last_purchase - 120, last_purchase - 61 FROM folds
"""

LABELLED_AT_CUTOFFS = f"""
SELECT fold, split, features.*,
       NOT EXISTS (
           SELECT 1 FROM ({PURCHASES}) p
           WHERE p.client_id = features.client_id
             AND p.date_order BETWEEN cutoffs.cutoff AND last_label_day
       ) AS churn
FROM ({FEATURES_AT_CUTOFFS}) features JOIN cutoffs ON features.cutoff = cutoffs.cutoff
"""

ROLLING_FOLD_SETS = f"WITH cutoffs AS ({FOLD_DATES}) {LABELLED_AT_CUTOFFS}"

TRAIN_TEST_SETS = f"""
WITH cutoffs AS (SELECT * FROM ({FOLD_DATES}) WHERE fold = 0)
SELECT * EXCLUDE (fold) FROM ({LABELLED_AT_CUTOFFS})
"""

FOLD_SUMMARY = f"""
SELECT fold, split, last_purchase AS last_purchase_date, cutoff, count(*) AS client_count,
       count(*) FILTER (churn) AS churned, avg(churn::INT) AS churn_rate
FROM ({ROLLING_FOLD_SETS}) JOIN ({FOLD_DATES}) USING (fold, split, cutoff)
GROUP BY fold, split, last_purchase, cutoff
"""

FEATURE_DRIFT = f"""
WITH sets AS (
    SELECT * FROM ({TRAIN_TEST_SETS}) UNION ALL BY NAME SELECT 'none' AS split
), cells AS (
    SELECT * FROM (
        SELECT split, COLUMNS(* EXCLUDE (split, client_id, cutoff, churn))::DOUBLE FROM sets
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (split))))
), shares AS (
    SELECT *,
           count(x) FILTER (split = 'train') OVER up_to
               / nullif(count(x) FILTER (split = 'train') OVER whole, 0) AS train_share,
           count(x) FILTER (split = 'test') OVER up_to
               / nullif(count(x) FILTER (split = 'test') OVER whole, 0) AS test_share
    FROM cells
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature,
       count(x) FILTER (split = 'train') AS train_count,
       count(x) FILTER (split = 'test') AS test_count,
       avg(x) FILTER (split = 'train') AS train_mean,
       avg(x) FILTER (split = 'test') AS test_mean,
       max(abs(train_share - test_share)) AS max_cdf_gap
FROM shares
GROUP BY feature
"""

LATE_FEATURE_CORRECTIONS = f"""
SELECT client_id,
       count(*) FILTER (known) AS known_orders,
       count(*) AS final_orders,
       coalesce(sum(sales_net) FILTER (known), 0) AS known_sales_net,
       sum(sales_net) AS final_sales_net,
       NOT bool_or(known) AS was_missing,
       max(load_date) AS settled_on
FROM (SELECT *, load_date <= {TEST_CUTOFF} AS known FROM ({PURCHASES}) WHERE {IN_TEST_WINDOW})
GROUP BY client_id
HAVING NOT bool_and(known)
"""
