"""DuckDB reference SQL for :mod:`holdfast.plans.cadence`, using default parameters."""

from holdfast.plans.features_sql import LATEST_PURCHASE, PURCHASES, TEST_CUTOFF

PURCHASE_DAYS = f"SELECT DISTINCT client_id, date_order FROM ({PURCHASES})"

PURCHASE_GAPS = f"""
SELECT *, (date_order - lag(date_order) OVER (PARTITION BY client_id ORDER BY date_order))::INT
              AS gap_days
FROM ({PURCHASE_DAYS})
"""

CLIENT_CADENCE = f"""
SELECT client_id, first_day, last_day, coalesce(days, 0) AS purchase_days, revenue, cadence
FROM (
    SELECT client_id, sum(sales_net) AS revenue
    FROM transaction_lines WHERE sales_net > 0 AND client_id IS NOT NULL GROUP BY client_id
) LEFT JOIN (
    SELECT client_id, min(date_order) AS first_day, max(date_order) AS last_day, count(*) AS days,
           floor(avg(gap_days))::INT AS cadence
    FROM ({PURCHASE_GAPS}) GROUP BY client_id
) USING (client_id)
"""

POOLED_GAP_SUMMARY = f"""
SELECT count(*) AS buyers,
       count(*) FILTER (purchase_days < 2) AS one_time_buyers,
       avg((purchase_days < 2)::INT) AS one_time_share,
       (SELECT count(gap_days) FROM ({PURCHASE_GAPS})) AS gap_count,
       (SELECT avg(gap_days) FROM ({PURCHASE_GAPS})) AS mean_gap_days
FROM ({CLIENT_CADENCE})
"""

SLOW_CLIENTS = f"""
SELECT client_id, cadence, purchase_days FROM ({CLIENT_CADENCE}) WHERE cadence > 60
"""

CADENCE_HISTOGRAM = f"""
WITH buyers AS (
    SELECT cadence FROM ({CLIENT_CADENCE}) WHERE cadence IS NOT NULL
), span AS (
    SELECT CASE WHEN min(cadence) = max(cadence) THEN 0.5 ELSE 0 END AS padding,
           min(cadence) - padding AS low, max(cadence) + padding AS high
    FROM buyers HAVING count(*) > 0
), bins AS (
    SELECT bin_no, low + (bin_no - 1) * (high - low) * 0.01 AS lower_edge,
           low + bin_no * (high - low) * 0.01 AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS bin_no FROM span)
)
SELECT bin_no, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
       (SELECT count(*) FROM buyers
        WHERE cadence >= bins.lower_edge AND (cadence < bins.upper_edge OR bin_no = 100))
           AS client_count
FROM bins
"""

CLIENT_REVENUE_CADENCE = f"""
SELECT client_id, revenue, coalesce(cadence, max(cadence) OVER ()) AS cadence,
       purchase_days < 2 AS one_time
FROM ({CLIENT_CADENCE})
"""

CHURN_THRESHOLD_STUDY = f"""
SELECT cadence, client_count,
       sum(client_count) OVER (ORDER BY cadence) / sum(client_count) OVER () AS client_share_cum,
       revenue,
       sum(revenue) OVER (ORDER BY cadence) AS revenue_cum,
       revenue_cum::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS revenue_share_cum
FROM (
    SELECT cadence, count(*) FILTER (NOT one_time) AS client_count, sum(revenue) AS revenue
    FROM ({CLIENT_REVENUE_CADENCE}) WHERE cadence IS NOT NULL GROUP BY cadence
)
"""

THRESHOLD_IMPACT = " UNION ALL ".join(f"""
    SELECT {days} AS threshold_days,
           avg((cadence <= {days})::INT) FILTER (NOT one_time) AS client_share_within,
           1 - client_share_within AS client_share_beyond,
           client_share_beyond * count(*) AS clients_beyond,
           sum(CASE WHEN cadence > {days} THEN revenue WHEN cadence <= {days} THEN 0 END)
               AS revenue_beyond,
           revenue_beyond::DOUBLE / sum(revenue)::DOUBLE AS revenue_share_beyond
    FROM ({CLIENT_REVENUE_CADENCE})
    """ for days in (30, 60, 90, 120))

CHURN_DEFINITION_AGREEMENT = f"""
WITH clients AS (
    SELECT CASE WHEN purchase_days = 1 THEN 'one_time' WHEN cadence > 60 THEN 'slow'
                ELSE 'regular' END AS cadence_class,
           last_day < {TEST_CUTOFF} AS churn, amount
    FROM ({CLIENT_CADENCE})
    JOIN (SELECT client_id, sum(sales_net) AS amount FROM ({PURCHASES}) GROUP BY client_id)
        USING (client_id)
), cells AS (
    SELECT cadence_class, unnest([false, true]) AS churn
    FROM (SELECT unnest(['one_time', 'slow', 'regular']) AS cadence_class)
)
SELECT cadence_class, churn, count(amount) AS client_count, coalesce(sum(amount), 0) AS revenue
FROM cells LEFT JOIN clients USING (cadence_class, churn)
GROUP BY cadence_class, churn
"""

CLIENT_ACTIVITY_SPELLS = f"""
WITH numbered AS (
    SELECT client_id, date_order,
           sum((gap_days IS NULL OR gap_days > 60)::INT)
               OVER (PARTITION BY client_id ORDER BY date_order)::INT AS spell_no
    FROM ({PURCHASE_GAPS})
), spells AS (
    SELECT client_id, spell_no, min(date_order) AS first_day, max(date_order) AS last_day,
           count(DISTINCT date_order) AS purchase_days, sum(sales_net) AS revenue
    FROM numbered JOIN ({PURCHASES}) USING (client_id, date_order)
    GROUP BY client_id, spell_no
)
SELECT *, CASE WHEN spell_no < max(spell_no) OVER (PARTITION BY client_id) THEN 'won_back'
               WHEN {LATEST_PURCHASE} - last_day >= 60 THEN 'churned'
               ELSE 'active' END AS outcome
FROM spells
"""

DAILY_CLIENT_MOVEMENTS = f"""
WITH days AS ({PURCHASE_DAYS}),
calendar AS (
    SELECT unnest(generate_series(min(date_order), max(date_order), INTERVAL 1 DAY))::DATE AS day
    FROM days
), active AS (
    SELECT DISTINCT client_id, date_order + unnest(range(60))::INT AS day FROM days
), changes AS (
    SELECT day, client_id, today, yesterday, day = min(day) OVER (PARTITION BY client_id) AS is_new
    FROM (SELECT client_id, day, true AS today FROM active)
    FULL JOIN (SELECT client_id, day + 1 AS day, true AS yesterday FROM active)
        USING (client_id, day)
)
SELECT day AS calendar_day,
       count(today) AS active_clients,
       count(*) FILTER (is_new) AS new_clients,
       count(*) FILTER (today AND yesterday IS NULL AND NOT is_new) AS won_back_clients,
       count(*) FILTER (yesterday AND today IS NULL) AS lapsed_clients
FROM calendar LEFT JOIN changes USING (day)
GROUP BY day
"""

REVENUE_BRIDGE = f"""
WITH clients AS (
    SELECT max(age) AS tenure,
           coalesce(sum(sales_net) FILTER (age BETWEEN 60 AND 119), 0) AS earlier,
           coalesce(sum(sales_net) FILTER (age < 60), 0) AS later
    FROM (SELECT *, {LATEST_PURCHASE} - date_order AS age FROM ({PURCHASES}))
    GROUP BY client_id
    HAVING min(age) < 120
)
SELECT CASE WHEN tenure < 60 THEN 'new' WHEN earlier = 0 THEN 'won_back'
            WHEN later = 0 THEN 'churned' WHEN later > earlier THEN 'expanded'
            WHEN later < earlier THEN 'contracted' ELSE 'steady' END AS movement,
       count(*) AS client_count, sum(earlier) AS previous_sales, sum(later) AS current_sales,
       current_sales - previous_sales AS sales_change
FROM clients
GROUP BY movement
"""

COHORT_RETENTION = f"""
WITH months AS (
    SELECT *, min(month) OVER (PARTITION BY client_id) AS cohort_month
    FROM (
        SELECT DISTINCT client_id, date_trunc('month', date_order)::DATE AS month FROM ({PURCHASES})
    )
), grid AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, {LATEST_PURCHASE})))::INT
               AS months_since
    FROM months GROUP BY cohort_month
), buyers AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           count(*) AS clients
    FROM months GROUP BY cohort_month, month
)
SELECT cohort_month, months_since, cohort_size, coalesce(clients, 0) AS buying_clients,
       buying_clients / cohort_size AS retention
FROM grid LEFT JOIN buyers USING (cohort_month, months_since)
"""

REPURCHASE_SURVIVAL = f"""
WITH waits AS (
    SELECT lead(date_order) OVER (PARTITION BY client_id ORDER BY date_order) AS next_day,
           (coalesce(next_day, {LATEST_PURCHASE}) - date_order)::INT AS length
    FROM ({PURCHASE_DAYS})
), steps AS (
    SELECT wait_days, (SELECT count(*) FROM waits WHERE length >= wait_days) AS at_risk, repurchases
    FROM (
        SELECT length AS wait_days, count(*) AS repurchases
        FROM waits WHERE next_day IS NOT NULL GROUP BY length
    )
)
SELECT *, product(1 - repurchases / at_risk) OVER (ORDER BY wait_days) AS survival FROM steps
"""
