"""DuckDB reference SQL for :mod:`holdfast.plans.evaluation`, using default parameters."""

from holdfast.plans.features_sql import LATEST_PURCHASE, PURCHASES

RUN_SCORES = """
SELECT score_date, client_id, max(preds) AS preds
FROM score_feed
WHERE NOT isnan(preds) AND preds BETWEEN 0 AND 1
GROUP BY score_date, client_id
"""

SCORE_OUTCOMES = f"""
SELECT *, NOT EXISTS (
           SELECT 1 FROM ({PURCHASES}) p
           WHERE p.client_id = s.client_id AND date_order BETWEEN score_date AND score_date + 60
       ) AS churn
FROM ({RUN_SCORES}) s
WHERE score_date + 60 <= {LATEST_PURCHASE}
"""

CONFUSION_COLUMNS = """
count(*) FILTER (NOT churn AND NOT flagged) AS tn,
count(*) FILTER (NOT churn AND flagged) AS fp,
count(*) FILTER (churn AND NOT flagged) AS fn,
count(*) FILTER (churn AND flagged) AS tp,
list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy
"""

AT_RISK_CLIENTS = f"""
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY score_date DESC) AS age FROM ({RUN_SCORES}))
SELECT client_id, latest.score_date, latest.preds, previous.preds AS previous_preds,
       previous.preds IS NULL OR previous.preds <= 0.2 AS newly_at_risk
FROM (SELECT * FROM ranked WHERE age = 1 AND preds > 0.2) latest
LEFT JOIN (SELECT * FROM ranked WHERE age = 2) previous USING (client_id)
"""

CONFUSION_BY_RUN = f"""
SELECT score_date, {CONFUSION_COLUMNS}
FROM (SELECT *, preds > 0.2 AS flagged FROM ({SCORE_OUTCOMES}))
GROUP BY score_date
"""

ROC_CURVE_POINTS = f"""
WITH cases AS (
    SELECT * FROM ({SCORE_OUTCOMES}) QUALIFY score_date = max(score_date) OVER ()
), candidates AS (
    SELECT DISTINCT preds,
           count(*) FILTER (NOT churn) OVER (ORDER BY preds DESC) AS fp,
           count(*) FILTER (churn) OVER (ORDER BY preds DESC) AS tp
    FROM cases
), corners AS (
    SELECT * FROM candidates
    WINDOW w AS (ORDER BY preds DESC)
    QUALIFY coalesce(fp - lag(fp) OVER w <> lead(fp) OVER w - fp
                     OR tp - lag(tp) OVER w <> lead(tp) OVER w - tp, true)
), points AS (
    SELECT row_number() OVER (ORDER BY preds DESC) AS point_no, preds AS threshold, fp, tp
    FROM corners
    UNION ALL SELECT 0, NULL, 0, 0
)
SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr FROM points
"""

AUROC_BY_RUN = f"""
SELECT score_date, count(*) FILTER (churn) AS churners, count(*) FILTER (NOT churn) AS non_churners,
       (sum(mid_rank) FILTER (churn) - churners * (churners + 1) / 2)
           / nullif(churners * non_churners, 0) AS auroc
FROM (
    SELECT *, rank() OVER (PARTITION BY score_date ORDER BY preds)
              + (count(*) OVER (PARTITION BY score_date, preds) - 1) / 2 AS mid_rank
    FROM ({SCORE_OUTCOMES})
)
GROUP BY score_date
"""

SCORE_QUALITY_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, count({metric}) AS run_count, avg({metric}) AS mean,
           stddev_pop({metric}) AS std_dev, min({metric}) AS min_value, max({metric}) AS max_value
    FROM ({per_run_sql})
    """
    for metric, per_run_sql in {
        "balanced_accuracy": CONFUSION_BY_RUN,
        "auroc": AUROC_BY_RUN,
    }.items()
)

SCORE_THRESHOLD_SWEEP = f"""
WITH cases AS (
    SELECT *, unnest(generate_series(1, 99))::INT AS threshold_pct
    FROM (SELECT preds, churn FROM ({SCORE_OUTCOMES}) UNION ALL SELECT NULL, NULL)
), matrices AS (
    SELECT threshold_pct, {CONFUSION_COLUMNS}
    FROM (SELECT *, preds > threshold_pct / 100 AS flagged FROM cases)
    GROUP BY threshold_pct
)
SELECT *, balanced_accuracy IS NOT NULL
          AND row_number() OVER (ORDER BY round(balanced_accuracy, 14) DESC, threshold_pct) = 1
              AS is_best
FROM matrices
"""

SCORE_LIFT_DECILES = f"""
WITH placed AS (
    SELECT *, (10 * (row_number() OVER (run ORDER BY preds DESC, client_id) - 1)
               // count(*) OVER run + 1)::INT AS decile,
           avg(churn::INT) OVER run AS run_rate, sum(churn::INT) OVER run AS run_churners
    FROM ({SCORE_OUTCOMES})
    WINDOW run AS (PARTITION BY score_date)
)
SELECT score_date, decile, count(*) AS client_count, avg(preds) AS mean_preds,
       avg(churn::INT) AS churn_rate,
       churn_rate / nullif(max(run_rate), 0) AS lift,
       sum(sum(churn::INT)) OVER (PARTITION BY score_date ORDER BY decile)
           / nullif(max(run_churners), 0) AS captured_share
FROM placed
GROUP BY score_date, decile
"""

BASE_RATINGS = """
SELECT client_id, min(quali_relation) AS quali_relation
FROM client_relations WHERE client_id IS NOT NULL GROUP BY client_id
"""

RELATIONSHIP_AS_OF_SCORES = f"""
SELECT s.score_date, s.client_id, s.preds,
       CASE WHEN e.is_deleted THEN NULL WHEN NOT e.is_deleted THEN e.quali_relation
            ELSE b.quali_relation END AS quali_relation,
       CASE WHEN e.is_deleted THEN 'withdrawn' WHEN NOT e.is_deleted THEN 'edit'
            WHEN b.client_id IS NOT NULL THEN 'base' ELSE 'none' END AS origin
FROM ({RUN_SCORES}) s
LEFT JOIN relation_updates e ON e.client_id = s.client_id AND e.changed_at < s.score_date::TIMESTAMP
LEFT JOIN ({BASE_RATINGS}) b ON b.client_id = s.client_id
QUALIFY row_number() OVER (
    PARTITION BY s.score_date, s.client_id ORDER BY e.changed_at DESC, e.update_id DESC
) = 1
"""
