"""Clean the churn score feed and label scores with observed outcomes.

A *run* is one ``score_date``. NaN and values outside [0, 1] are invalid. If a client appears more
than once in a run, its highest score is used.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS, SCORE_THRESHOLD
from holdfast.functions.constants import typed_literal
from holdfast.functions.days import day_literal, period_number, add_days
from holdfast.operators.folds import get_latest_purchase_date
from holdfast.operators.lines import filter_client_purchases, filter_time_window
from holdfast.operators.metrics import is_at_risk


def filter_valid_scores(feed: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1] and a non-null client ID and score date."""
    return feed.filter(
        "preds BETWEEN 0 AND 1 AND client_id IS NOT NULL AND score_date IS NOT NULL"
    )


def get_run_dates(feed: DataFrame) -> list[date]:
    """Return run dates with valid scores, oldest first. Collects at most one row per day."""
    runs = filter_valid_scores(feed).select("score_date").distinct().collect()
    return sorted(row.score_date for row in runs)


def latest_scores_as_of(feed: DataFrame, as_of: date) -> DataFrame:
    """Return each client's latest score on or before ``as_of``."""
    return (
        filter_valid_scores(feed)
        .filter(F.col("score_date") <= day_literal(as_of))
        .groupBy("client_id")
        .agg(F.expr("max(struct(score_date, preds)).preds AS preds"))
    )


def at_risk_clients(feed: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Return the latest run's at-risk clients, marking those not flagged in the previous run."""
    previous_run, latest_run = (
        F.lit(day).cast("date") for day in [None, None, *get_run_dates(feed)][-2:]
    )
    run_date = F.col("score_date")
    score = F.col("preds")
    was_at_risk = is_at_risk(threshold, "previous_preds").eqNullSafe(True)
    return (
        filter_valid_scores(feed)
        .filter(run_date.isin(previous_run, latest_run))
        .groupBy("client_id")
        .agg(
            latest_run.alias("score_date"),
            F.max(F.when(run_date == latest_run, score)).alias("preds"),
            F.max(F.when(run_date == previous_run, score)).alias("previous_preds"),
        )
        .filter(is_at_risk(threshold))
        .withColumn("newly_at_risk", ~was_at_risk)
    )


def scores_with_outcomes(
    feed: DataFrame,
    lines: DataFrame,
    horizon: int = HORIZON_DAYS,
    latest_only: bool = False,
) -> DataFrame:
    """Return ``score_date``, ``client_id``, ``preds`` and ``churn`` for runs with known outcomes.

    A client churns if it makes no purchase from the run date through ``horizon`` days later,
    inclusive. A run's outcomes are known once the sales data reaches that last day.
    """
    latest_purchase_date = get_latest_purchase_date(lines)
    run_dates = [
        day
        for day in get_run_dates(feed)
        if day <= add_days(latest_purchase_date, -horizon)
    ]
    run_dates = run_dates[-1:] if latest_only else run_dates
    scores = filter_valid_scores(feed).select("score_date", "client_id", "preds")
    if not run_dates:
        return scores.limit(0).withColumn("churn", F.lit(False))

    # Assign each purchase only to the latest run on or before it. A running minimum from newest to
    # oldest run then finds the client's next purchase for every run, even if horizons overlap.
    preceding_run = typed_literal(run_dates, "array<date>")[
        period_number("date_order", run_dates[1:])
    ]
    purchases = filter_time_window(
        filter_client_purchases(lines),
        run_dates[0],
        add_days(run_dates[-1], horizon + 1),
    ).select(preceding_run.alias("score_date"), "client_id", "date_order")
    newest_first = Window.partitionBy("client_id").orderBy(F.desc("score_date"))
    days_to_next_purchase = F.datediff(
        F.min("first_purchase").over(newest_first), "score_date"
    )
    return (
        scores.filter(F.col("score_date").between(run_dates[0], run_dates[-1]))
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("score_date", "client_id")
        .agg(F.max("preds").alias("preds"), F.min("date_order").alias("first_purchase"))
        .withColumn("churn", F.coalesce(days_to_next_purchase > horizon, F.lit(True)))
        .filter("preds IS NOT NULL")
        .drop("first_purchase")
    )
