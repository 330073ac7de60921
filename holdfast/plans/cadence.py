"""Queries on purchase frequency and client inactivity, used to choose the churn definition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import HORIZON_DAYS
from holdfast.jobs.studies import analyze_churn_threshold
from holdfast.operators import cadence, lifecycle
from holdfast.operators import lines as line_filters
from holdfast.operators.folds import build_latest_fold
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import resolve_results_folder


def churn_threshold_study(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = HORIZON_DAYS,
    output: str | None = None
) -> DataFrame:
    """Write the churn threshold analysis and return its cumulative client and revenue curves."""
    lines = DataFolder(spark, data_dir, output).lines()
    return analyze_churn_threshold(
        lines, resolve_results_folder(spark, output), threshold
    )["cadence_curves"]


def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's distinct purchase dates."""
    return line_filters.purchase_days(DataFolder(spark, data_dir).lines())


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's purchase dates with the number of days since the previous one."""
    return cadence.purchase_gaps(DataFolder(spark, data_dir).lines())


def client_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's first and last purchase dates, revenue and cadence."""
    return cadence.client_cadence(DataFolder(spark, data_dir).lines())


def pooled_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean time between purchases, and the share of one-time buyers."""
    return cadence.gap_summary(client_cadence(spark, data_dir))


def slow_clients(
    spark: SparkSession, data_dir: str, *, threshold: int = HORIZON_DAYS
) -> DataFrame:
    """List clients whose mean time between purchases exceeds the threshold."""
    return cadence.slow_clients(client_cadence(spark, data_dir), threshold)


def cadence_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Build an equal-width histogram of repeat buyers' cadences."""
    return cadence.cadence_histogram(client_cadence(spark, data_dir), bins)


def client_revenue_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's revenue and cadence, imputing the maximum cadence for one-time buyers."""
    return cadence.revenue_with_cadence(client_cadence(spark, data_dir))


def threshold_impact(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = (30, 60, 90, 120)
) -> DataFrame:
    """Report the client count and revenue above each candidate churn threshold."""
    return cadence.threshold_impact(client_cadence(spark, data_dir), thresholds)


def churn_definition_agreement(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Cross-tabulate two churn definitions: slow cadence, and no purchase in the final window."""
    return cadence.compare_churn_definitions(
        DataFolder(spark, data_dir).lines(), horizon
    )


def client_activity_spells(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Sessionize each client's purchases into activity spells and label each spell's outcome."""
    return lifecycle.build_activity_spells(DataFolder(spark, data_dir).lines(), horizon)


def daily_client_movements(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Count active, new, lapsed and reactivated clients per day."""
    return lifecycle.daily_active_client_changes(
        DataFolder(spark, data_dir).lines(), horizon
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Split the change in sales between the last two windows into churn, growth and new clients."""
    lines = DataFolder(spark, data_dir).lines()
    return lifecycle.revenue_bridge(lines, build_latest_fold(lines, horizon).current)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return lifecycle.cohort_retention(DataFolder(spark, data_dir).lines())


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for days until a client's next purchase."""
    return lifecycle.repurchase_survival(DataFolder(spark, data_dir).lines())
