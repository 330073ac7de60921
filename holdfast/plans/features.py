"""Queries that build point-in-time features, labels and train/test sets from sales lines.

Unless stated otherwise, each query uses the latest test snapshot: the cutoff is one horizon
before the latest purchase, and the feature window spans one horizon before the cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import CHANNELS, FOLDS, HORIZON_DAYS
from holdfast.jobs.backfill import backfill_features
from holdfast.jobs.training_sets import prepare_train_test_sets
from holdfast.operators import drift, features, folds, quality, sets, totals
from holdfast.operators import lines as line_filters
from holdfast.operators.cadence import cadence_at_cutoff
from holdfast.operators.folds import build_latest_fold
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import resolve_results_folder


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sales lines with a positive amount."""
    return line_filters.purchase_lines(DataFolder(spark, data_dir).lines())


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sales lines with a negative amount."""
    return line_filters.return_lines(DataFolder(spark, data_dir).lines())


def before_cutoff(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Select the sales lines ordered before the cutoff, to avoid data leakage in features."""
    lines = DataFolder(spark, data_dir).lines()
    return line_filters.filter_before_cutoff(
        lines, build_latest_fold(lines, horizon).test.cutoff
    )


def time_window(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Select the sales lines in the feature window."""
    lines = DataFolder(spark, data_dir).lines()
    return line_filters.filter_time_window(
        lines, *build_latest_fold(lines, horizon).test.window
    )


def channel_indicators(
    spark: SparkSession, data_dir: str, *, channels: Sequence[str] | None = CHANNELS
) -> DataFrame:
    """One-hot encode each purchase's channel; ``channels=None`` infers channels from the data."""
    return line_filters.one_hot_encode_channels(
        DataFolder(spark, data_dir).lines(), channels
    )


def client_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct clients in the sales lines."""
    return line_filters.get_distinct_clients(DataFolder(spark, data_dir).lines())


def split_dates(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the boundary dates of the latest train/test split."""
    return folds.split_dates(DataFolder(spark, data_dir).lines(), horizon)


def daily_client_rollup(
    spark: SparkSession, data_dir: str, *, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Aggregate purchases to one row per client and day."""
    return totals.daily_rollup(DataFolder(spark, data_dir).lines(), channels)


def window_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Aggregate each active client's purchases over the feature window."""
    lines = DataFolder(spark, data_dir).lines()
    return totals.window_totals(
        lines, *build_latest_fold(lines, horizon).test.window, channels
    )


def history_totals(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate each client's purchases before the cutoff, including inactive clients."""
    lines = DataFolder(spark, data_dir).lines()
    return totals.history_totals(lines, build_latest_fold(lines, horizon).test.cutoff)


def client_channel_mix(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Count each active client's purchases per channel, for all channels found in the data."""
    lines = DataFolder(spark, data_dir).lines()
    return totals.channel_mix(lines, *build_latest_fold(lines, horizon).test.window)


def recent_history_shares(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each active client's feature window totals as a share of its historical totals."""
    lines = DataFolder(spark, data_dir).lines()
    return totals.history_shares(lines, *build_latest_fold(lines, horizon).test.window)


def imputed_cadence(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each active client's purchase cadence at the cutoff, imputing nulls with the mean."""
    lines = DataFolder(spark, data_dir).lines()
    return cadence_at_cutoff(lines, build_latest_fold(lines, horizon).test)


def client_return_stats(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each client's return count and rate over its full history and the feature window."""
    lines = DataFolder(spark, data_dir).lines()
    return totals.return_stats(lines, *build_latest_fold(lines, horizon).test.window)


def churn_labels(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute every known client's churn labels for the train and test periods."""
    lines = DataFolder(spark, data_dir).lines()
    return sets.churn_labels(lines, build_latest_fold(lines, horizon))


def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Compute churn features for currently active clients, or as of ``cutoff`` if given."""
    return features.build_feature_snapshot(
        DataFolder(spark, data_dir).lines(), cutoff, horizon, channels
    )


def train_test_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Build the labelled train and test sets, and log their sizes and churn rates."""
    return prepare_train_test_sets(
        DataFolder(spark, data_dir).lines(), as_of, horizon, channels
    )


def fold_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = FOLDS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarise the dates, client counts and churn rates of each rolling fold."""
    return sets.fold_summary(DataFolder(spark, data_dir).lines(), count, horizon)


def rolling_fold_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = FOLDS,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Build the labelled train and test sets for all rolling folds."""
    return sets.rolling_fold_sets(
        DataFolder(spark, data_dir).lines(), count, horizon, channels
    )


def monthly_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the churn feature table with a snapshot as of the first day of each month."""
    table_path = resolve_results_folder(spark, output).locate("features")
    return backfill_features(
        DataFolder(spark, data_dir, output).lines(), table_path, horizon
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Measure each feature's distribution drift between the train and test sets."""
    train_test_df = sets.build_train_test_sets(
        DataFolder(spark, data_dir).lines(), horizon=horizon
    )
    return drift.feature_drift(train_test_df, features.feature_columns())


def late_feature_corrections(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Find the clients whose features were incorrect at the cutoff due to late-arriving data."""
    lines = DataFolder(spark, data_dir).delivered_lines()
    return quality.late_arrival_corrections(
        lines, build_latest_fold(lines, horizon).test
    )
