"""Labelled train and test sets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import CHANNELS, FOLDS, HORIZON_DAYS
from holdfast.functions.constants import typed_literal
from holdfast.functions.lines import is_purchase, is_ordered_between
from holdfast.functions.numbers import money_sum, safe_divide
from holdfast.operators.features import build_labelled_features, build_snapshot_labels
from holdfast.operators.folds import (
    Fold,
    Snapshot,
    build_latest_fold,
    build_rolling_folds,
    get_fold_snapshots,
)
from holdfast.operators.lines import (
    filter_before_cutoff,
    filter_client_purchases,
    filter_time_window,
)
from holdfast.schemas import SALES_LINES, enforce_schema


def churn_count_aggregates() -> list[Column]:
    """Build client count, churned count and churn rate aggregates over the ``churn`` label."""
    client_count = F.count("*")
    churned_count = F.count_if("churn")
    return [
        client_count.alias("client_count"),
        churned_count.alias("churned"),
        safe_divide(churned_count, client_count).alias("churn_rate"),
    ]


def churn_label(snapshot: Snapshot) -> Column:
    """Build an aggregate that is true if a client has no purchase in the label period."""
    return (
        F.count_if(
            is_purchase() & is_ordered_between(snapshot.cutoff, snapshot.label_end)
        )
        == 0
    )


def churn_labels(lines: DataFrame, fold: Fold) -> DataFrame:
    """Compute a fold's train and test labels for every client, even those with no purchases."""
    return (
        lines.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(
            churn_label(fold.train).alias("train_churn"),
            churn_label(fold.test).alias("test_churn"),
        )
    )


def active_clients(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return window ``sales_net`` and ``churn`` for each client active in a labelled snapshot."""
    window_amount = F.when(is_ordered_between(*snapshot.window), F.col("sales_net"))
    return (
        filter_time_window(
            filter_client_purchases(lines), snapshot.window_start, snapshot.label_end
        )
        .groupBy("client_id")
        .agg(
            money_sum(window_amount).alias("sales_net"),
            churn_label(snapshot).alias("churn"),
        )
        .filter("sales_net > 0")
    )


def build_train_test_sets(
    lines: DataFrame,
    as_of: date | None = None,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Build the latest fold's train and test sets in one DataFrame, identified by ``split``.

    With ``as_of``, build the sets as they would have been at the start of that day.
    """
    available_lines = filter_before_cutoff(
        enforce_schema(lines, SALES_LINES, "sales lines"), as_of
    )
    snapshots = get_fold_snapshots([build_latest_fold(available_lines, horizon)])
    return build_labelled_features(available_lines, snapshots, channels).drop(
        "horizon_days", "fold"
    )


def rolling_fold_sets(
    lines: DataFrame,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Build the sets of all rolling folds in one DataFrame, identified by ``fold`` and ``split``."""
    lines = enforce_schema(lines, SALES_LINES, "sales lines")
    snapshots = get_fold_snapshots(build_rolling_folds(lines, folds, horizon))
    return build_labelled_features(lines, snapshots, channels).drop("horizon_days")


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Keep the rows of the given split, either ``train`` or ``test``."""
    return df.filter(F.col("split") == split)


def summarize_splits(
    df: DataFrame, groups: Sequence[str] = ("split", "cutoff")
) -> DataFrame:
    """Compute the size and churn rate of each split."""
    return df.groupBy(*groups).agg(*churn_count_aggregates())


def fold_summary(
    lines: DataFrame, folds: int = FOLDS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Summarize the dates, size and churn rate of each rolling fold's splits."""
    rolling_folds = build_rolling_folds(lines, folds, horizon)
    last_purchase_dates = typed_literal(
        [fold.last_purchase for fold in rolling_folds], "array<date>"
    )
    labels = build_snapshot_labels(lines, get_fold_snapshots(rolling_folds)).withColumn(
        "last_purchase_date", last_purchase_dates[F.col("fold")]
    )
    return summarize_splits(labels, ["fold", "split", "last_purchase_date", "cutoff"])
