"""Build train and test sets from a table or directly from raw sales files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import CHANNELS, HORIZON_DAYS, MAX_CHANNELS
from holdfast.operators.lines import filter_before_cutoff, discover_channels
from holdfast.operators.sets import summarize_splits, build_train_test_sets
from holdfast.sources.delimited import SALES_FILES, FileFormat, load_files
from holdfast.sources.results import ResultsFolder

log = logging.getLogger(__name__)


def prepare_train_test_sets(
    lines: DataFrame,
    as_of: date | None = None,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Build the train and test sets, and log the size and churn rate of each."""
    splits_df = build_train_test_sets(lines, as_of, horizon, channels)
    for summary in summarize_splits(splits_df).collect():
        log.info(
            "%s set at %s: %d clients, churn rate %.3f",
            summary.split,
            summary.cutoff,
            summary.client_count,
            summary.churn_rate,
        )
    return splits_df


def build_train_test_sets_from_files(
    spark: SparkSession,
    source: str,
    results: ResultsFolder,
    as_of: date | None = None,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] | None = CHANNELS,
    max_channels: int = MAX_CHANNELS,
    file_format: FileFormat = SALES_FILES,
) -> DataFrame:
    """Load the sales files at ``source`` and write train and test sets as of a date.

    Parsed and quarantined records are written to ``lines``, and the datasets to ``sets``,
    partitioned by split. ``channels=None`` infers channels from the lines before the as-of date.
    """
    load_result = load_files(spark, source, results.locate("lines"), file_format)
    if channels is None:
        channels = discover_channels(
            filter_before_cutoff(load_result.accepted(), as_of), max_channels
        )
    splits_df = prepare_train_test_sets(
        load_result.accepted(), as_of, horizon, channels
    )
    return results.write("sets", splits_df, partition_by=["split"])
