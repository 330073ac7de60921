"""Queries that incrementally build a persisted table and return it.

The streaming queries replay a stored input through the job's input directory. When rerun with the
same ``output`` directory, they resume where they stopped. After the replay, the job can continue
from that directory with live data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS
from holdfast.jobs.rating_table import CurrentRatings
from holdfast.jobs.rollup import DailyRollupTable
from holdfast.operators.batches import split_into_batches
from holdfast.sources.delimited import is_parquet
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import resolve_results_folder
from holdfast.streaming.churn_alerts import ChurnAlertStream
from holdfast.streaming.client_state import ClientStateStream
from holdfast.streaming.file_ingest import FileIngestStream
from holdfast.streaming.replay import replay
from holdfast.streaming.risk_alerts import RiskAlertStream
from holdfast.streaming.window_features import WindowFeatureStream


def daily_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    monthly_from: date = date(2025, 9, 1),
    period: str = "month",
    output: str | None = None,
) -> DataFrame:
    """Merge monthly batches of sales lines into the daily client rollup table.

    Monthly partitions suit batches of this size; use ``period="day"`` for daily batches.
    """
    rollup = DailyRollupTable(
        spark, resolve_results_folder(spark, output).locate("daily_rollup"), period
    )
    rollup.load_by_month(DataFolder(spark, data_dir).delivered_lines(), monthly_from)
    return rollup.read()


def relationship_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to a table that stores the current rating for each client."""
    inputs = DataFolder(spark, data_dir, output)
    ratings = CurrentRatings(
        spark, resolve_results_folder(spark, output).locate("current_ratings")
    )
    ratings.start_from(inputs.ratings())
    for batch in split_into_batches(inputs.rating_edits(), F.col("update_id")):
        ratings.apply(batch)
    return ratings.read()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest each sales file exactly once as it arrives, and maintain a per-file audit table."""
    inputs = DataFolder(spark, data_dir)
    source_path = inputs.locate("transaction_export")
    if is_parquet(spark, source_path):
        job = FileIngestStream(
            spark, *_resolve_stream_dirs(spark, output), archived=True
        )
        return replay(job, inputs.sales_file_archive(), "file_name")
    job = FileIngestStream(
        spark, source_path, resolve_results_folder(spark, output).path
    )
    job.catch_up()
    return job.result()


def stream_client_state(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each client's lifetime totals, last purchase and cadence from a stream."""
    job = ClientStateStream(spark, *_resolve_stream_dirs(spark, output))
    return replay(job, DataFolder(spark, data_dir).delivered_lines(), "load_date")


def stream_window_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate each client's purchases and returns over sliding windows from a stream."""
    job = WindowFeatureStream(spark, *_resolve_stream_dirs(spark, output))
    return replay(job, DataFolder(spark, data_dir).delivered_lines(), "load_date")


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Open an alert when a client is inactive for the horizon; close it on the next purchase."""
    job = ChurnAlertStream(spark, *_resolve_stream_dirs(spark, output), horizon)
    return replay(job, DataFolder(spark, data_dir).delivered_lines(), "load_date")


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update a watchlist of rated clients with high churn scores from a stream."""
    inputs = DataFolder(spark, data_dir, output)
    job = RiskAlertStream(spark, *_resolve_stream_dirs(spark, output), inputs.ratings())
    return replay(job, inputs.score_feed(), "score_date")


def _resolve_stream_dirs(spark: SparkSession, output: str | None) -> tuple[str, str]:
    """Return the input and output directories for a streaming job replay."""
    results_folder = resolve_results_folder(spark, output)
    return results_folder.locate("inbox"), results_folder.path
