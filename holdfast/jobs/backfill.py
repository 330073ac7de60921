"""Backfill job for the historical churn feature table, partitioned by monthly cutoff."""

import zlib
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import CHANNELS, HORIZON_DAYS
from holdfast.errors import SetupError
from holdfast.operators.features import feature_schema, build_labelled_features
from holdfast.operators.folds import build_monthly_snapshots
from holdfast.sources import folders
from holdfast.sources.results import read_table_or_empty, overwrite_partitions


def backfill_features(
    lines: DataFrame,
    path: str,
    horizon: int = HORIZON_DAYS,
    channels: Sequence[str] = CHANNELS,
    redo: Collection[date] = (),
    cutoffs_per_pass: int = 36,
) -> DataFrame:
    """Backfill missing cutoffs at ``path``, recompute those in ``redo`` and return the table.

    Each batch of cutoffs scans the sales lines once and creates completion markers only after its
    write commits. Resuming an interrupted run therefore reprocesses at most one batch, overwriting
    that batch's partitions.
    """
    spark = lines.sparkSession
    schema = feature_schema(channels)
    marker_dir = _get_marker_dir(spark, path, horizon, channels)
    completed = set(folders.list_names(spark, marker_dir))
    to_skip = completed.difference(map(str, redo))
    pending = [
        s
        for s in build_monthly_snapshots(lines, horizon)
        if str(s.cutoff) not in to_skip
    ]

    for start in range(0, len(pending), cutoffs_per_pass):
        snapshots = pending[start : start + cutoffs_per_pass]
        features = build_labelled_features(lines, snapshots, channels).selectExpr(
            *schema.names
        )
        overwrite_partitions(features.hint("rebalance", "cutoff"), path, "cutoff")
        for cutoff in {str(snapshot.cutoff) for snapshot in snapshots} - completed:
            folders.touch(spark, folders.join(marker_dir, cutoff))
    return read_table_or_empty(spark, path, schema)


def _get_marker_dir(
    spark: SparkSession, path: str, horizon: int, channels: Sequence[str]
) -> str:
    """Return the completion marker directory, named by feature config to prevent mixing configs."""
    checksum = zlib.crc32(repr(sorted(channels)).encode())
    config_id = f"horizon-{horizon}-channels-{checksum:08x}"
    if set(folders.list_names(spark, folders.join(path, "_done"))) - {config_id}:
        raise SetupError(f"{path} was filled with another horizon or other channels")
    return folders.join(path, "_done", config_id)
