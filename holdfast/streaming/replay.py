"""Backfill a streaming job from a historical table.

A new job starts with empty tables. Replaying the history through its inbox builds its state with
the same code that later processes live data.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SetupError
from holdfast.operators.batches import (
    DEFAULT_BATCH_COUNT,
    compute_batch_boundaries,
    split_at_boundaries,
)
from holdfast.sources import folders
from holdfast.streaming.base import StreamJob


def replay(
    job: StreamJob,
    history_df: DataFrame,
    order_col: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay ``history_df`` in batches of ascending ``order_col`` and return the job's result.

    Call this again to resume an interrupted replay. The batch boundaries are persisted first.
    Each batch is written to a deterministic directory and gets a completion marker before it is
    processed. The job's own checkpoint tracks which files have been processed.
    """
    marker_dir = job.locate("replay")
    written_batches = folders.list_names(job.spark, marker_dir)
    indexed_batches = enumerate(deliveries(job, history_df, order_col, batch_count))
    batches = {f"history-{index}": batch_df for index, batch_df in indexed_batches}
    pending = [name for name in batches if name not in written_batches]
    for name in pending:
        batches[name].write.parquet(folders.join(job.inbox, name), mode="overwrite")
        folders.touch(job.spark, folders.join(marker_dir, name))
        job.catch_up()
    if not pending:
        job.catch_up()
    return job.result()


def deliveries(
    job: StreamJob,
    history_df: DataFrame,
    order_col: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
) -> list[DataFrame]:
    """Split the history into batches, selecting the columns in the job's schema.

    The first call for a job persists the batch boundaries, and later calls reuse them.
    """
    spark = job.spark
    boundaries_path = folders.join(job.locate("replay"), "cuts.json")
    if not folders.exists(spark, boundaries_path):
        if folders.exists(spark, job.inbox):
            raise SetupError(
                f"{job.inbox} exists; replaying history into it could count it twice"
            )
        folders.touch(
            spark,
            boundaries_path,
            json.dumps(
                compute_batch_boundaries(history_df, F.col(order_col), batch_count)
            ),
        )
    boundaries = json.loads(folders.read_text(spark, boundaries_path))
    return [
        batch_df.select(*job.schema.names)
        for batch_df in split_at_boundaries(history_df, F.col(order_col), boundaries)
    ]
