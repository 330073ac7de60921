"""Checkpoints and scratch paths on shared storage, so intermediate data survives executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import SetupError
from holdfast.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_BYTES_PER_TASK = 8 * 1024 * 1024


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    It may be left unset only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SetupError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputing a result that is read more than once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Call :func:`materialize`, then coalesce based on checkpoint size and default parallelism.

    A checkpoint otherwise keeps all its shuffle partitions, even after a highly selective filter.
    """
    spark = rows.sparkSession
    checkpointed_df = materialize(rows)
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    partition_count = folders.size_in_bytes(spark, checkpoint_path) // _BYTES_PER_TASK
    return checkpointed_df.coalesce(
        max(partition_count, spark.sparkContext.defaultParallelism)
    )
