"""Base class for streaming jobs that watch an input folder and write tables and checkpoints."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from holdfast.errors import SetupError
from holdfast.sources import folders

# Larger backlogs are split into several micro-batches to limit the work lost on interruption.
MAX_BATCH_BYTES = 64 * 1024**3


class StreamJob(ABC):
    """A streaming job that reads new files from ``inbox`` and updates tables under ``output``.

    The Spark checkpoint is stored alongside the tables and tracks the files in each micro-batch.
    The last batch may be replayed after a restart, so :meth:`store` must be idempotent.
    """

    # Read schema for the Parquet files in the inbox.
    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, inbox: str, output: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.output = output
        self.max_batch_bytes = MAX_BATCH_BYTES

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        if not folders.exists(self.spark, self.inbox):
            raise SetupError(f"the inbox {self.inbox} does not exist")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.updates()
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.locate("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def locate(self, name: str) -> str:
        """Return the output path of the named table."""
        return folders.join(self.output, name)

    def arrivals(self) -> DataFrame:
        """Read the Parquet files in the inbox as a stream with the declared schema."""
        return self.reader().schema(self.schema).parquet(self.inbox)

    def reader(self) -> DataStreamReader:
        """Return a reader with recursive file lookup, capped at ``max_batch_bytes`` per trigger."""
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes
        )
