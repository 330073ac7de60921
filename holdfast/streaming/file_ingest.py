"""Exactly-once streaming ingestion of sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import money_sum
from holdfast.schemas import FILE_ARCHIVE
from holdfast.sources import delimited, folders
from holdfast.sources.delimited import SALES_FILES, LoadedFiles
from holdfast.streaming.base import StreamJob


class FileIngestStream(StreamJob):
    """Appends the lines of each new sales file to a typed table, quarantining invalid lines.

    The inbox contains semicolon-delimited files or, if ``archived``, Parquet archives of their
    numbered lines. In both cases a file must arrive complete, because parsing requires its header.
    """

    schema = FILE_ARCHIVE

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, archived: bool = False
    ) -> None:
        super().__init__(spark, inbox, output)
        self.archived = archived
        self.loaded = LoadedFiles(spark, self.locate("lines"), SALES_FILES)

    def updates(self) -> DataFrame:
        if self.archived:
            return self.arrivals()
        return delimited.with_file_metadata(self.reader().text(self.inbox))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        find_headers = (
            delimited.archived_lines if self.archived else delimited.mark_headers
        )
        parsed_df = delimited.parse_lines(find_headers(batch_df), SALES_FILES)
        # Each micro-batch overwrites its own partition, so retries are idempotent.
        partition_path = folders.join(self.loaded.path, f"batch={batch_id}")
        LoadedFiles(self.spark, partition_path, SALES_FILES).replace(parsed_df)

    def result(self) -> DataFrame:
        """Return accepted and rejected line counts, net sales and the order date range per file."""
        return (
            self.loaded.lines()
            .groupBy("file_name")
            .agg(
                F.expr("count_if(status = 'accepted') AS accepted_lines"),
                F.expr("count_if(status = 'quarantined') AS rejected_lines"),
                money_sum("sales_net").alias("sales_net"),
                F.expr("min(date_order) AS first_order"),
                F.expr("max(date_order) AS last_order"),
            )
        )
