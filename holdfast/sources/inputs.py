"""Read input tables from Parquet or delimited files."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast import schemas
from holdfast.errors import SetupError, MalformedValueError
from holdfast.sources import folders
from holdfast.sources.delimited import (
    IS_TYPED,
    RATING_FILES,
    REJECTION_COLUMNS,
    SALES_FILES,
    FileFormat,
    describe_rejection,
    is_parquet,
    load_files,
)
from holdfast.sources.results import ResultsFolder
from holdfast.workspace import new_scratch_path

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, validate it against ``schema`` and select the declared columns.

    If the table was loaded from delimited files, quarantined lines are excluded.
    """
    df = spark.read.parquet(path)
    if {"status", *REJECTION_COLUMNS} <= set(df.columns):
        df = df.filter(IS_TYPED)
    return schemas.enforce_schema(df, schema, path)


def read_transactions(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    file_format: FileFormat = SALES_FILES,
) -> DataFrame:
    """Read sales lines from a Parquet table or from semicolon-separated files with headers.

    Malformed lines are written to ``rejected_lines`` in the results folder ``output``. Raises if
    the files contain data lines and all of them are rejected.
    """
    return _read_table_or_files(spark, path, file_format, output, "rejected_lines")


def read_relationships(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Read client ratings from Parquet or comma-separated files; see :func:`read_transactions`."""
    return _read_table_or_files(spark, path, RATING_FILES, output, "rejected_ratings")


def _read_table_or_files(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    output: str | None,
    quarantine: str,
) -> DataFrame:
    if is_parquet(spark, path):
        return read_table(spark, path, file_format.schema)
    # Jobs scan their input more than once, so text is parsed into a columnar table first.
    loaded = load_files(spark, path, new_scratch_path(spark, "loaded"), file_format)
    rejected = loaded.quarantined()
    quarantine_path = loaded.path
    if output:
        results = ResultsFolder(output)
        rejected = results.write(quarantine, rejected)
        quarantine_path = results.locate(quarantine)
    if rejected_count := rejected.count():
        if loaded.accepted().isEmpty():
            raise MalformedValueError(
                f"none of the {rejected_count} lines of {path} can be read; "
                f"{describe_rejection(rejected.first())}"
            )
        log.warning(
            "%d lines of %s were set aside in %s", rejected_count, path, quarantine_path
        )
    return loaded.accepted().drop("file_name")


@dataclass(frozen=True)
class DataFolder:
    """A folder containing each input under its standard name, as ``NAME[.parquet|.csv]``.

    Text files are loaded only once. Rejected lines are written under ``output``, if provided.
    """

    spark: SparkSession
    path: str
    output: str | None = None

    def locate(self, name: str) -> str:
        """Resolve the path of the named input."""
        for suffix in (".parquet", ".csv", ""):
            candidate = folders.join(self.path, name + suffix)
            if folders.exists(self.spark, candidate):
                return candidate
        raise SetupError(f"{self.path} holds no input named {name}")

    def lines(self) -> DataFrame:
        """Return the sales lines."""
        return self._lines

    def delivered_lines(self) -> DataFrame:
        """Return the sales lines with their ``load_date``."""
        return self._table("transaction_lines", schemas.DELIVERED_LINES)

    def ratings(self) -> DataFrame:
        """Return the client ratings assigned by the sales team."""
        return self._ratings

    def rating_edits(self) -> DataFrame:
        """Return the rating updates and deletions."""
        return self._table("relation_updates", schemas.RATING_EDITS)

    def score_feed(self) -> DataFrame:
        """Return churn probabilities by client and scoring run."""
        return self._table("score_feed", schemas.SCORE_FEED)

    def accounts(self) -> DataFrame:
        """Return each client's trade and size."""
        return self._table("client_accounts", schemas.ACCOUNTS)

    def products(self) -> DataFrame:
        """Return each product's family."""
        return self._table("product_catalog", schemas.PRODUCTS)

    def branches(self) -> DataFrame:
        """Return each branch's sales area."""
        return self._table("branch_directory", schemas.BRANCHES)

    def sales_file_archive(self) -> DataFrame:
        """Return the numbered text lines of archived sales files."""
        return self._table("transaction_export", schemas.FILE_ARCHIVE)

    @cached_property
    def _lines(self) -> DataFrame:
        return read_transactions(
            self.spark, self.locate("transaction_lines"), self.output
        )

    @cached_property
    def _ratings(self) -> DataFrame:
        return read_relationships(
            self.spark, self.locate("client_relations"), self.output
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.locate(name), schema)
