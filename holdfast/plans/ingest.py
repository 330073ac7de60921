"""Queries that ingest raw sales and rating files.

``transaction_export`` and ``relation_export`` may each be a directory of delimited files or a
Parquet archive of their raw lines.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.training_sets import build_train_test_sets_from_files
from holdfast.operators.joins import lookup_join
from holdfast.sources.conforming import conform_sales
from holdfast.sources.delimited import (
    RATING_FILES,
    SALES_FILES,
    FileFormat,
    LoadedFiles,
    load_files,
)
from holdfast.sources.inputs import DataFolder
from holdfast.sources.recovery import recover_quarantined_lines
from holdfast.sources.results import resolve_results_folder

# Alternative date format, decimal separator and column alias used in branch office exports.
BRANCH_EXPORTS = replace(
    SALES_FILES,
    date_formats=["dd/MM/yyyy"],
    decimal_mark=",",
    other_names={"account": "client_id"},
)

# Maps each sales line column to a SQL expression over the warehouse's lineitem and orders tables.
WAREHOUSE_COLUMNS = {
    "date_order": "o_orderdate",
    "date_invoice": "l_shipdate",
    "product_id": "l_partkey",
    "client_id": "o_custkey",
    "sales_net": "IF(l_returnflag = 'R', -l_extendedprice, l_extendedprice)",
    "quantity": "l_quantity",
    "order_channel": "NULL",
    "branch_id": "l_suppkey",
}


def ingest_transaction_files(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the sales files into a typed table, quarantining invalid lines.

    If ``strict`` is set, an unparseable order date fails the load.
    """
    return _load_sales(spark, data_dir, output, strict).accepted()


def rejected_transaction_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the quarantined lines from the sales files with their rejection reasons."""
    return _load_sales(spark, data_dir, output, strict=False).quarantined()


def recover_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    lenient_format: FileFormat = BRANCH_EXPORTS,
    output: str | None = None,
) -> DataFrame:
    """Recover lines quarantined only for their date format, decimal separator or column names."""
    return recover_quarantined_lines(
        _load_sales(spark, data_dir, output, strict=False), lenient_format
    )


def conform_sales_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Conform a warehouse's ``lineitem`` and ``orders`` tables to the sales line schema."""
    inputs = DataFolder(spark, data_dir)
    orders = spark.read.parquet(inputs.locate("orders"))
    orders = orders.selectExpr("o_orderkey AS l_orderkey", "o_orderdate", "o_custkey")
    order_lines = lookup_join(
        spark.read.parquet(inputs.locate("lineitem")), orders, ["l_orderkey"]
    )
    table_path = resolve_results_folder(spark, output).locate("lines")
    load_result = conform_sales(
        order_lines, table_path, WAREHOUSE_COLUMNS, source_name="lineitem"
    )
    return load_result.accepted().drop("file_name")


def ingest_relationship_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the rating files into a typed table, quarantining invalid lines."""
    source_path = DataFolder(spark, data_dir).locate("relation_export")
    table_path = resolve_results_folder(spark, output).locate("ratings")
    return load_files(spark, source_path, table_path, RATING_FILES).accepted()


def training_sets_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2025, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Build and save train and test sets from raw sales files as of a past date."""
    source_path = DataFolder(spark, data_dir).locate("transaction_export")
    return build_train_test_sets_from_files(
        spark, source_path, resolve_results_folder(spark, output), as_of
    )


def _load_sales(
    spark: SparkSession, data_dir: str, output: str | None, strict: bool
) -> LoadedFiles:
    source_path = DataFolder(spark, data_dir).locate("transaction_export")
    table_path = resolve_results_folder(spark, output).locate("lines")
    return load_files(
        spark, source_path, table_path, SALES_FILES, "date_order" if strict else None
    )
