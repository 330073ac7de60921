"""Queries that profile the input tables and run data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import map_concurrently
from holdfast.jobs.studies import profile_transactions
from holdfast.operators import profiling, quality, sketches
from holdfast.operators.reshape import union_tables
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import resolve_results_folder


def transaction_profile_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save a full profile of the sales lines, and return the column-level profile."""
    lines = DataFolder(spark, data_dir, output).lines()
    return profile_transactions(lines, resolve_results_folder(spark, output))[
        "column_profile"
    ]


def earliest_lines(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the earliest sales lines."""
    return profiling.earliest_rows(DataFolder(spark, data_dir).lines(), count)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every numeric column of the sales lines, with exact quartiles."""
    lines = DataFolder(spark, data_dir).lines()
    value_counts = profiling.column_value_counts(
        lines, profiling.numeric_columns(lines)
    )
    return profiling.numeric_summary(value_counts)


def return_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sales lines that are returns."""
    return profiling.return_line_share(DataFolder(spark, data_dir).lines())


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked value counts for the order channel, client and rating columns."""
    inputs = DataFolder(spark, data_dir)
    lines = inputs.lines()
    column_specs = [
        (lines, "order_channel"),
        (lines, "client_id"),
        (inputs.ratings(), "quali_relation"),
    ]
    ranked_counts = map_concurrently(
        spark, lambda spec: profiling.ranked_value_counts(*spec), column_specs
    )
    return union_tables(ranked_counts)


def top_entities(spark: SparkSession, data_dir: str, *, count: int = 30) -> DataFrame:
    """Find the branches, clients and products with the most sales lines."""
    lines = DataFolder(spark, data_dir).lines()
    return profiling.top_entities(
        profiling.column_value_counts(lines, profiling.ENTITY_COLUMNS), count
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate sales lines per load, and how much they inflate sales."""
    return quality.summarize_duplicate_lines(
        DataFolder(spark, data_dir).delivered_lines()
    )


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of purchases by ingestion delay, in days since the order."""
    return quality.delivery_delay_distribution(
        DataFolder(spark, data_dir).delivered_lines()
    )


def unmatched_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check sales line join key coverage in the rating, account, product and branch tables."""
    inputs = DataFolder(spark, data_dir)
    lines = inputs.lines()
    lookups = {
        "client_id": {
            "client_relations": inputs.ratings(),
            "client_accounts": inputs.accounts(),
        },
        "product_id": {"product_catalog": inputs.products()},
        "branch_id": {"branch_directory": inputs.branches()},
    }
    return union_tables(
        quality.join_key_coverage(lines, key, tables) for key, tables in lookups.items()
    )


def approx_numeric_quartiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percent_points: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of amounts and quantities."""
    lines = DataFolder(spark, data_dir).lines()
    return sketches.approx_column_quantiles(
        lines, ["sales_net", "quantity"], percent_points
    )


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clients, products and branches, per month and overall."""
    return sketches.approx_monthly_entities(DataFolder(spark, data_dir).lines())


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find frequent branches, clients and products (heavy hitters), with approximate counts."""
    lines = DataFolder(spark, data_dir).lines()
    return sketches.approx_frequent_entities(lines, profiling.ENTITY_COLUMNS, min_share)
