"""Helpers for unioning, reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it preserves groups on empty input."""
    null_row = df.sparkSession.range(0, 1, 1, 1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``column_name`` and ``value``, adding a null value per column."""
    numeric_df = df.selectExpr(
        *ids, *[f"double(`{name}`) AS `{name}`" for name in columns]
    )
    return append_null_row(numeric_df).unpivot(
        list(ids), list(columns), "column_name", "value"
    )


def aggregate_to_rows(df: DataFrame, row_structs: Iterable[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per struct of aggregate expressions."""
    return df.agg(F.array(*row_structs).alias("reports")).select(F.inline("reports"))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
