"""Exact data profiling for any table: missing values, distributions and most frequent keys.

Most functions take value counts rather than raw rows, so a job that needs several profiles counts
each column only once.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from holdfast.functions.lines import is_purchase, is_return
from holdfast.functions.numbers import nan_to_null, null_to_zero, safe_divide
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import (
    exact_quantile,
    global_summary_window,
    rank_distinct_values,
)
from holdfast.operators.reshape import aggregate_to_rows, union_tables, append_null_row
from holdfast.workspace import materialize

# Entity ID columns of a sales line.
ENTITY_COLUMNS = ("branch_id", "client_id", "product_id")

# Maps each column name to its ``value_counts`` DataFrame.
ColumnCounts = Mapping[str, DataFrame]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_columns})


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each distinct ``value`` in a column, excluding null and NaN."""
    values = replace_nan_with_null(df.selectExpr(f"`{column}` AS value")).filter(
        "value IS NOT NULL"
    )
    return values.groupBy("value").agg(F.expr("count(*) AS row_count"))


def column_value_counts(df: DataFrame, columns: Iterable[str]) -> ColumnCounts:
    """Return :func:`value_counts` for several columns. Each result scans only its own column."""
    return {column: value_counts(df, column) for column in columns}


def checkpoint_column_value_counts(
    df: DataFrame, columns: Sequence[str]
) -> ColumnCounts:
    """Compute :func:`column_value_counts` in a single scan and checkpoint the result for reuse."""
    aliases = [f"value_{index}" for index in range(len(columns))]
    values = replace_nan_with_null(df.select(*columns).toDF(*aliases))
    counts = materialize(
        values.groupingSets([[alias] for alias in aliases], *aliases).count()
    )
    return {
        column: counts.selectExpr(f"{alias} AS value", "count AS row_count").dropna(
            subset="value"
        )
        for column, alias in zip(columns, aliases)
    }


def earliest_rows(
    df: DataFrame, limit: int = 10, order_by: str = "date_order"
) -> DataFrame:
    """Return the first rows sorted by ``order_by``, numbered from 1. Other columns break ties."""
    sort_keys = [
        F.asc_nulls_last(name) for name in dict.fromkeys([order_by, *df.columns])
    ]
    first_rows = replace_nan_with_null(df).orderBy(*sort_keys).limit(limit)
    return first_rows.select(
        F.row_number().over(global_summary_window(*sort_keys)).alias("row_no"), "*"
    )


def column_profile(
    df: DataFrame, counts_by_column: ColumnCounts | None = None
) -> DataFrame:
    """Profile column types and nulls, plus distinct counts for those in ``counts_by_column``."""

    def build_profile(name: str, data_type: str) -> Column:
        distinct_count = F.lit(None).cast("bigint")
        if counts_by_column and name in counts_by_column:
            distinct_count = counts_by_column[name].agg(F.count("*")).scalar()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(`{name}`) AS non_null_count"),
            F.expr(
                f"try_divide(count(*) - count(`{name}`), count(*)) AS null_fraction"
            ),
            distinct_count.alias("distinct_count"),
        )

    return aggregate_to_rows(
        replace_nan_with_null(df), [build_profile(*column) for column in df.dtypes]
    )


def numeric_summary(counts_by_column: ColumnCounts) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per numeric column."""
    counts = union_tables(
        append_null_row(column_counts)
        .selectExpr("double(value) AS value", "coalesce(row_count, 0) AS copies")
        .withColumn("column_name", F.lit(name))
        for name, column_counts in counts_by_column.items()
    )
    sum_squared_deviations = F.expr("sum(copies * pow(value - mean, 2))")
    return (
        rank_distinct_values(counts, ["column_name"])
        .withColumn("mean", safe_divide("amount_total", "rank_total"))
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("value_count"),
            F.max("mean").alias("mean"),
            F.sqrt(safe_divide(sum_squared_deviations, F.sum("copies") - 1)).alias(
                "std_dev"
            ),
            F.min("value").alias("min_value"),
            *[exact_quantile(pct / 100).alias(f"p{pct}") for pct in (25, 50, 75)],
            F.max("value").alias("max_value"),
        )
    )


def return_line_share(
    lines: DataFrame, amount_counts: DataFrame | None = None
) -> DataFrame:
    """Summarize the purchase, return and other line counts and the return share in one row.

    If ``amount_counts`` (:func:`value_counts` of ``sales_net``) is given, no line column is read.
    """
    df, weight, total = lines, F.lit(1), F.count("*")
    if amount_counts is not None:
        df = amount_counts.withColumnRenamed("value", "sales_net")
        weight, total = F.col("row_count"), F.lit(lines.count()).cast("bigint")
    purchases, returns = (
        null_to_zero(F.sum(F.when(cond, weight)))
        for cond in (is_purchase(), is_return())
    )
    return df.agg(
        total.alias("line_count"),
        purchases.alias("purchase_lines"),
        returns.alias("return_lines"),
        (total - purchases - returns).alias("other_lines"),
        safe_divide(returns, total).alias("return_share"),
    )


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rank :func:`value_counts` by descending frequency, with values as text. Ties share a rank.

    Only the distinct counts are ranked. A table of n rows has fewer than sqrt(2n) of those.
    """
    counts = materialize(value_counts(df, column))
    cumulative_count = F.sum("count").over(global_summary_window(F.desc("row_count")))
    ranks = (
        counts.groupBy("row_count")
        .count()
        .select(
            "row_count", (cumulative_count - F.col("count") + 1).alias("frequency_rank")
        )
    )
    return lookup_join(counts, materialize(ranks), ["row_count"]).select(
        F.lit(column).alias("column_name"),
        F.expr("string(value) AS value_text"),
        "row_count",
        "frequency_rank",
    )


def top_entities(counts_by_column: ColumnCounts, limit: int = 30) -> DataFrame:
    """Return the most frequent IDs in each ID column, breaking ties by the smaller ID."""
    sort_keys = [F.desc("row_count"), "value"]
    return union_tables(
        id_counts.orderBy(*sort_keys)
        .limit(limit)
        .select(
            F.lit(name).alias("column_name"),
            F.row_number().over(global_summary_window(*sort_keys)).alias("place"),
            F.expr("value AS entity_id"),
            F.expr("row_count AS line_count"),
        )
        for name, id_counts in counts_by_column.items()
    )
