"""Approximate profiling for tables too large to profile exactly. Only sketches are shuffled.

Each task builds its own sketches, and a large scan produces too many to merge in a single task.
Partitions are therefore assigned to ``MERGE_BUCKETS`` buckets, which are merged in parallel before
the final merge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.functions.constants import typed_literal
from holdfast.functions.numbers import nan_to_null, null_to_zero
from holdfast.operators.reshape import union_tables, append_null_row

MERGE_BUCKETS = 512
# A KLL sketch of this size has a normalized rank error of about 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
# A theta sketch of 2**14 hashes is exact up to that many ids, and within about 0.8% beyond.
THETA_SIZE_LOG2 = 14


def approx_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles of a column per group. Each estimate is a value present in the input."""
    values = df.select(
        *group_cols, nan_to_null(F.col(column).cast("double")).alias("value")
    )
    partial_sketches = _group_by_merge_bucket(values, *group_cols).agg(
        F.count("value").alias("value_count"),
        F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial_sketches.groupBy(*group_cols).agg(
        null_to_zero(F.sum("value_count")).alias("value_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(
        F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    exploded_percentiles = F.posexplode(typed_literal(list(percentiles), "array<int>"))
    return (
        merged.withColumn("estimates", estimates)
        .select("*", exploded_percentiles.alias("position", "percent_point"))
        .selectExpr(
            *group_cols,
            "percent_point",
            "value_count",
            "estimates[position] AS estimate",
        )
    )


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Run :func:`approx_quantiles` on each column, labelling the results with ``column_name``."""
    return union_tables(
        approx_quantiles(df, name, percentiles).select(
            F.lit(name).alias("column_name"), "*"
        )
        for name in columns
    )


def approx_monthly_entities(lines: DataFrame) -> DataFrame:
    """Estimate distinct clients, products and branches per order month and overall (``all``).

    The overall counts come from merging the monthly sketches. Theta sketches are used because
    their estimate depends only on the set of ids, not on duplicates or merge order.
    """
    entities = ("client", "product", "branch")
    monthly_sketches = _group_by_merge_bucket(
        lines.withColumn("month", F.trunc("date_order", "month")), "month"
    ).agg(
        F.count("*").alias("line_count"),
        *[
            F.theta_sketch_agg(f"{name}_id", THETA_SIZE_LOG2).alias(name)
            for name in entities
        ],
    )
    periods = F.array_compact(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, THETA_SIZE_LOG2)).alias(
            f"{name}_estimate"
        )
        for name in entities
    ]
    return (
        append_null_row(monthly_sketches)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(null_to_zero(F.sum("line_count")).alias("line_count"), *estimates)
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``value`` in at least ``min_share`` of non-null rows, with a count ``estimate``.

    There are no false negatives, and no value below half of ``min_share`` is reported: the sketch
    tracks enough items to keep its error below 10% of ``min_share``, and the threshold is 75% of it.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    partial_sketches = _group_by_merge_bucket(df.filter(F.isnotnull(column))).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked}) AS sketch"),
    )
    # Without a grouping key, Spark fails to combine these sketches on an empty partition.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "row_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= F.col("row_count") * (0.75 * min_share))
        .selectExpr("item AS value", "count AS estimate")
    )


def approx_frequent_entities(
    lines: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Run :func:`frequent_values` on each id column, labelling the results with ``column_name``."""
    return union_tables(
        frequent_values(lines, name, min_share).select(
            F.lit(name).alias("column_name"),
            F.expr("value AS entity_id"),
            F.expr("estimate AS line_estimate"),
        )
        for name in columns
    )


def _group_by_merge_bucket(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        "_lane", *group_cols
    )
