"""Data quality checks on the sales lines used to build features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.days import day_literal
from holdfast.functions.numbers import MONEY_TYPE, money_sum, safe_divide
from holdfast.operators.folds import Snapshot
from holdfast.operators.lines import filter_client_purchases, filter_time_window
from holdfast.operators.ordering import global_summary_window
from holdfast.operators.reshape import aggregate_to_rows, union_tables
from holdfast.schemas import SALES_LINES
from holdfast.session import scans_split, shuffles_split, estimate_source_bytes
from holdfast.workspace import materialize_coalesced

# Lines expand to 10-20x their on-disk size when hashed or sorted.
_STORED_BYTES_PER_TASK = 8 * 1024 * 1024


def summarize_duplicate_lines(delivered_lines: DataFrame) -> DataFrame:
    """Report the count and net sales of exact duplicate lines per delivery.

    A line is *resent* if an identical line arrived in an earlier delivery. Otherwise it is
    *doubled* if it is not the first occurrence within its own delivery.

    Most lines are unique, so each task holds nearly every line it reads. The report is therefore
    materialized eagerly, with the task count scaled to the on-disk size of the input.
    """
    line_columns = SALES_LINES.names
    # Pre-aggregate so the window sees one row per delivery, however many duplicates a line has.
    line_counts = delivered_lines.groupBy(*line_columns, "load_date").agg(
        F.count("*").alias("copies")
    )
    is_resent = F.col("load_date") > F.min("load_date").over(
        Window.partitionBy(*line_columns)
    )
    duplicate_sales = F.expr(
        "sales_net * CAST(IF(resent, copies, copies - 1) AS decimal(19,0))"
    )
    report = (
        line_counts.withColumn("resent", is_resent)
        .groupBy("load_date")
        .agg(
            F.expr("sum(copies) AS line_count"),
            F.expr("sum(IF(resent, copies, 0)) AS resent_lines"),
            F.expr("sum(IF(resent, 0, copies - 1)) AS doubled_lines"),
            money_sum(duplicate_sales.cast(MONEY_TYPE)).alias("surplus_sales_net"),
        )
    )
    spark = delivered_lines.sparkSession
    num_tasks = estimate_source_bytes(delivered_lines) // _STORED_BYTES_PER_TASK
    with scans_split(spark, num_tasks), shuffles_split(spark, num_tasks):
        return materialize_coalesced(report)


def join_key_coverage(
    lines: DataFrame, key: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Report null, unmatched, unused and duplicate join keys for each lookup table on ``key``.

    Lines and lookups are unioned and counted per key rather than joined, so duplicate lookup keys
    cannot inflate the counts.
    """
    sources = [lines, *lookups.values()]
    key_counts = (
        union_tables(
            df.selectExpr(f"`{key}` AS id", f"{n} AS source")
            for n, df in enumerate(sources)
        )
        .groupBy("id")
        .agg(
            *[
                F.expr(f"count_if(source = {n}) AS rows_{n}")
                for n in range(len(sources))
            ]
        )
    )

    def build_coverage_report(name: str, count_column: str) -> Column:
        is_unmatched = f"id IS NOT NULL AND rows_0 > 0 AND {count_column} = 0"
        return F.struct(
            F.lit(name).alias("lookup_table"),
            F.expr("coalesce(sum(IF(id IS NULL, rows_0, 0)), 0) AS null_key_lines"),
            F.expr(
                f"coalesce(sum(IF({is_unmatched}, rows_0, 0)), 0) AS unmatched_lines"
            ),
            F.expr(f"count_if({is_unmatched}) AS unmatched_keys"),
            F.expr(
                f"count_if(id IS NOT NULL AND rows_0 = 0 AND {count_column} > 0) AS unused_keys"
            ),
            F.expr(f"count_if(id IS NOT NULL AND {count_column} > 1) AS repeated_keys"),
        )

    reports = [
        build_coverage_report(name, f"rows_{n}")
        for n, name in enumerate(lookups, start=1)
    ]
    return aggregate_to_rows(key_counts, reports)


def delivery_delay_distribution(delivered_lines: DataFrame) -> DataFrame:
    """Aggregate purchases by days of delivery delay, with cumulative shares of lines and sales.

    Use this to decide when a window is complete and how much lateness a stream should allow.
    """
    by_delay = (
        filter_client_purchases(delivered_lines)
        .groupBy(F.datediff("load_date", "date_order").alias("delay_days"))
        .agg(
            F.count("*").alias("line_count"), money_sum("sales_net").alias("sales_net")
        )
    )

    def cumulative_share(measure: str) -> Column:
        total = F.sum(measure)
        return safe_divide(
            total.over(global_summary_window("delay_days")),
            total.over(global_summary_window()),
        )

    return by_delay.withColumn(
        "line_share_cum", cumulative_share("line_count")
    ).withColumn("sales_share_cum", cumulative_share("sales_net"))


def late_arrival_corrections(
    delivered_lines: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return clients with purchases in the snapshot window that arrived after the cutoff.

    Their features were understated at the cutoff. Clients with ``was_missing`` were not scored.
    """
    is_on_time = F.col("load_date") <= day_literal(snapshot.cutoff)
    return (
        filter_time_window(filter_client_purchases(delivered_lines), *snapshot.window)
        .groupBy("client_id")
        .agg(
            F.count_if(is_on_time).alias("known_orders"),
            F.count("*").alias("final_orders"),
            money_sum(F.when(is_on_time, F.col("sales_net"))).alias("known_sales_net"),
            money_sum("sales_net").alias("final_sales_net"),
            (F.count_if(is_on_time) == 0).alias("was_missing"),
            F.max("load_date").alias("settled_on"),
        )
        .filter("final_orders > known_orders")
    )
