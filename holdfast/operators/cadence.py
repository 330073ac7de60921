"""Measure purchase frequency and the clients and revenue covered by a given churn threshold.

A client's *cadence* is the mean gap between its distinct purchase days, floored to whole days.
A *one-time buyer* has fewer than two purchase days, so its cadence is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import HORIZON_DAYS
from holdfast.functions.constants import create_literal_df
from holdfast.functions.days import (
    BLOCK_DAYS,
    day_block,
    day_literal,
    count_distinct_days_in_block,
    floored_mean_gap,
)
from holdfast.functions.numbers import MONEY_TYPE, money_sum, null_to_zero, safe_divide
from holdfast.operators.folds import Snapshot
from holdfast.operators.lines import (
    filter_before_cutoff,
    filter_client_purchases,
    purchase_lines,
)
from holdfast.operators.ordering import global_summary_window
from holdfast.operators.reshape import aggregate_to_rows
from holdfast.workspace import materialize


def adjacent_purchase_days(lines_df: DataFrame) -> DataFrame:
    """Return one row per client and purchase day, with ``previous_day`` and ``next_day``.

    The date range bounds the size of each client's set of days. Collecting the set takes one
    shuffle, whereas deduplicating the days and then sorting them in a window takes two.
    """
    return (
        filter_client_purchases(lines_df)
        .groupBy("client_id")
        .agg(F.sort_array(F.collect_set("date_order")).alias("days"))
        .selectExpr("client_id", "days", "posexplode(days) AS (position, date_order)")
        .selectExpr(
            "client_id",
            "date_order",
            "get(days, position - 1) AS previous_day",
            "get(days, position + 1) AS next_day",
        )
    )


def purchase_gaps(lines_df: DataFrame) -> DataFrame:
    """Return the days since the previous purchase for each client and purchase day."""
    gap = F.datediff("date_order", "previous_day")
    return adjacent_purchase_days(lines_df).select(
        "client_id", "date_order", gap.alias("gap_days")
    )


def aggregate_purchase_blocks(
    lines_df: DataFrame, block_days: int = BLOCK_DAYS
) -> DataFrame:
    """Aggregate each client's purchases into blocks of at most ``block_days`` days.

    Purchases with a null date form a separate block with revenue but no purchase days.
    """
    block = day_block("date_order", min(block_days, BLOCK_DAYS))
    return (
        purchase_lines(lines_df)
        .filter("client_id IS NOT NULL")
        .groupBy("client_id", block.alias("block"))
        .agg(
            F.min("date_order").alias("first_day"),
            F.max("date_order").alias("last_day"),
            count_distinct_days_in_block("date_order").alias("purchase_days"),
            F.sum("sales_net").alias("revenue"),
        )
    )


def block_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge rows from :func:`aggregate_purchase_blocks`."""
    return [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("purchase_days").alias("purchase_days"),
        money_sum("revenue").alias("revenue"),
    ]


def with_cadence(clients_df: DataFrame) -> DataFrame:
    """Add ``cadence``, derived from ``first_day``, ``last_day`` and ``purchase_days``."""
    cadence = floored_mean_gap("first_day", "last_day", F.col("purchase_days"))
    return clients_df.withColumn("cadence", cadence)


def client_cadence(lines_df: DataFrame) -> DataFrame:
    """Return each buyer's first and last purchase day, purchase day count, revenue and cadence."""
    return with_cadence(
        aggregate_purchase_blocks(lines_df)
        .groupBy("client_id")
        .agg(*block_merge_aggregates())
    )


def impute_cadence(clients_df: DataFrame) -> DataFrame:
    """Add ``avg_time_purchase``: the cadence, with nulls imputed as the mean over ``clients_df``."""
    clients_df = materialize(clients_df)
    mean_cadence = clients_df.agg(F.avg("cadence")).scalar()
    return clients_df.withColumn(
        "avg_time_purchase", F.coalesce("cadence", mean_cadence)
    )


def cadence_at_cutoff(lines_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the cadence of a snapshot's clients as of the cutoff, with missing values imputed."""
    buyers_df = client_cadence(filter_before_cutoff(lines_df, snapshot.cutoff))
    return (
        impute_cadence(
            buyers_df.select("client_id", "purchase_days", "cadence", "last_day")
        )
        .filter(F.col("last_day") >= day_literal(snapshot.window_start))
        .drop("last_day")
    )


def gap_summary(buyers_df: DataFrame) -> DataFrame:
    """Return a single row with the share of one-time buyers and the mean of all purchase gaps."""
    buyer_count = F.count("*")
    one_time_count = F.count_if(F.isnull("cadence"))
    gap_count = null_to_zero(F.sum(F.expr("greatest(purchase_days - 1, 0)")))
    return buyers_df.agg(
        buyer_count.alias("buyers"),
        one_time_count.alias("one_time_buyers"),
        safe_divide(one_time_count, buyer_count).alias("one_time_share"),
        gap_count.alias("gap_count"),
        safe_divide(F.sum(F.datediff("last_day", "first_day")), gap_count).alias(
            "mean_gap_days"
        ),
    )


def slow_clients(buyers_df: DataFrame, threshold: int = HORIZON_DAYS) -> DataFrame:
    """Return the buyers whose cadence is strictly above the threshold."""
    slow_df = buyers_df.filter(F.col("cadence") > threshold)
    return slow_df.select("client_id", "cadence", "purchase_days")


def revenue_with_cadence(buyers_df: DataFrame) -> DataFrame:
    """Return each buyer's revenue and cadence, imputing the maximum cadence for one-time buyers."""
    buyers_df = materialize(buyers_df.select("client_id", "revenue", "cadence"))
    max_cadence = buyers_df.agg(F.max("cadence")).scalar()
    return buyers_df.withColumns(
        {"cadence": F.coalesce("cadence", max_cadence), "one_time": F.isnull("cadence")}
    )


def cadence_histogram(buyers_df: DataFrame, bins: int = 100) -> DataFrame:
    """Count repeat buyers in equal-width bins over the cadence range, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by half a day on each side.
    """
    min_cadence = F.min("cadence").over(global_summary_window())
    max_cadence = F.max("cadence").over(global_summary_window())
    padding = (min_cadence == max_cadence).cast("bigint")
    # Half-day units keep the padded range in integers, avoiding rounding errors at bin edges.
    binned_df = (
        _aggregate_by_cadence(buyers_df.dropna(subset="cadence"))
        .withColumns(
            {
                "low": 2 * min_cadence - padding,
                "width": 2 * (max_cadence - min_cadence + padding),
            }
        )
        .withColumn(
            "bin_no",
            F.expr(f"least((2 * cadence - low) * {bins} DIV width + 1, {bins})"),
        )
    )
    bin_counts_df = binned_df.groupBy("low", "width", "bin_no").agg(
        F.sum("client_count").alias("clients")
    )
    return (
        bin_counts_df.groupBy("low", "width")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "clients"))).alias(
                "clients"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .selectExpr(
            "bin_no",
            f"(low + (bin_no - 1) * width / {bins}) / 2 AS lower_edge",
            f"(low + bin_no * width / {bins}) / 2 AS upper_edge",
            "coalesce(clients[bin_no], 0) AS client_count",
        )
    )


def cadence_curves(buyers_df: DataFrame) -> DataFrame:
    """Return client count and revenue by cadence, with cumulative shares.

    The client curve covers repeat buyers only. The revenue curve covers all buyers.
    """
    by_cadence_df = _aggregate_by_imputed_cadence(buyers_df)
    running_window = global_summary_window("cadence")
    total_window = global_summary_window()
    client_count = F.sum("client_count")
    revenue = F.sum("revenue")
    return by_cadence_df.select(
        "cadence",
        "client_count",
        safe_divide(
            client_count.over(running_window), client_count.over(total_window)
        ).alias("client_share_cum"),
        "revenue",
        revenue.over(running_window).cast(MONEY_TYPE).alias("revenue_cum"),
        safe_divide(revenue.over(running_window), revenue.over(total_window)).alias(
            "revenue_share_cum"
        ),
    )


def threshold_impact(buyers_df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the clients and revenue above each cadence threshold on :func:`cadence_curves`.

    ``clients_beyond`` extrapolates the share among repeat buyers to all buyers.
    """
    repeat_buyer_count = F.sum("client_count")

    def aggregate_for_threshold(threshold: int) -> Column:
        is_above = F.col("cadence") > threshold
        share_within = safe_divide(
            F.sum(F.when(~is_above, F.col("client_count")).otherwise(0)),
            repeat_buyer_count,
        )
        revenue = F.sum(F.when(is_above, F.col("revenue")).otherwise(0)).cast(
            MONEY_TYPE
        )
        return F.struct(
            F.lit(threshold).alias("threshold_days"),
            share_within.alias("client_share_within"),
            (1 - share_within).alias("client_share_beyond"),
            ((1 - share_within) * F.sum("buyer_count")).alias("clients_beyond"),
            revenue.alias("revenue_beyond"),
            safe_divide(revenue, F.sum("revenue")).alias("revenue_share_beyond"),
        )

    return aggregate_to_rows(
        _aggregate_by_imputed_cadence(buyers_df),
        map(aggregate_for_threshold, thresholds),
    )


def compare_churn_definitions(
    lines_df: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Cross-tabulate two churn definitions: slow cadence and no purchase in the final window."""
    cadence_class = (
        F.when(F.isnull("cadence"), "one_time")
        .when(F.col("cadence") > horizon, "slow")
        .otherwise("regular")
    )
    # Group by last day first to find the latest purchase without a second scan of the lines.
    days_inactive = F.datediff(
        F.max("last_day").over(global_summary_window()), "last_day"
    )
    observed_df = (
        client_cadence(filter_client_purchases(lines_df))
        .groupBy(cadence_class.alias("cadence_class"), "last_day")
        .agg(F.count("*").alias("clients"), F.sum("revenue").alias("revenue"))
        .withColumn("churn", days_inactive > horizon)
    )
    all_combinations_df = create_literal_df(
        lines_df.sparkSession,
        [
            {"cadence_class": name, "churn": churn}
            for name in ("one_time", "slow", "regular")
            for churn in (False, True)
        ],
        "cadence_class string, churn boolean",
    )
    return (
        observed_df.unionByName(all_combinations_df, allowMissingColumns=True)
        .groupBy("cadence_class", "churn")
        .agg(
            null_to_zero(F.sum("clients")).alias("client_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def _aggregate_by_cadence(buyers_df: DataFrame) -> DataFrame:
    """Aggregate buyers by cadence, including null. Returns at most one row per day of history."""
    return buyers_df.groupBy("cadence").agg(
        F.count("cadence").alias("client_count"),
        F.count("*").alias("buyer_count"),
        F.sum("revenue").alias("revenue"),
    )


def _aggregate_by_imputed_cadence(buyers_df: DataFrame) -> DataFrame:
    """Apply :func:`_aggregate_by_cadence`, imputing the maximum cadence for one-time buyers."""
    max_cadence = F.max("cadence").over(global_summary_window())
    return (
        _aggregate_by_cadence(buyers_df)
        .withColumn("cadence", F.coalesce("cadence", max_cadence))
        .dropna(subset="cadence")
        .groupBy("cadence")
        .agg(
            F.sum("client_count").alias("client_count"),
            F.sum("buyer_count").alias("buyer_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
