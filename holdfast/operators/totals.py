"""Purchase and return totals per client. Each is a single aggregation over transaction lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import CHANNELS
from holdfast.functions.lines import (
    channel_counts,
    is_purchase,
    is_return,
    is_ordered_between,
    units,
)
from holdfast.functions.numbers import money_sum, null_to_zero, safe_divide
from holdfast.operators.joins import lookup_join
from holdfast.operators.lines import (
    filter_before_cutoff,
    filter_client_activity,
    filter_client_purchases,
    filter_time_window,
)
from holdfast.workspace import materialize

# Measures aggregated over purchases: amount, quantity and line count.
PURCHASE_MEASURES = ("sales_net", "quantity", "nr_orders")


def purchase_aggregates(
    condition: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Build aggregate expressions for ``PURCHASE_MEASURES``, filtered by ``condition`` if given."""
    condition = F.lit(True) if condition is None else condition
    return [
        money_sum(F.when(condition, F.col("sales_net"))).alias(f"{prefix}sales_net"),
        null_to_zero(F.sum(F.when(condition, units()))).alias(f"{prefix}quantity"),
        F.count_if(condition).alias(f"{prefix}nr_orders"),
    ]


def history_share_columns() -> dict[str, Column]:
    """Build ``perc_x = x / history_x`` for each purchase measure."""
    return {
        f"perc_{name}": safe_divide(name, f"history_{name}")
        for name in PURCHASE_MEASURES
    }


def daily_rollup(lines: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Aggregate purchase totals and per-channel order counts by client and day."""
    amount, quantity, order_count = purchase_aggregates()
    return (
        filter_client_purchases(lines)
        .groupBy("client_id", "date_order")
        .agg(amount, quantity, *channel_counts(channels), order_count)
    )


def window_totals(
    lines: DataFrame, start: date, end: date, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Aggregate purchase totals and per-channel order counts for each buyer in ``[start, end)``."""
    amount, quantity, order_count = purchase_aggregates()
    return (
        filter_time_window(filter_client_purchases(lines), start, end)
        .groupBy("client_id")
        .agg(amount, quantity, *channel_counts(channels), order_count)
    )


def history_totals(lines: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each client's purchase totals over all days before ``cutoff``."""
    history = filter_before_cutoff(filter_client_purchases(lines), cutoff)
    return history.groupBy("client_id").agg(*purchase_aggregates())


def history_shares(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each client's purchases in ``[start, end)`` as a share of all those before ``end``.

    Only clients with a purchase in the window are included. A share that is low relative to the
    client's tenure indicates declining purchases.
    """
    return (
        filter_before_cutoff(filter_client_purchases(lines), end)
        .groupBy("client_id")
        .agg(
            *purchase_aggregates(is_ordered_between(start, end)),
            *purchase_aggregates(prefix="history_"),
        )
        .filter("nr_orders > 0")
        .withColumns(history_share_columns())
    )


def return_stats(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each client's return line count and return-to-purchase line ratio before ``end``.

    The ``_now`` columns count from ``start``. A ratio can exceed 1, and is null without purchases.
    """
    in_window = is_ordered_between(start, end)
    return_count = F.count_if(is_return())
    window_return_count = F.count_if(is_return() & in_window)
    return (
        filter_before_cutoff(filter_client_activity(lines), end)
        .groupBy("client_id")
        .agg(
            return_count.alias("return_count"),
            safe_divide(return_count, F.count_if(is_purchase())).alias("ret_pct"),
            window_return_count.alias("return_count_now"),
            safe_divide(
                window_return_count, F.count_if(is_purchase() & in_window)
            ).alias("ret_pct_now"),
        )
    )


def channel_mix(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Count purchases in ``[start, end)`` by client and channel.

    The result is in long format to support arbitrary channel names. Purchases with a null channel
    get no row but count in the denominator of ``order_share``.
    """
    channel_orders = materialize(
        filter_time_window(filter_client_purchases(lines), start, end)
        .groupBy("client_id", "order_channel")
        .agg(F.count("*").alias("nr_orders"))
    )
    # Channel is free text with unbounded cardinality, so avoid a window partitioned by client.
    client_totals = channel_orders.groupBy("client_id").agg(
        F.sum("nr_orders").alias("all_orders")
    )
    return lookup_join(
        channel_orders.dropna(subset="order_channel"), client_totals, ["client_id"]
    ).select(
        "client_id",
        "order_channel",
        "nr_orders",
        safe_divide("nr_orders", "all_orders").alias("order_share"),
    )
