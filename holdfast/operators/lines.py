"""Filtering and encoding of sales lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import MAX_CHANNELS
from holdfast.errors import SetupError
from holdfast.functions.days import Day, calendar_day, day_literal
from holdfast.functions.lines import (
    channel_columns,
    has_client_and_order_date,
    is_purchase,
    is_return,
    is_ordered_between,
)
from holdfast.operators.joins import lookup_join
from holdfast.workspace import materialize


def parse_order_date(lines: DataFrame, pattern: str | None = None) -> DataFrame:
    """Convert ``date_order`` from a string or timestamp to a date.

    ``pattern`` is a Spark datetime pattern; the default is ISO. Unparseable values fail the job.
    """
    raw_date = F.col("date_order")
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable order date: "), raw_date.cast("string"))
    )
    parsed = calendar_day(raw_date, lines.schema["date_order"].dataType, pattern)
    return lines.withColumn(
        "date_order", F.coalesce(parsed, F.when(raw_date.isNotNull(), parse_error))
    )


def filter_before_cutoff(lines: DataFrame, cutoff: Day | None) -> DataFrame:
    """Filter to lines ordered strictly before ``cutoff``, or keep all lines if it is ``None``."""
    return (
        lines
        if cutoff is None
        else lines.filter(F.col("date_order") < day_literal(cutoff))
    )


def filter_time_window(lines: DataFrame, start: Day, end: Day) -> DataFrame:
    """Filter to lines with an order date in the half-open range ``[start, end)``."""
    return lines.filter(is_ordered_between(start, end))


def purchase_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a positive amount, even if the client ID or order date is null."""
    return lines.filter(is_purchase())


def return_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a negative amount, even if the client ID or order date is null."""
    return lines.filter(is_return())


def filter_client_purchases(lines: DataFrame) -> DataFrame:
    """Filter to purchases with a client ID and order date. Only these prevent a churn label."""
    return purchase_lines(lines).filter(has_client_and_order_date())


def filter_client_activity(lines: DataFrame) -> DataFrame:
    """Filter to purchases and returns with a client ID and order date."""
    return lines.filter("sales_net != 0").filter(has_client_and_order_date())


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return one row per client and purchase date."""
    return filter_client_purchases(lines).select("client_id", "date_order").distinct()


def get_distinct_clients(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null client IDs, regardless of amount or order date."""
    return lines.select("client_id").dropna().distinct()


def filter_client_history(
    lines: DataFrame, clients: DataFrame, cutoff: Day
) -> DataFrame:
    """Filter to the given clients' lines before ``cutoff``, ignoring duplicates in ``clients``."""
    client_ids = materialize(clients.select("client_id").distinct())
    return lookup_join(
        filter_before_cutoff(lines, cutoff), client_ids, ["client_id"], "left_semi"
    )


def discover_channels(lines: DataFrame, at_most: int = MAX_CHANNELS) -> list[str]:
    """Return the sorted, distinct purchase channels.

    Each channel becomes a column, so finding more than ``at_most`` raises ``SetupError``.
    """
    rows = (
        purchase_lines(lines)
        .select("order_channel")
        .dropna()
        .distinct()
        .take(at_most + 1)
    )
    if len(rows) > at_most:
        raise SetupError(
            f"the lines use more than {at_most} channels; list those that matter or raise the limit"
        )
    return sorted(row.order_channel for row in rows)


def one_hot_encode_channels(
    lines: DataFrame, channels: Sequence[str] | None = None
) -> DataFrame:
    """One-hot encode each purchase's channel as 0/1 columns that can be summed by any key.

    ``channels`` defaults to those found in the data. A purchase with an unlisted or null channel
    counts only towards ``nr_orders``.
    """
    if channels is None:
        channels = discover_channels(lines)
    indicators = [
        F.col("order_channel").eqNullSafe(channel).cast("bigint").alias(name)
        for channel, name in zip(channels, channel_columns(channels))
    ]
    return purchase_lines(lines).select(
        "client_id",
        "date_order",
        "sales_net",
        "quantity",
        *indicators,
        F.expr("1L AS nr_orders"),
    )
