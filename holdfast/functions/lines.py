"""Expressions for classifying sales lines by transaction type, date range and order channel."""

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.days import Day, day_literal


def is_purchase() -> Column:
    """Check for a positive amount. A zero or null amount is neither a purchase nor a return."""
    return F.expr("sales_net > 0")


def is_return() -> Column:
    """Check for a negative amount."""
    return F.expr("sales_net < 0")


def has_client_and_order_date() -> Column:
    """Check that both the client ID and the order date are non-null."""
    return F.expr("client_id IS NOT NULL AND date_order IS NOT NULL")


def is_ordered_between(start: Day, end: Day) -> Column:
    """Check that the order date is in the half-open range ``[start, end)``."""
    order_date = F.col("date_order")
    return (order_date >= day_literal(start)) & (order_date < day_literal(end))


def units() -> Column:
    """Return the quantity with null and NaN replaced by 0, so that it is safe to sum."""
    return F.expr("nanvl(coalesce(quantity, 0D), 0D)")


def channel_column(channel: str) -> str:
    """Return the name of a channel's order count column.

    Channels are free text. Any value that is not already a lowercase slug gets a checksum suffix,
    so ``web``, ``Web`` and ``web `` get distinct names regardless of which other channels exist.
    """
    slug = re.sub(r"[^a-z0-9]+", "_", channel.lower()).strip("_")
    if slug and slug == channel:
        return f"channel_{slug}"
    return f"channel_{slug}_{zlib.crc32(channel.encode()):08x}"


def channel_columns(channels: Sequence[str]) -> list[str]:
    """Return the column name for each channel, raising ``ValueError`` on a name collision."""
    names = [channel_column(channel) for channel in channels]
    if len(set(names)) < len(names):
        raise ValueError(f"two channels share a column name: {list(channels)}")
    return names


def channel_counts(
    channels: Sequence[str], condition: Column | None = None
) -> list[Column]:
    """Build aggregates that count sales lines per channel, optionally filtered by ``condition``."""
    channel = F.col("order_channel")
    if condition is not None:
        channel = F.when(condition, channel)
    return [
        F.count_if(channel == value).alias(name)
        for value, name in zip(channels, channel_columns(channels))
    ]
