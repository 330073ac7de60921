"""Date expressions.

Distinct days are counted with bitmasks: dates are bucketed into blocks of at most 64 days, and
each day in a block maps to one bit of an integer. Partial aggregation then reduces any number of
a client's sales lines to one small row per block before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import total_ordering

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

BLOCK_DAYS = 64

# Number of days in the 400-year cycle after which the Gregorian calendar repeats.
_GREGORIAN_CYCLE_DAYS = 146_097
_SECONDS_PER_DAY = 86_400


@total_ordering
@dataclass(frozen=True)
class OutOfRangeDay:
    """A date outside years 1 to 9999, supported by Spark but not by Python's ``date``.

    Window bounds can reach such dates when a sales line has a sentinel date such as 9999-12-31.
    """

    ordinal: int

    def toordinal(self) -> int:
        return self.ordinal

    def __lt__(self, other: "Day") -> bool:
        return self.ordinal < other.toordinal()

    def __str__(self) -> str:
        cycle_date = _to_first_gregorian_cycle(self)
        return f"{cycle_date.year + (self.ordinal - 1) // _GREGORIAN_CYCLE_DAYS * 400:+05d}-{cycle_date:%m-%d}"


Day = date | OutOfRangeDay


def add_days(day: Day, days: int) -> Day:
    """Return ``day`` shifted by ``days``, which may be negative."""
    ordinal = day.toordinal() + days
    is_in_range = date.min.toordinal() <= ordinal <= date.max.toordinal()
    return date.fromordinal(ordinal) if is_in_range else OutOfRangeDay(ordinal)


def first_of_next_month(day: Day) -> Day:
    """Return the first day of the month following ``day``."""
    next_month_date = add_days(day, 32 - _to_first_gregorian_cycle(day).day)
    return add_days(next_month_date, 1 - _to_first_gregorian_cycle(next_month_date).day)


def day_literal(day: Day) -> Column:
    """Return a date literal that supports predicate pushdown."""
    return F.expr(f"DATE '{day}'")


def calendar_day(
    value: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Convert a date, timestamp or string to a date, or null if it cannot be parsed.

    The result is independent of the session time zone: zone-aware timestamps are read in UTC.
    ``pattern`` is a Spark datetime pattern for parsing strings.
    """
    if isinstance(data_type, TimestampType):
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(value) / _SECONDS_PER_DAY).cast("int")
        )
    if isinstance(data_type, StringType) and pattern:
        return F.try_to_date(value, pattern)
    return value.try_cast("date")


def day_block(day: Column | str, block_days: int = BLOCK_DAYS) -> Column:
    """Return the index of the ``block_days``-day block containing ``day``, from the Unix epoch."""
    return F.floor(F.unix_date(day) / block_days).cast("int")


def count_distinct_days_in_block(day: Column | str) -> Column:
    """Count the distinct non-null dates in a group, which must span at most ``BLOCK_DAYS`` days."""
    bit_position = F.pmod(F.unix_date(day), F.lit(BLOCK_DAYS))
    day_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    return F.coalesce(F.bit_count(F.bit_or(day_mask)), F.lit(0))


def period_number(date_col: str, boundaries: Sequence[Day]) -> Column:
    """Count the ascending ``boundaries`` on or before ``date_col``, using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        left_sql = build_search_sql(low, mid)
        right_sql = build_search_sql(mid + 1, high)
        return f"IF({date_col} < DATE '{boundaries[mid]}', {left_sql}, {right_sql})"

    return F.expr(build_search_sql(0, len(boundaries)))


def floored_mean_gap(
    first_day: Column | str, last_day: Column | str, num_days: Column
) -> Column:
    """Return the floored mean gap in days between ``num_days`` distinct dates; null if under two.

    The gaps sum to ``last_day`` minus ``first_day``, so no sort is needed.
    """
    return F.when(
        num_days > 1, F.floor(F.datediff(last_day, first_day) / (num_days - 1))
    ).cast("int")


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def _to_first_gregorian_cycle(day: Day) -> date:
    return date.fromordinal((day.toordinal() - 1) % _GREGORIAN_CYCLE_DAYS + 1)
