"""Numeric expressions that follow the library's conventions for nulls and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep monetary totals as decimals so that they do not depend on summation order.
MONEY_TYPE = "decimal(38,4)"


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a monetary amount, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return F.nanvl(value, F.lit(None))
