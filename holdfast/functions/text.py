"""Strict parsing of delimited text into typed values.

Spark's casts trim whitespace and accept values such as ``1e3`` or ``2024-1``. In a sales file these
indicate corrupt data, so each value is validated against a regex before it is cast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
)

# Field values that are treated as null.
NULL_TOKENS = ("", "NaN", "NA", "NULL")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_TIME_PATTERN = " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_PATTERN})?\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A field is quoted if it starts with a double quote; embedded quotes are escaped by doubling.
    """
    escaped_sep = re.escape(separator)
    field_pattern = rf'("(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+){escaped_sep}'
    terminated_line = F.concat(line, F.lit(separator))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern})*+\z"), fields
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def missing_to_null(field: Column) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def parse_day(text: Column, date_formats: Sequence[str] = ()) -> Column:
    """Parse a ``yyyy-MM-dd`` date, dropping any trailing time; return null if it is invalid.

    ``date_formats`` are Spark datetime patterns to try as fallbacks.
    """
    iso_date = F.when(
        text.rlike(_DATE_PATTERN), F.substring_index(text, " ", 1).try_cast("date")
    )
    if not date_formats:
        return iso_date
    date_text = F.regexp_replace(text, rf"{_TIME_PATTERN}\z", "")
    fallback_date = F.coalesce(
        *[F.try_to_date(date_text, pattern) for pattern in date_formats]
    )
    return F.coalesce(
        iso_date, F.when(F.year(fallback_date).between(1, 9999), fallback_date)
    )


def parse_value(
    text: Column,
    data_type: DataType,
    date_formats: Sequence[str] = (),
    decimal_mark: str = ".",
) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid for that type.

    Numbers may use either ``decimal_mark`` or a point as the decimal separator.
    """
    if decimal_mark != "." and isinstance(data_type, FractionalType):
        text = F.replace(text, F.lit(decimal_mark), F.lit("."))
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_day(text, date_formats)
        case LongType():
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case DecimalType():
            return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
        case DoubleType():
            value = text.try_cast(data_type)
            return F.when(
                text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
            )
    raise TypeError(f"cannot read {data_type.simpleString()} from text")
