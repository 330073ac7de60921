"""Conform a table with different column names and types to the sales line schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from holdfast.errors import SchemaError
from holdfast.functions.days import calendar_day
from holdfast.functions.numbers import nan_to_null
from holdfast.schemas import SALES_LINES
from holdfast.sources.delimited import SALES_FILES, LoadedFiles

_DATE_CASTABLE_TYPES = (DateType, TimestampType, TimestampNTZType, StringType, NullType)
_NUMERIC_CASTABLE_TYPES = (NumericType, StringType, NullType)


def conform_sales(
    df: DataFrame,
    output: str,
    mapping: Mapping[str, str] | None = None,
    date_format: str | None = None,
    source_name: str = "table",
) -> LoadedFiles:
    """Write ``df`` as typed sales lines plus quarantined rows, overwriting any previous output.

    ``mapping`` supplies a source column or SQL expression, such as ``NULL``, for each sales line
    column missing from ``df``. Dates may be timestamps, or strings in ``date_format``. Amounts are
    rounded to four decimal places, half away from zero, and NaN is treated as null. Rows with a
    value that is infinite or cannot be cast are quarantined as JSON.
    """
    mapping = dict(mapping or {})
    columns = SALES_LINES.names
    errors = [
        f"{name} is missing" for name in columns if name not in (*mapping, *df.columns)
    ]
    errors += [
        f"{name} is no column of sales lines" for name in mapping if name not in columns
    ]
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")

    mapped = df.select(
        *[F.expr(mapping.get(name, name)).alias(name) for name in columns]
    )
    float_columns = [
        name for name, dtype in mapped.dtypes if dtype in ("float", "double")
    ]
    mapped = mapped.withColumns({name: nan_to_null(name) for name in float_columns})
    cast_columns = {
        source.name: _try_cast_column(source, target.dataType, date_format)
        for source, target in zip(mapped.schema, SALES_LINES)
    }
    cast_failures = [
        F.when(F.isnotnull(name) & value.isNull(), name)
        for name, value in cast_columns.items()
    ]
    is_valid = F.isnull("bad_column")
    parsed = mapped.withColumn("bad_column", F.coalesce(*cast_failures)).select(
        F.lit(source_name).alias("file_name"),
        *[F.when(is_valid, value).alias(name) for name, value in cast_columns.items()],
        F.when(~is_valid, F.to_json(F.struct(*columns))).alias("line_text"),
        F.when(~is_valid, "bad_value").alias("reason"),
        "bad_column",
        F.when(is_valid, "accepted").otherwise("quarantined").alias("status"),
    )
    loaded = LoadedFiles(df.sparkSession, output, SALES_FILES)
    loaded.replace(parsed)
    return loaded


def _try_cast_column(
    source: StructField, target_type: DataType, date_format: str | None
) -> Column:
    """Cast the column to ``target_type``, returning null for values that cannot be converted."""
    value = F.col(source.name)
    match target_type:
        case StringType():
            return value.cast("string")
        case DateType() if isinstance(source.dataType, _DATE_CASTABLE_TYPES):
            return calendar_day(value, source.dataType, date_format)
        case LongType() if isinstance(source.dataType, FractionalType):
            return F.when(value % 1 == 0, value.try_cast(target_type))
        case DoubleType() if isinstance(source.dataType, _NUMERIC_CASTABLE_TYPES):
            return F.when(
                F.abs(value.try_cast(target_type)) < float("inf"),
                value.try_cast(target_type),
            )
        case LongType() | DecimalType() if isinstance(
            source.dataType, _NUMERIC_CASTABLE_TYPES
        ):
            return value.try_cast(target_type)
    type_names = source.dataType.simpleString(), target_type.simpleString()
    raise SchemaError(
        f"{source.name} is {type_names[0]}, which cannot be read as {type_names[1]}"
    )
