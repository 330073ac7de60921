"""Schema definitions for all inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from holdfast.errors import SchemaError


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per sales line. There is no primary key, so duplicate lines are all counted.
SALES_LINES = _schema(
    date_order=DateType(),
    date_invoice=DateType(),
    product_id=LongType(),
    client_id=LongType(),
    sales_net=DecimalType(18, 4),
    quantity=DoubleType(),
    order_channel=StringType(),
    branch_id=LongType(),
)

# Subset of the sales line columns: the client, date and amount of a purchase or return.
CLIENT_LINES = StructType(
    [SALES_LINES[n] for n in ("client_id", "date_order", "sales_net")]
)

# Sales lines with the load date of their delivery batch.
DELIVERED_LINES = StructType([*SALES_LINES, StructField("load_date", DateType())])

# Client ratings from the sales team; a client may be listed more than once.
RATINGS = _schema(client_id=LongType(), quali_relation=StringType())

RATING_EDITS = _schema(
    update_id=LongType(),
    client_id=LongType(),
    changed_at=TimestampNTZType(),
    is_deleted=BooleanType(),
    quali_relation=StringType(),
)

# Churn probabilities from any model; rows with the same score_date form one scoring run.
SCORE_FEED = _schema(client_id=LongType(), score_date=DateType(), preds=DoubleType())

ACCOUNTS = _schema(client_id=LongType(), trade=StringType(), size_band=StringType())

PRODUCTS = _schema(product_id=LongType(), product_family=StringType())

BRANCHES = _schema(branch_id=LongType(), sales_area=StringType())

# Text files stored as a table, one row per line; line 1 of each file is its header.
FILE_ARCHIVE = _schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns by name, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual} instead of {expected}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.selectExpr(*schema.names)
