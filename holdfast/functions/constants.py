"""Helpers for embedding small Python values, such as parameters and fold dates, in a query plan."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a literal of a nested type; lists become arrays and dictionaries become structs."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of literal rows. Unlike ``createDataFrame``, it needs no Python worker."""
    literal_rows = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(literal_rows))
