"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1

# Names of the columns returned by :func:`row_key`.
ROW_KEY_COLUMNS = ("key_id", "key_content")


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Give the columns of ``rows`` temporary names and append ``working_cols``."""
    temp_names = [f"_carried_{index}" for index in range(len(rows.columns))]
    return rows.select("*", *working_cols.values()).toDF(*temp_names, *working_cols)


def restore_columns(
    df: DataFrame, original_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo :func:`stash_columns` and add ``result_cols``, replacing columns of the same name."""
    restored_cols = [
        result_cols.get(name.lower(), F.col(f"_carried_{index}")).alias(name)
        for index, name in enumerate(original_df.columns)
    ]
    input_names = {name.lower() for name in original_df.columns}
    new_cols = [
        col.alias(name) for name, col in result_cols.items() if name not in input_names
    ]
    return df.select(*restored_cols, *new_cols)


def row_key(*extra_cols: Column) -> dict[str, Column]:
    """Return a non-null, two-column document key that tolerates null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and content share a key.
    """
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return dict(zip(ROW_KEY_COLUMNS, (key_id, F.xxhash64("text", *extra_cols))))


def group_key(*columns: Column | str) -> Column:
    """Serialise the columns into a single string for use as a null-safe join key."""
    return F.to_json(F.array(*columns).cast("array<string>"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression inlined in a ``transform`` or ``filter`` lambda would otherwise be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
