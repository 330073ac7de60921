"""Skew-aware joins between a large fact table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from holdfast.operators.sketches import frequent_values

# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4
# Keys with less than this share of the rows are left to Spark's AQE skew join handling.
_SMALLEST_HOT_SHARE = 0.001


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast_bytes: int | None = None,
    totals_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, using a broadcast or salted join to avoid skew.

    The lookup table is measured first and broadcast if it is small. Otherwise both sides are
    shuffled: hot keys are salted across all tasks, and only their lookup rows are replicated.
    ``how`` must be a join type driven by the left side: ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.

    Both inputs may be read twice, so materialize any that is expensive to compute. If ``facts`` is
    an aggregate, you can pass its source as ``totals_of`` instead. Hot keys are then detected in
    the source, since aggregation never increases a key's row count.
    """
    broadcast_threshold = (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )
    if estimate_size_bytes(lookup) <= broadcast_threshold:
        return facts.join(F.broadcast(lookup), list(on), how)

    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = _SALTS_PER_TASK * num_partitions
    key_source = facts if totals_of is None else totals_of
    is_hot_key = F.xxhash64(*on).isin(
        _hot_key_hashes(key_source, on, share=1 / (2 * num_partitions))
    )
    # Salt by partition ID: it spreads identical rows and, unlike a random salt, is stable on retry.
    salt = F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(
            lookup.withColumn("_salt", lookup_salts).hint("merge"), [*on, "_salt"], how
        )
        .drop("_salt")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of a DataFrame held in memory as a hash table."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(rows.columns)
    size_exprs = [
        _variable_length_bytes_sql(f"`{field.name}`", field.dataType)
        for field in rows.schema
    ]
    row_size_sql = " + ".join([f"{fixed_bytes}L", *size_exprs])
    return rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]


def _variable_length_bytes_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression for the bytes a value uses beyond its fixed eight-byte slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_sql = _variable_length_bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 16L, (total, element) -> total + 8 + {element_sql}), 0)"
    if isinstance(data_type, MapType):
        keys_sql = _variable_length_bytes_sql(
            f"map_keys({value})", ArrayType(data_type.keyType)
        )
        values_sql = _variable_length_bytes_sql(
            f"map_values({value})", ArrayType(data_type.valueType)
        )
        return f"{keys_sql} + {values_sql}"
    if isinstance(data_type, StructType):
        field_exprs = [
            _variable_length_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        ]
        return " + ".join([str(8 + 8 * len(field_exprs)), *field_exprs])
    return "0"


def _hot_key_hashes(facts: DataFrame, on: Sequence[str], share: float) -> list[int]:
    """Return hashes of the join keys, including null, found in at least ``share`` of the rows."""
    key_hashes = facts.select(F.xxhash64(*on).alias("key"))
    hot_keys = frequent_values(key_hashes, "key", max(share, _SMALLEST_HOT_SHARE))
    return [row.value for row in hot_keys.collect()]
