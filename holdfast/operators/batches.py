"""Split a stored table into batches for incremental ingestion."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCH_COUNT = 3

# Number of distinct keys sampled to choose the boundaries. This only affects batch balance.
_POSITION_SAMPLE_SIZE = 1000


def compute_batch_boundaries(
    df: DataFrame, batch_key: Column, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[str]:
    """Return the lower bound of every batch except the first, as strings.

    Each batch gets roughly the same number of distinct values of ``batch_key``, which may be a
    date, number or string.
    """
    keys_df = df.select(batch_key.alias("position")).dropna().distinct()
    sample_df = keys_df.orderBy(F.xxhash64("position")).limit(_POSITION_SAMPLE_SIZE)
    keys = sorted(row.position for row in sample_df.collect())
    boundary_indices = {len(keys) * i // num_batches for i in range(num_batches)} - {0}
    return [str(keys[index]) for index in sorted(boundary_indices)]


def split_at_boundaries(
    df: DataFrame, batch_key: Column, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into ascending key ranges, using filters that support predicate pushdown.

    Every row belongs to exactly one batch, and rows with the same key stay together. Rows with a
    null key go in the last batch.
    """
    if not boundaries:
        return [df]
    bounds = [
        F.lit(value).cast(df.select(batch_key).schema[0].dataType)
        for value in boundaries
    ]
    inner_predicates = [
        (batch_key >= start) & (batch_key < end) for start, end in pairwise(bounds)
    ]
    predicates = [
        batch_key < bounds[0],
        *inner_predicates,
        (batch_key >= bounds[-1]) | batch_key.isNull(),
    ]
    return [df.filter(predicate) for predicate in predicates]


def split_into_batches(
    df: DataFrame, batch_key: Column, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split a table into at most ``num_batches`` batches by ascending ``batch_key``."""
    return split_at_boundaries(
        df, batch_key, compute_batch_boundaries(df, batch_key, num_batches)
    )
