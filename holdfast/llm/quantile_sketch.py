"""Mergeable relative-error quantile sketches as DataFrames (DDSketch, Masson et al., 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically. It has a few
hundred rows regardless of input size, and sketches merge by summing their counts, so the result
is independent of partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Bucket for zero and all values below roughly 1e-9.
_ZERO_BUCKET = -1000


def sketch_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a sketch of the non-null ``value`` per key, as rows of ``bucket`` and ``count``."""
    bucket = F.greatest(
        F.ceil(F.ln("value") / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return df.filter("value IS NOT NULL").groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained keys or multiple batches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's value ``count`` and its estimated quantile at each named probability."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_estimate = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    value = F.when(F.col("bucket") > _ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    by_key = sketches.withColumn("reached", cdf).groupBy(*keys)
    return by_key.agg(F.sum("count").alias("count"), *quantiles)
