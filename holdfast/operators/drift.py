"""Measure feature drift between a model's training data and the data it scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ordering import in_order
from holdfast.operators.reshape import unpivot_numeric_columns

_SPLITS = ("train", "test")


def feature_drift(splits_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's mean per split and the Kolmogorov-Smirnov distance between splits.

    ``max_cdf_gap`` is 0 for identical distributions and 1 for distributions that do not overlap.
    """
    counts_df = (
        unpivot_numeric_columns(splits_df, features, ids=["split"])
        .groupBy(F.col("column_name").alias("feature"), "value")
        .agg(
            *[
                F.expr(f"count(value) FILTER (WHERE split = '{s}') AS {s}")
                for s in _SPLITS
            ]
        )
    )
    ranked_df = in_order(counts_df, ["value"], ["feature"]).running_totals(
        train_rank=F.col("train"), test_rank=F.col("test")
    )
    cdf_gap = "try_divide(train_rank, train_rank_total) - try_divide(test_rank, test_rank_total)"
    return ranked_df.groupBy("feature").agg(
        *[F.expr(f"sum({s}) AS {s}_count") for s in _SPLITS],
        *[
            F.expr(f"try_divide(sum(value * nullif({s}, 0)), sum({s})) AS {s}_mean")
            for s in _SPLITS
        ],
        F.expr(f"max(abs({cdf_gap})) AS max_cdf_gap"),
    )
