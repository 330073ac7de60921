"""Explain gradient-boosted tree churn predictions with per-feature contributions.

Each split on a client's decision path changes the tree's expected output, and that change is
attributed to the split feature. Summed over all trees, a client's contributions plus the model's
base value equal exactly the log-odds of its score.
"""

from collections.abc import Iterator, Mapping

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.config import SCORE_THRESHOLD
from holdfast.functions.constants import typed_literal
from holdfast.models.classifier import ChurnModel
from holdfast.operators.metrics import is_at_risk
from holdfast.sources import folders
from holdfast.workspace import new_scratch_path


def feature_contributions(model: ChurnModel, clients_df: DataFrame) -> DataFrame:
    """Add ``preds`` and an array of log-odds ``contributions`` in the model's feature order."""
    leaf_lookup = typed_literal(
        _compute_leaf_contributions(clients_df.sparkSession, model),
        "array<array<array<double>>>",
    )
    tree_contributions = F.zip_with(
        leaf_lookup, "leaves", lambda tree, leaf: tree[leaf.cast("int")]
    )
    contributions = F.aggregate(
        tree_contributions,
        F.array_repeat(F.lit(0.0), len(model.features)),
        lambda acc, x: F.zip_with(acc, x, lambda left, right: left + right),
    )
    scored_df = model.score(clients_df, leaf_column="leaves")
    return scored_df.withColumn("contributions", contributions).drop("leaves")


def top_risk_reasons(
    model: ChurnModel,
    clients_df: DataFrame,
    top_n: int = 3,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Return the features with the largest positive contributions for each at-risk client.

    ``reason_rank`` starts at 1. ``contribution`` is in log-odds, and ``odds_factor`` is the
    equivalent multiplier on the odds of churn. A client with no positive contribution gets one row
    with a null reason.
    """
    reason_structs = ", ".join(
        f"struct(contributions[{index}] AS contribution, '{name}' AS feature, "
        f"double({name}) AS feature_value)"
        for index, name in enumerate(model.features)
    )
    positive_reasons = (
        f"filter(array({reason_structs}), reason -> reason.contribution > 0)"
    )
    top_reasons = f"slice(sort_array({positive_reasons}, false), 1, {top_n})"
    return (
        feature_contributions(model, clients_df)
        .filter(is_at_risk(threshold))
        .selectExpr(
            "client_id",
            "preds",
            f"posexplode_outer({top_reasons}) AS (position, reason)",
        )
        .selectExpr(
            "client_id",
            "preds",
            "position + 1 AS reason_rank",
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
            "exp(reason.contribution) AS odds_factor",
        )
    )


def _compute_leaf_contributions(
    spark: SparkSession, model: ChurnModel
) -> list[list[list[float]]]:
    """Return contributions indexed by tree, leaf and feature. Size depends only on the model."""
    if not isinstance(model.classifier, GBTClassificationModel):
        raise TypeError("only boosted trees can be explained")
    # PySpark only exposes tree nodes through the saved model files.
    model_path = new_scratch_path(spark, "trees")
    model.classifier.save(model_path)
    trees = [{} for _ in model.classifier.treeWeights]
    for row in spark.read.parquet(folders.join(model_path, "data")).collect():
        trees[row.treeID][row.nodeData.id] = row.nodeData
    # Spark's GBT margin is half the log-odds, so double the tree weights.
    return [
        list(
            _iter_leaf_contributions(
                nodes, nodes[0], 2 * weight, [0.0] * len(model.features)
            )
        )
        for nodes, weight in zip(trees, model.classifier.treeWeights)
    ]


def _iter_leaf_contributions(
    nodes: Mapping[int, Row], node: Row, scale: float, contributions: list[float]
) -> Iterator[list[float]]:
    """Yield contributions for each leaf under ``node``, in Spark's left-to-right leaf order."""
    if node.leftChild < 0:
        yield contributions
        return
    for child in (nodes[node.leftChild], nodes[node.rightChild]):
        child_contributions = list(contributions)
        child_contributions[node.split.featureIndex] += scale * (
            child.prediction - node.prediction
        )
        yield from _iter_leaf_contributions(nodes, child, scale, child_contributions)
