"""Evaluation metrics for churn scores. Scores are never binned, so every metric is exact.

Input DataFrames have a score in ``preds`` and a boolean ``churn`` label. Functions that accept
``groups``, such as the fold or the run, evaluate each group separately in the same pass.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.config import SCORE_THRESHOLD
from holdfast.functions.numbers import null_to_zero, safe_divide
from holdfast.operators.ordering import OrderedRows, in_order, global_summary_window
from holdfast.operators.reshape import unpivot_numeric_columns
from holdfast.session import shuffles_split
from holdfast.workspace import materialize

# Confusion matrix cells, with churn as the positive class.
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

# In the worst case every score is distinct and takes a row in a task's hash table and sort.
_SCORES_PER_TASK = 500_000


def ranking_shuffle_partitions(
    spark: SparkSession, scores: int
) -> AbstractContextManager[None]:
    """Size shuffle partitions within a ``with`` block for ranking the given number of scores."""
    return shuffles_split(spark, scores // _SCORES_PER_TASK)


def is_at_risk(threshold: float = SCORE_THRESHOLD, score: str = "preds") -> Column:
    """Return a predicate that is true when the score is strictly above the threshold."""
    return F.col(score) > threshold


def flag_at_risk(scored: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Add the boolean prediction column ``at_risk``."""
    return scored.withColumn("at_risk", is_at_risk(threshold))


def with_balanced_accuracy(confusion_counts: DataFrame) -> DataFrame:
    """Add ``balanced_accuracy`` from ``CONFUSION_CELLS``: mean recall of the classes present."""
    sensitivity = F.expr("try_divide(tp, tp + fn)")
    specificity = F.expr("try_divide(tn, tn + fp)")
    mean_recall = F.coalesce((sensitivity + specificity) / 2, sensitivity, specificity)
    return confusion_counts.withColumn("balanced_accuracy", mean_recall)


def confusion_matrix(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute the four confusion matrix counts and the balanced accuracy."""
    class_indicators = scored.withColumns(
        {"churners": F.expr("bigint(churn)"), "stayers": F.expr("bigint(NOT churn)")}
    )
    return with_balanced_accuracy(
        class_indicators.groupBy(*groups).agg(*_confusion_aggregates(threshold))
    )


def evaluate(
    scored: DataFrame, groups: Sequence[str] = (), threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute :func:`confusion_matrix` plus ``churners``, ``non_churners`` and ``auroc``.

    ``auroc`` is the probability that a churner scores higher than a non-churner, with ties
    counting as half. It is null unless both classes are present.
    """
    ranked = _count_classes_by_score(scored, groups).running_totals(
        caught=F.col("churners")
    )
    concordant_pairs = F.expr("sum(stayers * (caught - churners / 2))")
    total_pairs = F.expr("double(sum(churners)) * sum(stayers)")
    return with_balanced_accuracy(
        ranked.groupBy(*groups).agg(
            null_to_zero(F.sum("churners")).alias("churners"),
            null_to_zero(F.sum("stayers")).alias("non_churners"),
            safe_divide(concordant_pairs, total_pairs).alias("auroc"),
            *_confusion_aggregates(threshold),
        )
    )


def roc_curve(scored: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """Compute the ROC curve: the origin, then one point per distinct score in descending order.

    ``drop_intermediate`` drops points whose incoming and outgoing steps are identical.
    """
    steps = _count_classes_by_score(scored, ())
    keep_point = F.lit(True)
    if drop_intermediate:
        step = F.struct("stayers", "churners")
        max_score = steps.rows.agg(F.max("preds")).first()[0]
        steps = steps.with_next("next_step", step)
        keep_point = ~step.eqNullSafe(F.col("next_step")) | (
            F.col("preds") == F.lit(max_score)
        )
    points = materialize(
        steps.running_totals(
            point_no=keep_point.cast("bigint"),
            fp=F.col("stayers"),
            tp=F.col("churners"),
        ).filter(keep_point)
    )
    origin = points.selectExpr(
        "0L AS point_no",
        "0L AS fp",
        "0L AS tp",
        "max(fp_total) AS fp_total",
        "max(tp_total) AS tp_total",
    )
    return origin.unionByName(points, allowMissingColumns=True).selectExpr(
        "point_no",
        "preds AS threshold",
        "fp",
        "tp",
        "try_divide(fp, fp_total) AS fpr",
        "try_divide(tp, tp_total) AS tpr",
    )


def metric_summary(
    results: DataFrame, metrics: Sequence[str] = ("balanced_accuracy", "auroc")
) -> DataFrame:
    """Compute unweighted summary statistics per metric across folds or runs, ignoring nulls."""
    return (
        unpivot_numeric_columns(results, metrics)
        .groupBy(F.col("column_name").alias("metric"))
        .agg(
            F.expr("count(value) AS run_count"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_pop(value) AS std_dev"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute :func:`confusion_matrix` at every threshold from 1% to 99% and flag the best one.

    Each row is counted once, in the bucket of the highest threshold that flags it. All matrices
    are derived from cumulative sums over those 100 buckets.
    """
    rounded_pct = "int(rint(preds * 100))"
    bucketed = scored.selectExpr(
        f"greatest(0, least(99, {rounded_pct} - int(preds <= {rounded_pct} / 100))) AS threshold_pct",
        "churn",
    )
    thresholds = scored.sparkSession.range(1, 100, 1, 1).selectExpr(
        "int(id) AS threshold_pct"
    )
    counts = (
        bucketed.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*_class_count_aggregates())
    )
    flagged_window = global_summary_window(F.desc("threshold_pct"))
    total_window = global_summary_window()
    churners = F.sum("churners")
    non_churners = F.sum("stayers")
    confusion_counts = counts.select(
        "threshold_pct",
        (non_churners.over(total_window) - non_churners.over(flagged_window)).alias(
            "tn"
        ),
        non_churners.over(flagged_window).alias("fp"),
        (churners.over(total_window) - churners.over(flagged_window)).alias("fn"),
        churners.over(flagged_window).alias("tp"),
    ).filter("threshold_pct > 0")
    # Rank by the exact numerator of balanced accuracy so that rounding cannot break a tie.
    accuracy_numerator = F.expr(
        "CAST(tp AS decimal(18,0)) * greatest(tn + fp, 1)"
        " + CAST(tn AS decimal(18,0)) * greatest(tp + fn, 1)"
    )
    is_top_ranked = (
        F.row_number().over(
            global_summary_window(accuracy_numerator.desc(), "threshold_pct")
        )
        == 1
    )
    return with_balanced_accuracy(confusion_counts).withColumn(
        "is_best", is_top_ranked & F.isnotnull("balanced_accuracy")
    )


def lift_deciles(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compare predicted and actual churn by score decile, with the highest scores in decile 1."""
    ranked = in_order(scored, [F.desc("preds"), "client_id"], groups).running_totals(
        place=F.lit(1)
    )
    deciles = ranked.groupBy(
        *groups, F.expr("int(10 * (place - 1) DIV place_total) + 1").alias("decile")
    ).agg(
        F.expr("count(*) AS client_count"),
        F.expr("avg(preds) AS mean_preds"),
        F.expr("count_if(churn) AS churners"),
    )
    group_window = Window.partitionBy(*groups)
    total_churners = F.sum("churners").over(group_window)
    cumulative_churners = F.sum("churners").over(group_window.orderBy("decile"))
    churn_rate = safe_divide("churners", "client_count")
    return deciles.select(
        *groups,
        "decile",
        "client_count",
        "mean_preds",
        churn_rate.alias("churn_rate"),
        safe_divide(
            churn_rate,
            safe_divide(total_churners, F.sum("client_count").over(group_window)),
        ).alias("lift"),
        safe_divide(cumulative_churners, total_churners).alias("captured_share"),
    )


def _class_count_aggregates() -> list[Column]:
    return [
        F.expr("count_if(churn) AS churners"),
        F.expr("count_if(NOT churn) AS stayers"),
    ]


def _count_classes_by_score(scored: DataFrame, groups: Sequence[str]) -> OrderedRows:
    """Count each class per distinct score, highest first. Tied scores collapse into one row."""
    counts = scored.groupBy(*groups, "preds").agg(*_class_count_aggregates())
    return in_order(counts, [F.desc("preds")], groups)


def _confusion_aggregates(threshold: float) -> list[Column]:
    """Build the ``CONFUSION_CELLS`` aggregates from ``churners`` and ``stayers`` count columns."""
    is_flagged = is_at_risk(threshold)
    cell_counts = [
        F.when(prediction, F.col(outcome))
        for outcome in ("stayers", "churners")
        for prediction in (~is_flagged, is_flagged)
    ]
    return [
        null_to_zero(F.sum(count)).alias(cell)
        for cell, count in zip(CONFUSION_CELLS, cell_counts)
    ]
