"""Queries that evaluate a feed of churn scores against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import HORIZON_DAYS, SCORE_THRESHOLD
from holdfast.models.calibration import fit_isotonic_calibration
from holdfast.operators import metrics, scores
from holdfast.operators.ratings import join_ratings_as_of
from holdfast.sources.inputs import DataFolder

_RUN = ["score_date"]


def at_risk_clients(
    spark: SparkSession, data_dir: str, *, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """List at-risk clients in the latest run, flagging those not at risk in the previous run."""
    return scores.at_risk_clients(DataFolder(spark, data_dir).score_feed(), threshold)


def confusion_by_run(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix and balanced accuracy for each run with known outcomes."""
    return metrics.confusion_matrix(
        _load_score_outcomes(spark, data_dir, horizon), _RUN, threshold
    )


def roc_curve_points(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the exact ROC curve for the latest run with known outcomes."""
    return metrics.roc_curve(
        _load_score_outcomes(spark, data_dir, horizon, newest_only=True)
    )


def auroc_by_run(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the exact area under the ROC curve for each run with known outcomes."""
    run_metrics = metrics.evaluate(_load_score_outcomes(spark, data_dir, horizon), _RUN)
    return run_metrics.select(*_RUN, "churners", "non_churners", "auroc")


def score_quality_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Report score quality and stability as each metric's mean and spread across runs."""
    outcomes = _load_score_outcomes(spark, data_dir, horizon)
    return metrics.metric_summary(metrics.evaluate(outcomes, _RUN, threshold))


def score_threshold_sweep(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Evaluate the pooled runs at risk thresholds from 1% to 99% in 1% steps."""
    return metrics.threshold_sweep(_load_score_outcomes(spark, data_dir, horizon))


def score_lift_deciles(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compare predicted with actual churn per run and score decile."""
    return metrics.lift_deciles(_load_score_outcomes(spark, data_dir, horizon), _RUN)


def monotone_score_calibration(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Fit an isotonic calibration that maps scores to observed churn probabilities."""
    return fit_isotonic_calibration(_load_score_outcomes(spark, data_dir, horizon))


def relationship_as_of_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to the rating as of its score date, to prevent leakage from later updates."""
    data = DataFolder(spark, data_dir)
    valid_scores = scores.filter_valid_scores(data.score_feed())
    return join_ratings_as_of(valid_scores, data.ratings(), data.rating_edits())


def _load_score_outcomes(
    spark: SparkSession, data_dir: str, horizon: int, newest_only: bool = False
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return scores.scores_with_outcomes(
        data.score_feed(), data.lines(), horizon, newest_only
    )
