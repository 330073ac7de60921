"""Batch scoring of current clients with the churn classifier."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import CHANNELS, HORIZON_DAYS, SCORE_THRESHOLD
from holdfast.functions.days import day_literal
from holdfast.jobs.promotion import load_model
from holdfast.models.classifier import ChurnModel, train_classifier
from holdfast.models.explanations import top_risk_reasons
from holdfast.operators.features import build_feature_snapshot, build_labelled_features
from holdfast.operators.folds import Fold, build_latest_fold
from holdfast.operators.metrics import flag_at_risk
from holdfast.operators.sets import filter_split
from holdfast.sources.results import (
    ResultsFolder,
    read_table_or_empty,
    overwrite_partitions,
)


def fit_latest_model(
    lines: DataFrame,
    fold: Fold,
    learner: Estimator | None = None,
    channels: Sequence[str] = CHANNELS,
) -> tuple[ChurnModel, DataFrame]:
    """Fit a model on the latest labelled clients and return it with the current features."""
    features_df = build_labelled_features(lines, [fold.test, fold.current], channels)
    model = train_classifier(
        filter_split(features_df, "test"), learner, channels, fold.horizon
    )
    return model, filter_split(features_df, "current")


def refit_and_score(
    lines: DataFrame,
    results: ResultsFolder,
    horizon: int = HORIZON_DAYS,
    learner: Estimator | None = None,
    channels: Sequence[str] = CHANNELS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Fit and save a new ``model``, then write its scores for current clients to ``scores``.

    The model is reloaded before scoring to guarantee that the scores match the saved artifact.
    """
    spark = lines.sparkSession
    fold = build_latest_fold(lines, horizon)
    fitted_model, features_df = fit_latest_model(lines, fold, learner, channels)
    fitted_model.save(spark, results.locate("model"))
    model = ChurnModel.load(spark, results.locate("model"))
    return _publish_scores(
        flag_at_risk(model.score(features_df), threshold), fold.current.cutoff, results
    )


def score_with_stored_model(
    lines: DataFrame,
    model_path: str,
    results: ResultsFolder,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Score current clients with a saved model and write the results to the ``scores`` table."""
    model = load_model(lines.sparkSession, model_path)
    current_split = build_latest_fold(lines, model.horizon).current
    features_df = build_labelled_features(lines, [current_split], model.channels)
    return _publish_scores(
        flag_at_risk(model.score(features_df), threshold), current_split.cutoff, results
    )


def explain_stored_model(
    lines: DataFrame,
    model_path: str,
    num_reasons: int = 3,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Return the top risk reasons for the scores from :func:`score_with_stored_model`."""
    model = load_model(lines.sparkSession, model_path)
    features_df = build_feature_snapshot(
        lines, horizon=model.horizon, channels=model.channels
    )
    return top_risk_reasons(model, features_df, num_reasons, threshold)


def _publish_scores(
    scored_df: DataFrame, score_date: date, results: ResultsFolder
) -> DataFrame:
    """Overwrite and return one ``score_date`` partition, leaving the others unchanged."""
    output_df = scored_df.selectExpr(
        "client_id",
        "cutoff AS score_date",
        "sales_net",
        "avg_time_purchase",
        "preds",
        "at_risk",
    )
    path = results.locate("scores")
    overwrite_partitions(output_df, path, "score_date")
    stored_df = read_table_or_empty(output_df.sparkSession, path, output_df.schema)
    return stored_df.filter(F.col("score_date") == day_literal(score_date))
