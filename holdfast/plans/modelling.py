"""Queries that train, evaluate and apply the churn classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.config import FOLDS, HORIZON_DAYS
from holdfast.errors import SetupError
from holdfast.jobs.backtest import run_backtest
from holdfast.jobs.promotion import ModelStore, promote_challengers
from holdfast.jobs.scoring import (
    explain_stored_model,
    fit_latest_model,
    refit_and_score,
)
from holdfast.models import backtest
from holdfast.models.classifier import train_classifier
from holdfast.models.explanations import top_risk_reasons
from holdfast.operators.features import build_labelled_features
from holdfast.operators.folds import build_latest_fold
from holdfast.operators.metrics import CONFUSION_CELLS, flag_at_risk, metric_summary
from holdfast.operators.sets import filter_split, build_train_test_sets
from holdfast.sources.inputs import DataFolder
from holdfast.sources.results import resolve_results_folder

_SET_SIZES = (
    "test_cutoff",
    "train_clients",
    "train_churn_rate",
    "test_clients",
    "test_churn_rate",
)
_METRICS = ("balanced_accuracy", "auroc")


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Train and save the churn classifier, and return its feature importances."""
    lines = DataFolder(spark, data_dir, output).lines()
    train_df = build_labelled_features(lines, [build_latest_fold(lines, horizon).train])
    model = train_classifier(train_df, horizon=horizon)
    model.save(spark, resolve_results_folder(spark, output).locate("model"))
    return model.importances(spark).withColumns(
        {
            "train_clients": F.lit(model.train_clients).cast("bigint"),
            "train_churned": F.lit(model.train_churned).cast("bigint"),
        }
    )


def score_holdout_clients(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Fit on the train snapshot, and return a churn score and risk flag per holdout client."""
    train_test_df = build_train_test_sets(
        DataFolder(spark, data_dir).lines(), horizon=horizon
    )
    model = train_classifier(filter_split(train_test_df, "train"), horizon=horizon)
    return flag_at_risk(
        model.score(filter_split(train_test_df, "test")).select(
            "client_id", "churn", "preds"
        )
    )


def score_current_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Retrain and save the model, score currently active clients, and publish the scores."""
    lines = DataFolder(spark, data_dir, output).lines()
    return refit_and_score(lines, resolve_results_folder(spark, output), horizon)


def churn_risk_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    reasons: int = 3,
    horizon: int = HORIZON_DAYS,
    model_path: str | None = None,
) -> DataFrame:
    """Report the features that most increase each currently at-risk client's churn score.

    Intended for the sales team. Uses the model at ``model_path`` if given, or trains a new one.
    """
    lines = DataFolder(spark, data_dir).lines()
    if model_path:
        return explain_stored_model(lines, model_path, reasons)
    model, client_features = fit_latest_model(lines, build_latest_fold(lines, horizon))
    return top_risk_reasons(model, client_features, reasons)


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Train and evaluate a new classifier on each rolling fold, and save the results."""
    lines = DataFolder(spark, data_dir, output).lines()
    run = run_backtest(lines, resolve_results_folder(spark, output), folds, horizon)
    return run.tables["folds"].select("fold", *_SET_SIZES, *CONFUSION_CELLS, *_METRICS)


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarise the mean and variability of the classifier's metrics across folds."""
    trials = backtest.backtest(
        DataFolder(spark, data_dir).lines(), folds, horizon, baseline=False
    )
    return metric_summary(backtest.build_trial_report(trials)).withColumnRenamed(
        "run_count", "fold_count"
    )


def churn_model_promotion(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Train a challenger model per fold, and promote it only if it outperforms the champion."""
    store = ModelStore(spark, resolve_results_folder(spark, output).locate("models"))
    if folds > 1 and store.in_service():
        raise SetupError(
            f"{store.path} has a model in service; challenge it with one fold only"
        )
    trials = backtest.backtest(
        DataFolder(spark, data_dir, output).lines(), folds, horizon
    )
    return promote_challengers(trials, store)


def model_family_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compare boosted trees with a random forest on the same rolling folds."""
    trials = backtest.compare_families(
        DataFolder(spark, data_dir).lines(), folds, horizon
    )
    return backtest.build_trial_report(trials).select(
        "model_family",
        "fold",
        "train_clients",
        "test_clients",
        "test_churned",
        "baseline_auroc",
        *_METRICS,
        F.avg("auroc").over(Window.partitionBy("model_family")).alias("mean_auroc"),
    )


def horizon_sensitivity_backtest(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compare classifier performance across churn horizons (days without a purchase)."""
    trials = backtest.compare_horizons(DataFolder(spark, data_dir).lines(), horizons)
    return backtest.build_trial_report(trials).select(
        "horizon_days", *_SET_SIZES, "baseline_auroc", *_METRICS
    )


def tuned_churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
    output: str | None = None,
) -> DataFrame:
    """Tune depth and learning rate on an earlier fold, then evaluate and save the best model."""
    lines = DataFolder(spark, data_dir, output).lines()
    tuning_results, model = backtest.tune(lines, depths, learning_rates)
    model.save(spark, resolve_results_folder(spark, output).locate("model"))
    return tuning_results
