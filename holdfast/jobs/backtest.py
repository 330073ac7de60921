"""Job that runs a rolling backtest of the churn classifier and writes the evaluation report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from holdfast.config import CHANNELS, FOLDS, HORIZON_DAYS, SCORE_THRESHOLD
from holdfast.models.backtest import Trial, backtest, build_trial_report
from holdfast.operators.metrics import (
    CONFUSION_CELLS,
    metric_summary,
    ranking_shuffle_partitions,
    roc_curve,
)
from holdfast.sources.results import ResultsFolder


@dataclass(frozen=True)
class BacktestRun:
    """Per-fold splits and fitted models (latest fold first), and output tables keyed by name."""

    trials: list[Trial]
    tables: dict[str, DataFrame]


def get_evaluation_table_builders(trial: Trial) -> dict[str, Callable[[], DataFrame]]:
    """Return functions that build a trial's confusion matrix and ROC curve."""
    return {
        "confusion": lambda: build_trial_report([trial]).select(
            *CONFUSION_CELLS, "balanced_accuracy"
        ),
        "roc": lambda: _compute_trial_roc(trial),
    }


def run_backtest(
    lines: DataFrame,
    results: ResultsFolder,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
    learners: dict[str, Estimator] | None = None,
    channels: Sequence[str] = CHANNELS,
    threshold: float = SCORE_THRESHOLD,
    baseline: bool = False,
) -> BacktestRun:
    """Backtest the classifier and write per-fold metrics and their summary statistics.

    Also writes the latest fold's confusion matrix and ROC curve. If ``baseline`` is set, each
    fold includes metrics for a baseline that ranks clients by sales alone.
    """
    trials = backtest(lines, folds, horizon, learners, channels, threshold, baseline)
    table_builders = {
        "folds": lambda: build_trial_report(trials),
        "summary": lambda: metric_summary(build_trial_report(trials)),
        **get_evaluation_table_builders(trials[0]),
    }
    return BacktestRun(trials, results.write_all(lines.sparkSession, table_builders))


def _compute_trial_roc(trial: Trial) -> DataFrame:
    with ranking_shuffle_partitions(
        trial.scored.sparkSession, trial.figures["test_clients"]
    ):
        return roc_curve(trial.scored)
