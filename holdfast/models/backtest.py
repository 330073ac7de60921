"""Backtest classifiers on time-based folds, training on one period and testing on the next.

Random cross-validation is avoided because it would leak clients' future data into training.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from holdfast.concurrency import map_concurrently
from holdfast.config import CHANNELS, FOLDS, HORIZON_DAYS, SCORE_THRESHOLD
from holdfast.functions.constants import create_literal_df
from holdfast.models.classifier import (
    ChurnModel,
    boosted_trees,
    max_concurrent_fits,
    prepare_training_data,
    random_forest,
    train_classifier,
    select_num_trees,
)
from holdfast.operators.features import SNAPSHOT_COLUMNS, build_labelled_features
from holdfast.operators.folds import (
    Fold,
    get_latest_purchase_date,
    build_rolling_folds,
    get_fold_snapshots,
)
from holdfast.operators.metrics import (
    CONFUSION_CELLS,
    evaluate,
    ranking_shuffle_partitions,
)
from holdfast.operators.reshape import union_tables
from holdfast.operators.sets import filter_split
from holdfast.sources.results import ResultsFolder
from holdfast.workspace import materialize, new_scratch_path

_REPORT_COLUMNS = """
    model_family string, horizon_days int, fold int, test_cutoff date,
    train_clients bigint, train_churn_rate double,
    test_clients bigint, test_churned bigint, test_churn_rate double,
    tn bigint, fp bigint, fn bigint, tp bigint,
    balanced_accuracy double, auroc double, baseline_auroc double
"""
# Each write task opens one file per dataset, so coalesce several small feature partitions per task.
_FEATURE_TASKS_PER_WRITER = 8


@dataclass(frozen=True)
class Trial:
    """The result of training and evaluating one learner on one fold.

    ``scored`` holds ``client_id``, ``churn`` and ``preds`` for the test clients. ``figures`` holds
    the metrics for this trial's row in :func:`build_trial_report`.
    """

    fold: Fold
    train: DataFrame
    test: DataFrame
    model: ChurnModel
    scored: DataFrame
    figures: Mapping[str, Any]


class FoldDatasets:
    """The train and test sets of several folds, built in one scan and shared by all trials."""

    def __init__(
        self,
        lines: DataFrame,
        folds: Sequence[Fold],
        channels: Sequence[str] = CHANNELS,
    ) -> None:
        self.folds = list(folds)
        self.channels = channels
        self._rows = build_labelled_features(lines, get_fold_snapshots(folds), channels)
        if len(self.folds) > 1:
            # Write a partitioned table so partition pruning skips the other folds on read.
            scratch = ResultsFolder(new_scratch_path(lines.sparkSession, "folds"))
            num_cores = lines.sparkSession.sparkContext.defaultParallelism
            num_writers = max(
                num_cores,
                self._rows.rdd.getNumPartitions() // _FEATURE_TASKS_PER_WRITER,
            )
            self._rows = scratch.write(
                "sets", self._rows.coalesce(num_writers), SNAPSHOT_COLUMNS
            )

    def of(self, fold: Fold) -> tuple[DataFrame, DataFrame]:
        """Return the train and test sets for a fold."""
        fold_df = self._rows.filter(
            f"horizon_days = {fold.horizon} AND fold = {fold.number}"
        )
        return filter_split(fold_df, "train"), filter_split(fold_df, "test")

    def run_trials(
        self,
        learners: Mapping[str, Estimator],
        folds: Sequence[Fold] | None = None,
        threshold: float = SCORE_THRESHOLD,
        baseline: bool = True,
    ) -> list[Trial]:
        """Train a new model per learner and fold concurrently, then evaluate all in one pass.

        Each fold's training data is prepared once for all learners, and concurrency is reduced for
        large datasets. If ``baseline`` is set, test clients are also ranked by sales alone.
        """
        spark, folds = self._rows.sparkSession, folds or self.folds
        trial_specs = list(product(learners, folds))
        train_sets = map_concurrently(
            spark,
            lambda fold: prepare_training_data(self.of(fold)[0], self.channels),
            folds,
        )

        def fit_and_score(trial_id: int) -> tuple[ChurnModel, DataFrame]:
            name, fold = trial_specs[trial_id]
            train = train_sets[folds.index(fold)]
            test = self.of(fold)[1]
            model = train_classifier(train, learners[name], self.channels, fold.horizon)
            return model, model.score(test).selectExpr(
                f"{trial_id} AS trial", "client_id", "churn", "preds", "sales_net"
            )

        parallelism = max_concurrent_fits(
            spark, max(train.clients for train in train_sets)
        )
        fit_results = map_concurrently(
            spark, fit_and_score, range(len(trial_specs)), parallelism
        )
        scored = materialize(union_tables(scores for _, scores in fit_results))
        metrics = _compute_test_metrics(scored, len(folds), threshold, baseline)
        return [
            Trial(
                fold,
                *self.of(fold),
                model,
                scored.filter(f"trial = {trial_id}").select(
                    "client_id", "churn", "preds"
                ),
                {
                    **_describe_trial(name, fold, model),
                    **metrics.get(trial_id, {"test_clients": 0}),
                },
            )
            for trial_id, ((name, fold), (model, _)) in enumerate(
                zip(trial_specs, fit_results)
            )
        ]


def build_trial_report(trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its dataset sizes, confusion matrix and metrics.

    ``baseline_auroc`` is the AUROC of ranking the test clients by lowest sales, without a model.
    """
    spark = trials[0].test.sparkSession
    return create_literal_df(
        spark, [trial.figures for trial in trials], _REPORT_COLUMNS
    )


def backtest(
    lines: DataFrame,
    folds: int = FOLDS,
    horizon: int = HORIZON_DAYS,
    learners: Mapping[str, Estimator] | None = None,
    channels: Sequence[str] = CHANNELS,
    threshold: float = SCORE_THRESHOLD,
    baseline: bool = True,
) -> list[Trial]:
    """Evaluate each learner (boosted trees by default) on rolling folds, latest fold first."""
    datasets = FoldDatasets(lines, build_rolling_folds(lines, folds, horizon), channels)
    learners = learners or {"boosted_trees": boosted_trees()}
    return datasets.run_trials(learners, threshold=threshold, baseline=baseline)


def compare_families(
    lines: DataFrame, folds: int = FOLDS, horizon: int = HORIZON_DAYS
) -> list[Trial]:
    """Backtest boosted trees and a random forest on the same folds."""
    learners = {"boosted_trees": boosted_trees(), "random_forest": random_forest()}
    return backtest(lines, folds, horizon, learners)


def compare_horizons(lines: DataFrame, horizons: Sequence[int]) -> list[Trial]:
    """Evaluate the same learner on the latest fold for each churn horizon.

    The number of trees is selected on the longest horizon's training set, whose labels precede
    all test periods.
    """
    as_of_date = get_latest_purchase_date(lines)
    datasets = FoldDatasets(
        lines, [Fold(as_of_date, horizon) for horizon in dict.fromkeys(horizons)]
    )
    earliest_train, _ = datasets.of(Fold(as_of_date, max(horizons)))
    learner = boosted_trees(select_num_trees(earliest_train), stop_early=False)
    return datasets.run_trials({"boosted_trees": learner})


def tune(
    lines: DataFrame,
    depths: Sequence[int],
    learning_rates: Sequence[float],
    horizon: int = HORIZON_DAYS,
) -> tuple[DataFrame, ChurnModel]:
    """Grid search depth and learning rate, then evaluate the best pair once on the holdout fold.

    The latest fold is the holdout and the one before it is used for validation. All candidates use
    the number of trees selected on the validation fold's training set. Returns one row per
    candidate and the refitted best model. Ties go to the smaller depth, then learning rate.
    """
    test_fold, val_fold = build_rolling_folds(lines, 2, horizon)
    datasets = FoldDatasets(lines, [test_fold, val_fold])
    grid = [
        {"max_depth": depth, "learning_rate": rate}
        for depth, rate in product(sorted(set(depths)), sorted(set(learning_rates)))
    ]
    num_trees = select_num_trees(datasets.of(val_fold)[0])
    learners = {
        str(params): boosted_trees(num_trees, **params, stop_early=False)
        for params in grid
    }
    val_trials = datasets.run_trials(learners, [val_fold], baseline=False)
    aurocs = [trial.figures["auroc"] or 0.0 for trial in val_trials]
    best = grid[aurocs.index(max(aurocs))]
    (holdout,) = datasets.run_trials(
        {"boosted_trees": learners[str(best)]}, [test_fold], baseline=False
    )
    rows = [
        {
            **params,
            "validation_clients": trial.figures["test_clients"],
            "holdout_clients": holdout.figures["test_clients"],
            "validation_auroc": trial.figures["auroc"],
            "chosen": params is best,
            "holdout_auroc": holdout.figures["auroc"] if params is best else None,
        }
        for params, trial in zip(grid, val_trials)
    ]
    schema = """
        max_depth int, learning_rate double, validation_clients bigint, holdout_clients bigint,
        validation_auroc double, chosen boolean, holdout_auroc double
    """
    return create_literal_df(lines.sparkSession, rows, schema), holdout.model


def _describe_trial(name: str, fold: Fold, model: ChurnModel) -> dict[str, Any]:
    return {
        "model_family": name,
        "horizon_days": fold.horizon,
        "fold": fold.number,
        "test_cutoff": fold.test.cutoff,
        "train_clients": model.train_clients,
        "train_churn_rate": model.train_churned / model.train_clients,
    }


def _compute_test_metrics(
    scored: DataFrame, fold_count: int, threshold: float, baseline: bool
) -> dict[int, dict[str, Any]]:
    """Compute test metrics for each trial with a non-empty test set.

    All learners share the same folds, so baselines are computed only for the first one's trials.
    """
    rankings = scored.selectExpr(
        "trial",
        "churn",
        "stack(2, true, preds, false, -double(sales_net)) AS (by_model, preds)",
    )
    rankings = rankings.filter(f"by_model OR trial < {fold_count if baseline else 0}")
    with ranking_shuffle_partitions(scored.sparkSession, rankings.count()):
        results = evaluate(rankings, ["trial", "by_model"], threshold).collect()
    baseline_aurocs = {row.trial: row.auroc for row in results if not row.by_model}
    return {
        row.trial: {
            "test_clients": row.churners + row.non_churners,
            "test_churned": row.churners,
            "test_churn_rate": row.churners / (row.churners + row.non_churners),
            **{
                name: row[name]
                for name in (*CONFUSION_CELLS, "balanced_accuracy", "auroc")
            },
            "baseline_auroc": baseline_aurocs.get(row.trial % fold_count),
        }
        for row in results
        if row.by_model
    }
