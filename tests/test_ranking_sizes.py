"""Tests on synthetic data that ranking tasks scale with score count without changing metrics."""

from random import Random

import pytest

from holdfast.jobs.backtest import get_evaluation_table_builders
from holdfast.jobs.promotion import ModelStore, promote_challengers
from holdfast.models.backtest import backtest
from holdfast.models.classifier import boosted_trees
from holdfast.operators import metrics
from holdfast.operators.ordering import in_order
from tests.builders import line, make_lines_df
from tests.comparison import assert_same_rows


def run_trials(lines):
    return backtest(
        lines, 2, learners={"boosted_trees": boosted_trees(2, stop_early=False)}
    )


@pytest.fixture(scope="module")
def lines(spark):
    randint = Random(0).randint
    clients = [*range(1000)] * 6
    return make_lines_df(
        spark, [line(client, randint(0, 300), randint(1, 50)) for client in clients]
    )


@pytest.fixture(scope="module")
def trials(lines):
    """Return trials evaluated with the default number of scores per task."""
    return run_trials(lines)


@pytest.fixture
def ranking_tasks(trials, monkeypatch):
    """Set the task size to 50 scores and record the input partition count of each ranking."""
    partition_counts = []

    def in_order_spy(score_counts, sort_cols, group_cols):
        partition_counts.append(score_counts.rdd.getNumPartitions())
        return in_order(score_counts, sort_cols, group_cols)

    monkeypatch.setattr(metrics, "_SCORES_PER_TASK", 50)
    monkeypatch.setattr(metrics, "in_order", in_order_spy)
    return partition_counts


def test_trial_and_baseline_evaluation_respects_task_size(lines, trials, ranking_tasks):
    assert [trial.figures for trial in run_trials(lines)] == [
        trial.figures for trial in trials
    ]
    assert ranking_tasks == [2 * sum(trial.test.count() for trial in trials) // 50]


def test_roc_curve_respects_task_size(trials, ranking_tasks):
    roc_df = get_evaluation_table_builders(trials[0])["roc"]()
    assert ranking_tasks == [trials[0].test.count() // 50]
    assert_same_rows(roc_df, metrics.roc_curve(trials[0].scored))


def test_incumbent_evaluation_respects_task_size(
    spark, trials, ranking_tasks, tmp_path
):
    latest, previous = trials
    decision = (
        promote_challengers(trials, ModelStore(spark, str(tmp_path)))
        .filter("fold = 0")
        .first()
    )
    assert ranking_tasks == [latest.test.count() // 50]
    expected = metrics.evaluate(previous.model.score(latest.test)).first()
    assert decision.incumbent_auroc == expected.auroc
