"""What the trials of a backtest share. The lines are made up for the tests."""

from random import Random
from threading import get_ident
from unittest.mock import patch

import pytest

from holdfast.concurrency import MAX_CONCURRENT_JOBS
from holdfast.models import backtest, classifier
from tests.builders import line, make_lines_df


@pytest.fixture(scope="module")
def lines(spark):
    randint = Random(0).randint
    return make_lines_df(
        spark, [line(n % 300, randint(0, 300), randint(1, 50)) for n in range(1_800)]
    )


@pytest.fixture
def learners(spark):
    return {
        "boosted": classifier.boosted_trees(2, 2),
        "forest": classifier.random_forest(2, 2),
    }


def test_learners_share_training_data_and_baseline_per_fold(lines, learners):
    with (
        patch.object(
            classifier, "materialize", wraps=classifier.materialize
        ) as materialize_spy,
        patch.object(backtest, "evaluate", wraps=backtest.evaluate) as evaluate_spy,
    ):
        all_metrics = [
            trial.figures for trial in backtest.backtest(lines, 2, learners=learners)
        ]
    forest_trials = backtest.backtest(lines, 2, learners={"forest": learners["forest"]})
    baseline_df = evaluate_spy.call_args.args[0].filter("NOT by_model")
    assert all_metrics[2:] == [trial.figures for trial in forest_trials]
    assert materialize_spy.call_count == 2
    assert baseline_df.count() == sum(trial.test.count() for trial in forest_trials)


def test_fits_run_sequentially_when_cache_capacity_is_exceeded(
    lines, learners, monkeypatch
):
    thread_ids = []

    def train_classifier_spy(*args):
        thread_ids.append(get_ident())
        return classifier.train_classifier(*args)

    monkeypatch.setattr(classifier, "_CACHED_CLIENTS_PER_CORE", 1)
    monkeypatch.setattr(backtest, "train_classifier", train_classifier_spy)
    backtest.backtest(lines, 2, learners=learners, baseline=False)
    assert (len(thread_ids), len(set(thread_ids))) == (4, 1)


def test_max_concurrent_fits_decreases_with_train_set_size(spark):
    cores = spark.sparkContext.defaultParallelism
    limits = [
        classifier.max_concurrent_fits(spark, n * cores)
        for n in (0, 1_000, 700_000, 10**9)
    ]
    assert limits == [MAX_CONCURRENT_JOBS, MAX_CONCURRENT_JOBS, 2, 1]
