"""Tests for score metrics against handcrafted cases, brute force and the Spark ML evaluator."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from holdfast.models.calibration import fit_isotonic_calibration
from holdfast.operators import metrics
from holdfast.plans import evaluation, evaluation_sql
from tests.builders import table
from tests.comparison import assert_same_rows, open_duckdb

SCORED_SCHEMA = "preds double, churn boolean"
CASES = [
    (0.9, True),
    (0.6, True),
    (0.6, False),
    (0.2, True),
    (0.2, False),
    (0.1, False),
    (0.05, False),
]


def random_cases(count: int, seed: int = 5) -> list[tuple[float, bool]]:
    rng = random.Random(seed)
    scores = [
        rng.choice([0.2, round(rng.random(), 2), rng.random()]) for _ in range(count)
    ]
    return [(score, rng.random() < score) for score in scores]


def reference_isotonic_regression(cases) -> list[tuple]:
    """Compute isotonic regression using the min-max formula over all contiguous score ranges."""
    scores = sorted({score for score, _ in cases})
    label_groups = [
        [churn for score, churn in cases if score == value] for value in scores
    ]
    cum_count, cum_churned = [0], [0]
    for group in label_groups:
        cum_count.append(cum_count[-1] + len(group))
        cum_churned.append(cum_churned[-1] + sum(group))

    def fit_at(index: int) -> float:
        ends = range(index + 1, len(cum_count))
        return max(
            min(
                (cum_churned[end] - cum_churned[start])
                / (cum_count[end] - cum_count[start])
                for end in ends
            )
            for start in range(index + 1)
        )

    return [
        (scores[index], len(group), sum(group), fit_at(index))
        for index, group in enumerate(label_groups)
    ]


def test_score_equal_to_threshold_is_predicted_negative(spark):
    assert_same_rows(
        metrics.confusion_matrix(table(spark, SCORED_SCHEMA, CASES)),
        [(3, 1, 1, 2, 17 / 24)],
    )


def test_auroc_gives_half_credit_to_tied_scores(spark):
    assert_same_rows(
        metrics.evaluate(table(spark, SCORED_SCHEMA, CASES)),
        [(3, 4, 5 / 6, 3, 1, 1, 2, 17 / 24)],
    )


def test_single_class_has_balanced_accuracy_but_null_auroc(spark):
    result = metrics.evaluate(
        table(spark, SCORED_SCHEMA, [(0.1, True), (0.9, True)])
    ).first()
    assert (result.balanced_accuracy, result.auroc) == (0.5, None)


def test_roc_curve_with_and_without_intermediate_points(spark, as_on_a_cluster):
    scored_df = table(spark, SCORED_SCHEMA, CASES)
    corner_points = [
        (None, 0.0, 0.0),
        (0.9, 0.0, 1 / 3),
        (0.2, 0.5, 1.0),
        (0.05, 1.0, 1.0),
    ]
    intermediate_points = [(0.6, 0.25, 2 / 3), (0.1, 0.75, 1.0)]
    columns = ["threshold", "fpr", "tpr"]
    assert_same_rows(metrics.roc_curve(scored_df).select(columns), corner_points)
    assert_same_rows(
        metrics.roc_curve(scored_df, False).select(columns),
        corner_points + intermediate_points,
    )


def test_auroc_matches_pairwise_concordance_and_unbinned_evaluator(
    spark, as_on_a_cluster
):
    cases = random_cases(400)
    negative_scores = [score for score, churn in cases if not churn]
    concordance = [
        (a > b) + (a == b) / 2 for a, churn in cases if churn for b in negative_scores
    ]
    scored_df = table(spark, SCORED_SCHEMA, cases)
    auroc = metrics.evaluate(scored_df).first().auroc
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="preds", numBins=0)
    assert auroc == pytest.approx(sum(concordance) / len(concordance))
    assert auroc == pytest.approx(
        evaluator.evaluate(scored_df.selectExpr("*", "int(churn) AS label"))
    )


def test_sweep_is_exact_at_every_threshold(spark):
    cases = [(percent / 100, percent % 3 == 0) for percent in range(101)]
    for row in metrics.threshold_sweep(table(spark, SCORED_SCHEMA, cases)).collect():
        flagged_labels = [
            churn for score, churn in cases if score > row.threshold_pct / 100
        ]
        assert (row.tp, row.tp + row.fp) == (sum(flagged_labels), len(flagged_labels))


@pytest.mark.parametrize(
    "cases", [[], [(0.3, True)], CASES, random_cases(250)], ids=len
)
def test_calibration_matches_reference_isotonic_regression(
    spark, as_on_a_cluster, cases
):
    assert_same_rows(
        fit_isotonic_calibration(table(spark, SCORED_SCHEMA, cases)),
        reference_isotonic_regression(cases),
    )


def test_calibration_matches_reference_on_edge_case_feed(spark, odd_dir):
    outcomes = (
        open_duckdb(odd_dir).sql(evaluation_sql.SCORE_OUTCOMES).select("preds, churn")
    )
    assert_same_rows(
        evaluation.monotone_score_calibration(spark, odd_dir),
        reference_isotonic_regression(outcomes.fetchall()),
    )
