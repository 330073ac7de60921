"""Tests for the linear-chain CRF against exhaustive enumeration and the classifier on unseen lines."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.chain_crf import ChainCRF, negative_log_likelihood
from holdfast.llm.line_features import FEATURES, extract_line_features
from holdfast.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.builders import physical_plan, table
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def spam(rng: random.Random, lines: int = 5, words: int = 20) -> str:
    """Deliberately corrupted text, made up for the test."""
    return (
        corpus.prose(rng, lines, words).upper().replace(" ", rng.choice(["!! ", "$$ "]))
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [(n, (corpus.prose if n % 4 else spam)(rng, 1 + n % 7)) for n in range(200)]
    return corpus.documents(spark, rows), [(n, int(n % 4 > 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_quality_model(examples[0], table(spark, LABELS_SCHEMA, examples[1]))


def test_marginals_and_likelihood_match_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 0, 5, 2])
    features = rng.normal(size=(8, 2))
    parameters = rng.normal(size=8)
    labels = rng.integers(0, 2, 8)
    crf = ChainCRF(parameters[:6].reshape(3, 2), *parameters[6:])
    labellings = np.array([*product((0, 1), repeat=8)])
    same_label_pairs = (labellings[:, 1:] == labellings[:, :-1])[
        :, [1, 2, 3, 4, 6]
    ].sum(axis=1)
    probabilities = np.exp(
        labellings @ crf.evidence(features, lengths) + crf.coupling * same_label_pairs
    )
    probabilities /= probabilities.sum()
    assert np.allclose(crf.marginals(features, lengths), probabilities @ labellings)

    loss, gradient = negative_log_likelihood(parameters, features, labels, lengths)
    assert loss == pytest.approx(
        -np.log(probabilities[(labellings == labels).all(axis=1)].item())
    )
    perturbed = parameters + 1e-6 * np.eye(8)
    losses = [
        negative_log_likelihood(point, features, labels, lengths)[0]
        for point in perturbed
    ]
    assert np.allclose((np.array(losses) - loss) / 1e-6, gradient, atol=1e-4)


def test_extracts_line_features():
    lines = extract_line_features(pa.array([None, "Go Go 12 é!\n\nGo Go 12 é!"]))
    first, second = (dict(zip(FEATURES, row)) for row in lines.features)
    assert (lines.per_text.tolist(), lines.positions.tolist()) == ([0, 2], [0, 2])
    assert lines.lengths.tolist() == [11, 11]
    assert (first["stuttered_words"], first["unlettered_words"]) == (0.25, 0.25)
    assert first["capitals"] == first["digits"] == pytest.approx(2 / 12)
    assert (first["repeats_earlier_line"], second["repeats_earlier_line"]) == (0, 1)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    text = "\n".join(
        [corpus.prose(rng, 3, 30), "", spam(rng, 4, 6), corpus.prose(rng, 2, 30)]
    )
    scored = score_quality(corpus.documents(spark, [(1, text)]), model)
    row = scored.first()
    assert [line for line, p_good in row.line_quality if p_good < 0.5] == [4, 5, 6, 7]
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(
        np.average([p for _, p in row.line_quality], weights=lengths)
    )
    assert "Exchange" not in physical_plan(scored)


def test_edge_case_texts_have_valid_scores(spark, model):
    rows = [(None, text) for text in [*corpus.EDGE_CASE_TEXTS, "a line\n" * 20_000]]
    for row in score_quality(corpus.documents(spark, rows), model).collect():
        assert 0 <= row.score <= 1 and (corpus.words_of(row.text) or row.score == 0)


def test_filter_scores_full_text_and_leaves_rows_unchanged(spark, model):
    rng = random.Random(3)
    good_row = (1, corpus.prose(rng))
    rows = [
        good_row,
        good_row,
        (2, corpus.prose(rng, 70) + "\n" + spam(rng, 200)),
        (3, None),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).selectExpr(
        "*", "7 AS score"
    )
    filtered = drop_low_quality(docs, model).collect()
    assert [(*row[:2], row.score) for row in filtered] == [(*good_row, 7)] * 2
    assert corpus.get_conflicting_column_values(filtered) == {
        corpus.CONFLICTING_COLUMNS
    }


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, examples, model):
    docs, labels = examples
    docs = docs.union(docs).union(
        corpus.documents(spark, [(n, "x") for n in (None, -1, -2, -3)])
    )
    labels = [*labels * 2, (None, 1), (-1, None), (-2, 7), (-3, 0), (-3, 1), (-4, 1)]
    retrained = train_quality_model(
        docs.repartition(3), table(spark, LABELS_SCHEMA, labels)
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_keeps_good_documents_when_trained_without_negative_examples(
    spark, examples, labels
):
    model = train_quality_model(examples[0], table(spark, LABELS_SCHEMA, labels))
    assert drop_low_quality(examples[0].filter("doc_id % 4 > 0"), model).count() == 150
