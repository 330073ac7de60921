"""Tests for text counts, quantile sketch accuracy and adaptive quality thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import quantile_sketch
from holdfast.llm.quality_rules import (
    COUNT_COLUMNS,
    add_text_counts,
    filter_by_rules,
    evaluate_quality_rules,
)
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import corpus


def reference_text_counts(text: str | None) -> tuple:
    words, text = corpus.words_of(text), text or ""
    lines = [line for line in text.split("\n") if corpus.words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum("A" <= char <= "Z" for char in text),
    )


def test_text_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\n", "é#\n", " \n", "<😀>\t", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(300)]
    rows = list(enumerate([*texts, *corpus.EDGE_CASE_TEXTS]))
    actual = add_text_counts(corpus.documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual, [(doc_id, *reference_text_counts(text)) for doc_id, text in rows]
    )


def test_merged_sketches_approximate_exact_quantiles(spark):
    values = [0.0] * 200 + np.random.default_rng(1).lognormal(0, 3, 1800).tolist()
    values_df = table(
        spark, "part int, value double", [(n % 7, v) for n, v in enumerate(values)]
    )
    sketches = quantile_sketch.sketch_values(
        values_df.selectExpr("*", "1 AS key"), ["key", "part"]
    )
    merged = quantile_sketch.merge_sketches(sketches, ["key"])
    actual = quantile_sketch.estimate_quantiles(
        merged, ["key"], a=0.05, b=0.5, c=0.99
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx(
        [2000, *exact], rel=quantile_sketch.RELATIVE_ERROR
    )


def test_thresholds_adapt_to_language_and_source(spark, as_on_a_cluster):
    rng = random.Random(2)

    def make_symbol_heavy_text() -> str:
        return corpus.prose(rng).replace(" ", "& ")

    def make_long_word_text() -> str:
        return corpus.prose(rng).replace(" ", "schaft ")

    baseline = [(corpus.prose(rng), "en", "news") for _ in range(300)]
    baseline += [(make_symbol_heavy_text(), "en", None) for _ in range(50)]
    baseline += [(make_long_word_text(), None, f"site {n % 5}") for n in range(50)]
    cases = {
        (make_symbol_heavy_text(), "en", "news"): (["symbols"], "source"),
        (make_symbol_heavy_text(), "en", None): ([], "source"),
        (make_long_word_text(), "en", "news"): (["word_length"], "source"),
        (make_long_word_text(), None, "news"): ([], "language"),
        (corpus.prose(rng).upper(), "fr", "news"): (["capitals"], "corpus"),
    }
    rows = [(n, *row) for n, row in enumerate([*cases, *baseline])]
    results = (
        evaluate_quality_rules(corpus.documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_measures, row.limits_of) for row in results[:5]] == [
        *cases.values()
    ]
    assert [row.doc_id for row in results if not row.kept] == [0, 2, 4]


def test_fixed_thresholds_are_inclusive_and_rows_pass_unchanged(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        return " ".join(
            [*(f"w{n:02d}" for n in range(num_unique)), *["rep"] * num_repeated]
        )

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(24, 26)),
        (3, None),
        *[(None, make_text(25, 25))] * 2,
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).selectExpr(
        "*", "0 AS kept"
    )
    filtered = filter_by_rules(docs).collect()
    assert [(*row[:2], row.kept) for row in filtered] == [(*rows[-1], 0)] * 2
    assert corpus.get_conflicting_column_values(filtered) == {
        corpus.CONFLICTING_COLUMNS
    }
