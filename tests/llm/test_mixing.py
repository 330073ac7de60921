"""Tests for source mixing: target sizes, sampling rate reweighting and stochastic rounding."""

import random

import numpy as np
import pytest

from holdfast.llm.mixing import Recipe, mix_sources, plan_mix, stochastic_round_rates
from tests.comparison import assert_same_rows
from tests.llm import corpus


def make_document(doc_id, word_count: int, lang, source) -> tuple:
    return doc_id, "w " * word_count, lang, source


def test_redistributes_shortfall_from_capped_sources(spark):
    # In code point order, the sources have weights 3, 1, 2 and 3. Of the 1,500-word budget, B is
    # capped at 100 and then the null source at 600, leaving 800 to split between weights 1 and 2.
    sizes = {"a": 350, None: 300, "é": 300, "B": 50}
    sources = [source for source, size in sizes.items() for _ in range(size // 5)]
    rows = [make_document(n, 5, None, source) for n, source in enumerate(sources)]
    rows += [(-1, None, None, "a"), (-2, " ", "en", "a")]
    plan = plan_mix(corpus.documents(spark, rows), Recipe((3, 1, 2), 1.5)).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 100, "a": 800 / 3, "é": 1600 / 3, None: 600})
    assert {row.source: row.source_size for row in plan} == sizes
    for source, target in targets.items():
        assert (
            abs(sum(r.size * r.copies for r in plan if r.source == source) - target)
            <= 2.5
        )
    assert {row.copies for row in plan} == {0, 1, 2}
    assert [(row.size, row.copies) for row in plan if row.doc_id < 0] == [(0, 0)] * 2


def test_reweights_sampling_rates_to_preserve_language_shares(spark, as_on_a_cluster):
    rng = random.Random(1)
    stratum_counts = {
        ("en", "a"): 600,
        ("de", "a"): 200,
        ("en", "b"): 200,
        ("de", "b"): 600,
    }
    doc_strata = [
        stratum for stratum, count in stratum_counts.items() for _ in range(count)
    ]
    rows = [
        make_document(n, rng.randint(1, 60), *stratum)
        for n, stratum in enumerate(doc_strata)
    ]
    config = Recipe({"a": 2, "b": 1}, max_copies=4, slack=1e-6)
    plan = plan_mix(corpus.documents(spark, rows), config).toPandas()
    plan = plan.assign(
        lang=[doc_strata[n][0] for n in plan.doc_id], fair=plan.rate * plan["size"]
    )

    language_totals = plan.groupby("lang")[["fair", "size"]].sum()
    targets = plan.groupby("source").target.max()
    assert np.allclose(language_totals.fair, language_totals["size"], rtol=2e-3)
    assert np.allclose(plan.groupby("source").fair.sum(), targets)
    assert np.allclose(
        (plan.copies * plan["size"]).groupby(plan.source).sum(), targets, rtol=5e-3
    )
    # The rates with minimum KL divergence are the product of a source factor and a language factor.
    rates = plan.groupby(["lang", "source"]).rate.max()
    assert rates["de", "a"] / rates["en", "a"] == pytest.approx(
        rates["de", "b"] / rates["en", "b"]
    )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark):
    rows = [make_document(n, 1 + n % 7, "en", "abc"[n % 3]) for n in range(90)]
    rows += [
        rows[0],
        make_document(None, 3, "en", "a"),
        (91, "long " * 100_000, "en", "c"),
    ]
    config = Recipe({"a": 9, "b": 1, "absent": 5}, total_share=0.003)
    plan = plan_mix(corpus.documents(spark, rows), config).collect()
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows[::-1]).repartition(5)
    )
    mixed_rows = mix_sources(docs_df, config).collect()
    assert len(plan) == len(rows)
    assert_same_rows(
        [row[:1] for row in mixed_rows], [r[:1] for r in plan for _ in range(r.copies)]
    )
    assert {row.source for row in mixed_rows} == {"a", "b"}
    assert corpus.get_conflicting_column_values(mixed_rows) == {
        corpus.CONFLICTING_COLUMNS
    }


def test_stochastic_rounding_preserves_total_size_and_expected_rates():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 400, 100))[::-1]
    rates = rng.uniform(0, 2, 100)
    draws = np.array(
        [stochastic_round_rates(rates, sizes, rng.random(100)) for _ in range(600)]
    )
    assert (np.abs(draws - rates) < 1).all()
    assert np.abs(draws @ sizes / (rates @ sizes) - 1).max() < 0.002
    assert np.abs(draws.mean(axis=0) - rates)[:80].mean() < 0.03


@pytest.mark.parametrize("weights", [(), (0,), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Recipe(weights)
