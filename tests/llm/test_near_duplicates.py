"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from holdfast.llm import near_duplicates
from holdfast.llm.chosen_path import ChosenPath, build_trees
from holdfast.llm.components import connected_components
from holdfast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from holdfast.llm.shingles import SKETCH_FIELDS, compute_shingle_sets, sketch_sets
from holdfast.llm.tasks import make_text_udf
from holdfast.workspace import materialize
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import corpus

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(vertices, edges) -> dict:
    groups = {vertex: {vertex} for vertex in vertices}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {vertex: min(group) for vertex, group in groups.items()}


def brute_force_near_duplicates(rows, threshold: float) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = corpus.words_of((text or "").translate(LOWER_ASCII))
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= min_jaccard
    ]
    roots = reference_connected_components(shingles, edges)
    return [(n, len(shingles[n]), roots[n], roots[n] == n) for n, _ in rows]


def edited(rng: random.Random, words: list[str], num_edits: int) -> str:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build small and large near-threshold clusters, a transitive chain and texts sharing a passage."""
    rng = random.Random(1)
    texts = []
    for cluster_size in (*[2] * 30, 5, 12, 90):
        base = corpus.random_words(rng, 150)
        texts += [edited(rng, base, rng.randint(0, 4)) for _ in range(cluster_size)]
    chain_words = corpus.random_words(rng, 300)
    passage = corpus.random_words(rng, 70)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 5)]
    for _ in range(60):
        words = passage + corpus.random_words(rng, 45)
        texts += [" ".join(words), edited(rng, words, 1)]
    texts += [*corpus.EDGE_CASE_TEXTS * 2, "Two WORDS", "two\n words ", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(("threshold", "leaf_size"), [(0.85, 6), (0.8, 256)])
def test_groups_match_brute_force(spark, threshold, leaf_size):
    rows = make_near_duplicate_corpus()
    config = ChosenPath(threshold, leaf_size=leaf_size)
    groups = find_near_duplicate_groups(corpus.documents(spark, rows), config)
    assert_same_rows(groups, brute_force_near_duplicates(rows, threshold))


def test_similarity_threshold_is_inclusive(spark, as_on_a_cluster):
    first, second = ([f"{letter}{n}" for n in range(24)] for letter in "ab")
    texts = [" ".join(words) for words in (first, first[:21], second, second[:20])]
    groups = find_near_duplicate_groups(
        corpus.documents(spark, enumerate(texts)), ChosenPath(0.85)
    )
    expected = [(0, 20, 0, True), (1, 17, 0, False), (2, 20, 2, True), (3, 16, 3, True)]
    assert_same_rows(groups, expected)


def test_large_templated_cluster_is_resolved_in_linear_time(spark):
    rng = random.Random(4)
    template = corpus.random_words(rng, 150)
    rows = [(0, " ".join(template))]
    for doc_id in range(1, 400):
        field_positions = (20, 60, 100) if doc_id % 2 else (rng.randrange(150),)
        words = [
            f"field{doc_id}" if n in field_positions else word
            for n, word in enumerate(template)
        ]
        rows.append((doc_id, " ".join(words)))
    with patch.object(
        near_duplicates, "_tiles", wraps=near_duplicates._tiles
    ) as tiles_spy:
        docs = corpus.documents(spark, rows)
        groups = find_near_duplicate_groups(docs, ChosenPath(0.85, leaf_size=32))
    assert_same_rows(groups, brute_force_near_duplicates(rows, 0.85))
    # A pivot's own shingles are not counted, so one member of each dense group may remain unresolved.
    assert (
        tiles_spy.call_args.args[0]
        .filter("NOT is_core AND doc_id != pivot_id")
        .isEmpty()
    )


def test_documents_sharing_a_passage_respect_leaf_size(spark):
    rng = random.Random(2)
    passage = corpus.random_words(rng, 50)
    rows = [(n, " ".join(passage + corpus.random_words(rng, 50))) for n in range(300)]
    sketch_udf = make_text_udf(
        lambda texts: sketch_sets(*compute_shingle_sets(texts, 5), 0), SKETCH_FIELDS
    )
    sketches = corpus.documents(spark, rows).select(
        "doc_id", sketch_udf("text").alias("sketch")
    )
    sketches = materialize(
        sketches.selectExpr("doc_id", "sketch.signature", "sketch.bits", "1 AS weight")
    )
    leaves, dense = build_trees(sketches, ChosenPath(leaf_size=24))
    assert dense is None
    assert leaves.groupBy("node").count().agg(F.max("count")).first()[0] <= 24


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert_same_rows([row[:2] for row in deduplicated], rows[2:])
    assert corpus.get_conflicting_column_values(deduplicated) == {
        corpus.CONFLICTING_COLUMNS
    }


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(100, n) for n in range(50, 130)],
        (200, 200),
        (201, 202),
    ]
    roots = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    actual = connected_components(
        table(spark, "a long, b long", edges), links_per_task=45
    )
    assert_same_rows(actual, [pair for pair in roots.items() if pair[0] != pair[1]])


def test_higher_recall_requires_more_trees():
    assert (
        1
        == ChosenPath(1.0).trees
        < ChosenPath(recall=0.9).trees
        < ChosenPath().trees
        < 64
    )
    with pytest.raises(ValueError, match="threshold"):
        ChosenPath(0.1)
