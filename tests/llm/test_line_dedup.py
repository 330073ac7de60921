"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from holdfast.llm.line_dedup import deduplicate_lines
from tests.builders import physical_plan
from tests.comparison import assert_same_rows
from tests.llm import corpus


def reference_line_dedup(rows, window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if corpus.words_of(line)
        ]
        for window_indices in zip(
            *[nonblank_indices[offset:] for offset in range(window_size)]
        ):
            window = tuple(lines[index] for index in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((doc_id, text and remaining_text, sorted(removed_indices)))
    return results


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_implementation(spark, as_on_a_cluster, width):
    rng = random.Random(width)
    lines = [*"abcdefg", "a ", "é", "", " \r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]
    long_text = "\n".join(f"line {n % 30_000}" for n in range(50_000))
    rows = list(
        enumerate([*texts, *corpus.EDGE_CASE_TEXTS, long_text, *["x\ny\nz"] * 80])
    )
    deduplicated_df = deduplicate_lines(corpus.documents(spark, rows[::-1]), width)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "removed_lines"),
        reference_line_dedup(rows, width),
    )


def test_merges_overlapping_windows_and_keeps_two_line_matches(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "new\na\nb\n\nc\nd\nend"), (3, "a\nb\nother")]
    deduplicated_df = deduplicate_lines(corpus.documents(spark, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0], (2, "new\nend"), rows[2]]
    )
    assert not any(
        name in physical_plan(deduplicated_df) for name in ("Python", "Pandas", "Arrow")
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    rows = [
        (None, "a\nb\nc\nx"),
        *[(1, "a\nb\nc")] * 2,
        *[(2, "a\nb\nc")] * 2,
        (2, "y"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = deduplicate_lines(docs_df).collect()
    expected = [(None, "x"), *rows[1:3], (2, ""), (2, ""), (2, "y")]
    assert_same_rows([row[:2] for row in actual], expected)
    assert corpus.get_conflicting_column_values(actual) == {corpus.CONFLICTING_COLUMNS}
