"""Tests for word and line byte spans, grouped batch processing and passthrough columns."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.columns import restore_columns, stash_columns
from holdfast.llm.tasks import map_groups
from holdfast.llm.texts import TextBlock, flag_duplicates, slice_by_bytes
from tests.builders import session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("ab \n\t\x0b\x1c\0é 😀", max_size=40), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_spans_match_words_and_lines_and_hash_by_content(texts):
    block = TextBlock(pa.array(texts, pa.string()))
    for spans, split in (
        (block.words, words_of),
        (block.lines, lambda t: (t or "").split("\n")),
    ):
        span_texts = [
            block.raw[start:end].decode()
            for start, end in zip(spans.starts, spans.ends)
        ]
        assert span_texts == [part for text in texts for part in split(text)]
        assert spans.counts.tolist() == [len(split(text)) for text in texts]
        hashes = block.hashes(spans).tolist()
        assert len({*zip(span_texts, hashes)}) == len({*span_texts}) == len({*hashes})


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2))))
def test_flags_duplicates_within_scope(items):
    hashes, scopes = np.array(items, np.uint64).reshape(-1, 2).T
    is_duplicate, seen_before = flag_duplicates(hashes, scopes)
    assert is_duplicate.tolist() == [items.count(item) > 1 for item in items]
    assert seen_before.tolist() == [
        item in items[:index] for index, item in enumerate(items)
    ]


def test_slice_by_bytes_covers_each_text_exactly_once():
    texts = pa.array(["a" * 30, None, "b", "c" * 8, ""])
    assert [*slice_by_bytes(texts, 10)] == [slice(0, 1), slice(1, 4), slice(4, 5)]
    assert [*slice_by_bytes(texts[:0])] == []


def test_map_groups_does_not_split_groups_across_batches(spark):
    df = spark.range(200).selectExpr("bigint(sqrt(id)) AS key")

    def count_groups(batch, bounds):
        return batch["key"].take(bounds[:-1]), np.diff(bounds)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        counts_df = map_groups(df, "key", count_groups, "key long, count long")
        assert_same_rows(counts_df, df.groupBy("key").count())


def test_restore_columns_overwrites_matching_columns_and_preserves_others(spark):
    df = spark.sql("SELECT 1 AS Score, 2 AS work, 3 AS `a.b`")
    stashed_df = stash_columns(df, work=F.col("work") * 10)
    restored_df = restore_columns(stashed_df, df, score=F.col("work"), new=F.lit(4))
    assert restored_df.first().asDict() == {"Score": 20, "work": 2, "a.b": 3, "new": 4}
