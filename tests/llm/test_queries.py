"""Tests for the corpus queries and pipeline on sample and empty tables."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.concurrency import map_concurrently
from holdfast.llm import queries, queries_sql
from tests.comparison import assert_matches_sql, assert_same_rows, open_duckdb
from tests.llm import corpus

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES = (
    queries.near_duplicates,
    queries.source_mix,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.warc_round_trip,
    queries.pii_surrogates,
    queries.license_scan,
    queries.embedding_neighbours,
    queries.line_dedup,
    queries.packed_pieces,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("name", ["near_duplicates", "warc_round_trip", "line_dedup"])
def test_query_matches_reference_sql(spark, medium_dir, name):
    actual = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(
        actual, open_duckdb(medium_dir), getattr(queries_sql, name.upper())
    )


def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path):
    for name in TABLES:
        empty_df = queries.read_table(spark, small_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    results = map_concurrently(
        spark, lambda query: query(spark, str(tmp_path)).collect(), QUERIES
    )
    assert results == [[]] * len(QUERIES)


def test_held_out_labels_are_predicted_without_leakage(spark, medium_dir, tmp_path):
    labels = queries.read_table(spark, medium_dir, "labels")
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    label_by_id = dict(labels.select("doc_id", "quality").collect())
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in scores
            if r.held_out and label_by_id.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0

    flip_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    labels.selectExpr("doc_id", flip_expr).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_embedding_search_has_high_recall_on_sample_data(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    ids = np.array([r.vec_id for r in rows])
    vectors = np.array([r.embedding for r in rows])
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    top_k = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in top_k
        if query_id % 20 == 0
        for vec_id in neighbours
    }
    actual = (
        queries.embedding_neighbours(spark, medium_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_piece_checksums_match_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            token_ids = ids[start : start + 2048]
            expected.append(
                (row.doc_id, piece, start, len(token_ids), zlib.crc32(token_ids))
            )
    pieces = queries.packed_pieces(spark, small_dir)
    assert_same_rows(pieces.drop("sequence_id", "offset"), expected)


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    rng = random.Random(1)
    passage = corpus.prose(rng, 3)
    paragraph = corpus.prose(rng, 1, 200)
    # The spam is synthetic test data.
    spam = "BUY!! NOW!! " * 50
    injected_texts = [
        spam,
        passage,
        f"{passage}\nOwn words.",
        paragraph,
        f"{paragraph} More words.",
    ]
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*injected_texts, *corpus.EDGE_CASE_TEXTS], 10_000)
    ]
    docs = queries.read_table(spark, small_dir, "documents")
    docs = corpus.with_conflicting_columns(
        docs.union(corpus.documents(spark, [*rows, rows[3]]))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{small_dir}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stages = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").iterdir())[:4]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    filtered, line_deduplicated, doc_deduplicated = (
        stage.filter("doc_id BETWEEN 10000 AND 10004").select("doc_id", "text")
        for stage in stages[:3]
    )
    assert_same_rows(filtered, [row[:2] for row in (*rows[1:5], rows[3])])
    expected = [(10_001, passage), (10_002, "Own words."), (10_003, paragraph)]
    assert_same_rows(line_deduplicated, [*expected, rows[3][:2], rows[4][:2]])
    assert_same_rows(doc_deduplicated, expected)
    assert stages[1].filter("n_chars != length(text)").isEmpty()

    words_before, words_after = (
        sum(len(corpus.words_of(r.text)) for r in s.collect()) for s in stages[2:]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert_same_rows(
        pieces.filter("piece = 0").select("doc_id"), stages[3].select("doc_id")
    )
