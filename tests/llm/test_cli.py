"""End-to-end tests for the corpus CLI commands."""

import pytest

from holdfast.llm import cli, queries
from tests.comparison import assert_same_rows
from tests.llm import corpus

# The email address is fictitious.
PASSAGE = (
    "Write to jo@example.org today.\nReleased under the MIT License.\nThat is all."
)


@pytest.fixture
def docs(spark, tmp_path) -> str:
    rows = [(1, PASSAGE), (2, PASSAGE), (3, "Other words.", "en", "books")]
    corpus.documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    return f"{tmp_path}/docs"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str):
        output_path = f"{tmp_path}/{command}"
        assert (
            cli.main(
                [command, "--input", input_path, "--output", output_path, *options]
            )
            == 0
        )
        return spark.read.parquet(output_path)

    return run_command


def test_document_selection_commands(run, docs):
    assert_same_rows(run("dedup-documents", docs).select("doc_id"), [(1,), (3,)])
    assert_same_rows(
        run("mix", docs, "--weight", "books=1").select("doc_id"), [(3,), (3,)]
    )
    assert run("apply-rules", docs).isEmpty()


def test_document_transformation_and_annotation_commands(run, docs):
    deduplicated_df = run("dedup-lines", docs).select("text")
    assert_same_rows(deduplicated_df, [(PASSAGE,), ("",), ("Other words.",)])
    assert run("licenses", docs).filter("license_category = 'permissive'").count() == 2
    (sequence,) = run(
        "pack", docs, "--tokenizer", queries.get_tokenizer_path()
    ).collect()
    assert sorted(span.doc_id for span in sequence.spans) == [1, 2, 3]


def test_commands_with_second_input_table(spark, run, small_dir):
    documents_path = f"{small_dir}/documents.parquet"
    embeddings_path = f"{small_dir}/embeddings.parquet"
    filtered_df = run(
        "classify", documents_path, "--labels", f"{small_dir}/labels.parquet"
    )
    assert 0 < filtered_df.count() < spark.read.parquet(documents_path).count()
    neighbours_df = run(
        "neighbours", embeddings_path, "--queries", embeddings_path, "--count", "2"
    )
    assert neighbours_df.count() == 2 * spark.read.parquet(embeddings_path).count()


def test_archive_round_trip_preserves_pages(spark, run, small_dir, tmp_path):
    pages_path = f"{small_dir}/pages.parquet"
    archive_dir = f"{tmp_path}/archives"
    assert cli.main(["archive", "--input", pages_path, "--output", archive_dir]) == 0
    restored_df = run("unarchive", archive_dir).selectExpr(
        "bigint(headers['page-id'])", "string(payload)"
    )
    assert_same_rows(
        restored_df, spark.read.parquet(pages_path).select("page_id", "html").collect()
    )


def test_replace_pii_requires_key_and_does_not_overwrite_output(
    run, docs, tmp_path, monkeypatch, capsys
):
    arguments = ["replace-pii", "--input", docs, "--output", f"{tmp_path}/replace-pii"]
    monkeypatch.delenv(cli.SURROGATE_KEY_ENV_VAR, raising=False)
    assert (
        cli.main(arguments) == 1
        and cli.SURROGATE_KEY_ENV_VAR in capsys.readouterr().err
    )
    monkeypatch.setenv(cli.SURROGATE_KEY_ENV_VAR, "made up for the test")
    assert (
        run("replace-pii", docs).filter("text NOT LIKE '%jo@example.org%'").count() == 3
    )
    assert cli.main(arguments) == 1 and "already exists" in capsys.readouterr().err
