"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder must contain ``documents.parquet`` and ``labels.parquet``. Each stage reads the
full materialized output of the previous stage, so intermediate results can be inspected later.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.columns import restore_columns, stash_columns
from holdfast.llm.line_dedup import has_word, deduplicate_lines
from holdfast.llm.mixing import mix_sources
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack_pieces
from holdfast.llm.quality_classifier import drop_low_quality
from holdfast.llm.tokens import tokenize_pieces
from holdfast.session import build_session
from holdfast.sources import folders
from holdfast.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the classifier trained on ``sf_dir``'s labels."""
    return drop_low_quality(docs, queries.build_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents left with no words.

    Rows with no removed lines pass through unchanged, even if their text is null or empty.
    """
    df = stash_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "n_chars")}
    )
    text = F.col("text")
    is_unchanged = F.size("removed_lines") == 0
    df = deduplicate_lines(df).filter(is_unchanged | has_word(text))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(text))
    return restore_columns(df, docs, text=text, n_chars=n_chars)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with no ID or no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled rows keep their IDs."""
    return mix_sources(docs, queries.RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and pack the pieces into sequences.

    Duplicate rows are packed independently, and null text is treated as empty. Each output row
    contains a piece's token IDs (two bytes each), its sequence and its offset in that sequence.
    """
    pieces = tokenize_pieces(
        docs, queries.get_tokenizer_path(), queries.SEQUENCE_TOKENS, id_bytes=2
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes under ``output``, which defaults to a new shared scratch directory. Existing
    output is never overwritten: the write fails if it already exists.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_path = folders.join(output, f"{stage_number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"), arguments.data_folder, arguments.output_folder
    )
