"""Queries that run the corpus operators on the tables in a data directory with default settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import SetupError
from holdfast.llm.chain_crf import ChainCRF
from holdfast.llm.chosen_path import ChosenPath
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_dedup import deduplicate_lines
from holdfast.llm.mixing import Recipe, plan_mix
from holdfast.llm.near_duplicates import find_near_duplicate_groups
from holdfast.llm.neighbours import find_nearest_neighbours
from holdfast.llm.packing import pack_pieces
from holdfast.llm.pii import pseudonymise_pii
from holdfast.llm.quality_classifier import score_quality, train_quality_model
from holdfast.llm.quality_rules import evaluate_quality_rules
from holdfast.llm.tokens import tokenize_pieces
from holdfast.llm.warc import read_warc, write_warc
from holdfast.sources import folders
from holdfast.workspace import new_scratch_path

# Source weights cycle through 3, 1 and 2, and the mix is 1.5 times the corpus size.
RECIPE = Recipe(weights=(3, 1, 2), total_share=1.5, max_copies=2)
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
# Spark redacts this setting's value from its logs because the name contains "secret".
SURROGATE_KEY_SETTING = "spark.holdfast.surrogate.secret"

# Holdout split: one third of the documents, whose labels are never used for training.
_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)


def build_quality_model(spark: SparkSession, data_dir: str) -> ChainCRF:
    """Train the line-level quality model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT}")
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag each group's representative."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, ChosenPath(threshold))


def source_mix(
    spark: SparkSession, data_dir: str, recipe: Recipe = RECIPE
) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), recipe)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents in the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, build_quality_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "filter(line_quality, judged -> judged.good < 0.5).line AS bad_lines",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_measures",
        "limits_of",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the web pages to WARC with payload deduplication, then read back the record metadata."""
    output_dir = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    declared_length = "bigint(http_headers['content-length'])"
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return read_warc(spark, output_dir).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"if(record_type = 'revisit', {declared_length}, length(payload)) AS payload_bytes",
        f"if(record_type = 'revisit', {declared_digest}, sha2(payload, 256)) AS payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values.

    The key is read from ``spark.holdfast.surrogate.secret``. If unset, a publicly known default is
    used, which is only safe for testing: anyone could verify a guessed entity against the output.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "a public key for trials").encode()
    pseudonymised_df = pseudonymise_pii(read_table(spark, data_dir, "documents"), key)
    return pseudonymised_df.selectExpr(
        "doc_id", "text", "size(pii_spans) AS n_replaced", "pii_spans"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document grants."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id", "licenses", "license_category", "license_evidence"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of three or more lines across the corpus, keeping the first occurrence."""
    deduplicated_df = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences, with a checksum of each piece's token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_pieces(docs, get_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
