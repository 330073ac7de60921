"""Prepare a text corpus step by step. Each command reads a table and writes a new folder."""

import argparse
import inspect
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import HoldfastError, SetupError
from holdfast.llm.chosen_path import ChosenPath
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_dedup import deduplicate_lines
from holdfast.llm.mixing import Recipe, mix_sources
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.neighbours import Search, find_nearest_neighbours
from holdfast.llm.packing import assemble_sequences, pack_pieces
from holdfast.llm.pii import pseudonymise_pii
from holdfast.llm.quality_classifier import drop_low_quality, train_quality_model
from holdfast.llm.quality_rules import filter_by_rules
from holdfast.llm.tokens import tokenize_pieces
from holdfast.llm.warc import read_warc, resolve_revisits, write_warc
from holdfast.session import build_session
from holdfast.sources import folders
from holdfast.workspace import new_scratch_path

# Read from the environment because a CLI argument would expose the key in the process list.
SURROGATE_KEY_ENV_VAR = "HOLDFAST_SURROGATE_KEY"


def classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a quality classifier on labelled documents and drop low-scoring documents."""
    docs_df = spark.read.parquet(args.input)
    model = train_quality_model(docs_df, spark.read.parquet(args.labels))
    return drop_low_quality(docs_df, model, args.min_score)


def apply_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop documents that are outliers for their language and source."""
    return filter_by_rules(spark.read.parquet(args.input))


def dedup_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence."""
    return deduplicate_lines(spark.read.parquet(args.input), args.window_lines)


def dedup_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), ChosenPath(args.threshold)
    )


def replace_pii(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pseudonymise PII using the secret key in HOLDFAST_SURROGATE_KEY."""
    if not (key := os.environ.get(SURROGATE_KEY_ENV_VAR)):
        raise SetupError(f"set {SURROGATE_KEY_ENV_VAR} to a secret key")
    return pseudonymise_pii(spark.read.parquet(args.input), key.encode())


def licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Annotate each document with its detected licences."""
    return scan_licenses(spark.read.parquet(args.input))


def mix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsample or downsample documents to match the target weight of each source."""
    config = Recipe(dict(args.weight), args.total_share, args.max_copies)
    return mix_sources(spark.read.parquet(args.input), config)


def pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    docs_df = spark.read.parquet(args.input)
    chunks_df = tokenize_pieces(docs_df, args.tokenizer, args.tokens, args.end_id)
    return assemble_sequences(pack_pieces(chunks_df, args.tokens))


def neighbours(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the largest inner products for each query."""
    queries_df = spark.read.parquet(args.queries)
    vectors_df = spark.read.parquet(args.input)
    return find_nearest_neighbours(
        queries_df, vectors_df, args.count, Search(args.confidence)
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write web pages to WARC archives, deduplicating repeated payloads."""
    write_warc(spark.read.parquet(args.input), args.output)


def unarchive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read WARC archives into a table, resolving revisit records to their payloads."""
    records_path = new_scratch_path(spark, "records")
    read_warc(spark, args.input).write.parquet(records_path)
    return resolve_revisits(spark.read.parquet(records_path))


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_COMMANDS = {
    classify: ("--labels", "--min-score"),
    apply_rules: (),
    dedup_lines: ("--window-lines",),
    dedup_documents: ("--threshold",),
    replace_pii: (),
    licenses: (),
    mix: ("--weight", "--total-share", "--max-copies"),
    pack: ("--tokenizer", "--tokens", "--end-id"),
    neighbours: ("--queries", "--count", "--confidence"),
    archive: (),
    unarchive: (),
}
_OPTIONS = {
    "--input": dict(required=True, help="the Parquet table or the archives to read"),
    "--output": dict(required=True, help="a folder that does not exist yet"),
    "--labels": dict(required=True, help="table of doc_id and a quality of 0 or 1"),
    "--min-score": dict(
        type=float, default=0.5, help="least expected share of good text"
    ),
    "--window-lines": dict(type=int, default=3, help="lines of the shortest passage"),
    "--threshold": dict(
        type=float, default=ChosenPath.threshold, help="least Jaccard similarity"
    ),
    "--weight": dict(
        type=source_weight, action="append", required=True, metavar="SOURCE=WEIGHT"
    ),
    "--total-share": dict(
        type=float, default=Recipe.total_share, help="words out per word in"
    ),
    "--max-copies": dict(
        type=int, default=Recipe.max_copies, help="most uses of one document"
    ),
    "--tokenizer": dict(required=True, help="a JSON file of the tokenizers library"),
    "--tokens": dict(type=int, default=2048, help="length of a sequence"),
    "--end-id": dict(type=int, default=0, help="the token that ends a document"),
    "--queries": dict(required=True, help="table of vec_id and embedding"),
    "--count": dict(type=int, default=20, help="neighbours per query"),
    "--confidence": dict(
        type=float, default=Search.confidence, help="least expected recall"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per pipeline step."""
    parser = argparse.ArgumentParser(prog="holdfast.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for option in ("--input", "--output", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Existing output is never overwritten."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"holdfast {args.command}")
    try:
        if folders.exists(spark, args.output):
            raise SetupError(f"{args.output} already exists")
        if (result_df := args.run(spark, args)) is not None:
            result_df.write.parquet(args.output)
    except HoldfastError as error:
        print(f"holdfast.llm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
