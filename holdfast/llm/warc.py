"""Write web pages to WARC archives and read archives of any size in parallel.

Tasks open files directly through ``pyarrow.fs``, so the directory must be on storage shared by all
executors: a mounted disk, HDFS, S3 or Google Cloud Storage.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import SetupError
from holdfast.llm.columns import restore_columns, stash_columns
from holdfast.llm.tasks import Columns, map_batches
from holdfast.llm.warc_format import ArchiveReader, Member, encode_record, split_message
from holdfast.operators.joins import lookup_join
from holdfast.sources import folders
from holdfast.workspace import materialize

RECORD_SCHEMA = (
    "file string, offset long, compressed_bytes long, record_type string, url string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)

# The WARC profile URI for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Reserved URL characters that must not be percent-encoded.
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``; return the files written.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest id (nulls last) become response
    records, and the rest become revisit records that reference the response. The header for a null
    id or URL is omitted. Deduplication shuffles digests rather than payloads.

    Each non-empty partition is written to a temporary file and renamed on completion, so task
    retries are idempotent. ``output_dir`` must not already exist.
    """
    spark = pages.sparkSession
    if folders.exists(spark, output_dir):
        raise SetupError(f"{output_dir} already exists")
    output_dir = folders.create(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        file_system, fs_path = _locate(output_dir)
        temp_path = f"{fs_path}/.{file_name}.{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    file.write(
                        encode_record(
                            *_build_record(page, warc_date), compression_level
                        )
                    )
                record_count += len(batch)
        file_system.move(temp_path, f"{fs_path}/{file_name}")
        yield [folders.join(output_dir, file_name)], [record_count]

    records = _with_revisit_references(pages, min_revisit_bytes)
    files = materialize(
        map_batches(records, write_archive, "file string, records long")
    )
    folders.touch(spark, folders.join(output_dir, "_SUCCESS"))
    return files


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into a DataFrame with :data:`RECORD_SCHEMA`.

    Files are divided into splits of ``split_bytes``; no index is needed. Each task scans for the
    gzip magic bytes, validates candidates by decoding them, and emits the records that start in
    its split, so each record appears exactly once at any split size. Header names are lowercased.
    ``payload`` is the raw body for HTTP messages and the full content block otherwise.

    A corrupt byte range with no valid record produces one row of type ``damaged``, and reading
    resumes after it. Empty files and directories produce no rows.
    """
    if split_bytes < 1:
        raise ValueError(f"split_bytes must be positive, not {split_bytes}")

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for member in _read_members(**split):
                rows.append(_member_to_row(split["path"], member))
                buffered_bytes += len(member.block) + 2048
                if buffered_bytes > _BATCH_BYTES:
                    yield map(list, zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield map(list, zip(*rows))

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").filter(
        "length > 0"
    )
    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = files.selectExpr("path", "length", start_expr)
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    partitioned_splits = splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    )
    return map_batches(partitioned_splits, read_ranges, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit record in the output of :func:`read_warc`.

    The payload comes from a response with the same digest header, or is null if ``records`` has no
    match. Other rows are unchanged, and only payloads referenced by a revisit are copied.
    ``records`` is scanned several times, so materialize it first.
    """
    digest = F.col("headers")["warc-payload-digest"]
    df = stash_columns(
        records, kind=F.col("record_type"), digest=digest, body=F.col("payload")
    )
    is_revisit = F.col("kind").eqNullSafe("revisit")
    revisits = df.filter(is_revisit).drop("body")
    revisit_digests = materialize(revisits.select("digest").distinct())
    responses = lookup_join(
        df.filter("kind = 'response'"), revisit_digests, ["digest"], "left_semi"
    )
    bodies = materialize(responses.groupBy("digest").agg(F.min("body").alias("body")))
    resolved = df.filter(~is_revisit).unionByName(
        lookup_join(revisits, bodies, ["digest"])
    )
    return restore_columns(resolved, records, payload=F.col("body"))


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id and URL of the page that each revisit duplicates."""
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", "url")
    )
    originals = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
    )
    duplicate_digests = materialize(originals.filter("copies > 1").drop("copies"))
    original = F.expr("if(page_id <=> original.page_id, NULL, original)")
    return lookup_join(pages, duplicate_digests, ["digest"]).withColumn(
        "original", original
    )


def _build_record(page: dict, warc_date: str) -> tuple[dict[str, object], bytes]:
    def make_record_id(page_ref: dict) -> str:
        name = f"{page_ref['page_id']} {page_ref['url']} {page['digest']} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_target_uri(page_ref: dict) -> str | None:
        return page_ref["url"] and quote(page_ref["url"], _URL_SAFE_CHARS)

    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not original:
        return headers, http_header + page["payload"]
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": encode_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return headers | revisit_headers, http_header


def _read_members(path: str, length: int, start: int, end: int) -> Iterator[Member]:
    file_system, fs_path = _locate(path)
    with io.BufferedReader(file_system.open_input_file(fs_path), _BUFFER_BYTES) as file:
        yield from ArchiveReader(file, length).members_starting_in(start, end)


def _member_to_row(path: str, member: Member) -> tuple:
    headers = member.headers
    http_headers = {}
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_message(payload)
    location = (path, member.start, member.end - member.start)
    record_type = headers.get("warc-type", "damaged")
    url = headers.get("warc-target-uri")
    return (
        *location,
        record_type,
        url,
        list(headers.items()),
        list(http_headers.items()),
        payload,
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a ``pyarrow`` file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), ":/@"))
