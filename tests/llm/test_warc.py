"""Tests for WARC round trips and consistent reads across split boundaries."""

import gzip
import io
import random

import pytest

from holdfast.errors import SetupError
from holdfast.llm.warc import read_warc, resolve_revisits, write_warc
from holdfast.llm.warc_format import ArchiveReader, encode_record
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, level: int = 6) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_blocks(content: bytes, split_bytes: int) -> list[bytes | None]:
    """Read the record blocks from every split of a file, with None marking corrupt data."""
    reader = ArchiveReader(io.BytesIO(content), len(content))
    return [
        member.block if member.headers else None
        for start in range(0, len(content), split_bytes)
        for member in reader.members_starting_in(
            start, min(start + split_bytes, len(content))
        )
    ]


def test_each_record_is_read_once_for_any_split_size():
    blocks = [b"", b"one", b"\r\n\r\n", b"\x1f\x8b\x08" * 9]
    content = b"".join(make_warc_record(block, level=0) for block in blocks)
    assert all(
        read_blocks(content, size) == blocks for size in range(1, len(content) + 2)
    )


@pytest.mark.parametrize("split_bytes", [9_001, 65_536, 10**7])
def test_nested_archive_in_payload_is_not_parsed_as_records(split_bytes):
    rng = random.Random(1)
    nested_archive = b"".join(make_warc_record(rng.randbytes(900)) for _ in range(150))
    blocks = [rng.randbytes(rng.randint(0, 5000)) for _ in range(80)]
    blocks[30:30] = [nested_archive, gzip.compress(b"no record") * 50]
    assert (
        read_blocks(
            b"".join(make_warc_record(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [1_500, 20_011, 10**7])
def test_corruption_is_reported_once_and_reading_continues(split_bytes):
    # The corruption is injected deliberately for this test.
    rng = random.Random(2)
    blocks = [rng.randbytes(3000) for _ in range(60)]
    members = [make_warc_record(block) for block in blocks]
    members[35] = members[35][:1000] + b"flipped" + members[35][1007:]
    actual = read_blocks(b"junk" + b"".join(members)[:-5], split_bytes)
    assert actual == [None, *blocks[:35], None, *blocks[36:-1], None]


def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(3)
    at_min_size, below_min_size = "é" * 50, "x" * 99
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        below_min_size,
        below_min_size,
        *(corpus.prose(rng) for _ in range(50)),
    ]
    responses = [(n, f"https://example.com/{n}", text) for n, text in enumerate(texts)]
    responses += [(-1, None, at_min_size)] * 2
    revisits = [
        (n, "https://example.com/copy", at_min_size) for n in (None, *range(100, 130))
    ]
    pages = corpus.with_conflicting_columns(
        table(spark, PAGES_SCHEMA, revisits + responses)
    )
    output_dir = str(tmp_path / "a 100% new folder")
    assert (
        sum(file.records for file in write_warc(pages, output_dir).collect())
        == pages.count()
    )

    actual = read_warc(spark, output_dir, split_bytes=7000).selectExpr(
        "bigint(headers['page-id'])",
        "url",
        "string(payload)",
        "record_type",
        "bigint(headers['refers-to-page-id'])",
    )
    expected = [(n, url, html or "", "response", None) for n, url, html in responses]
    assert_same_rows(
        actual, expected + [(n, url, "", "revisit", -1) for n, url, _ in revisits]
    )
    with pytest.raises(SetupError, match="already exists"):
        write_warc(pages, output_dir)


def test_archive_is_valid_gzip_and_url_cannot_inject_headers(spark, tmp_path):
    pages = table(
        spark, PAGES_SCHEMA, [(1, "http://example.com/é\r\nWARC-Type: x", "<p>")]
    )
    write_warc(pages, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    content = gzip.decompress(file.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert (
        b"\r\nWARC-Target-URI: http://example.com/%C3%A9%0D%0AWARC-Type:%20x\r\n"
        in content
    )
    assert content.endswith(b"Content-Length: 3\r\n\r\n<p>\r\n\r\n")


def test_revisit_payload_is_resolved_unless_response_is_missing(spark, tmp_path):
    texts = [None, "short", "short", *["é" * 80] * 3, *["b" * 100] * 2]
    write_warc(
        table(spark, PAGES_SCHEMA, [(n, None, t) for n, t in enumerate(texts)]),
        f"{tmp_path}/out",
    )
    records = corpus.with_conflicting_columns(read_warc(spark, f"{tmp_path}/out"))
    resolved = resolve_revisits(records.filter("headers['page-id'] != '6'")).collect()
    payloads = {int(row.headers["page-id"]): row.payload for row in resolved}
    assert payloads == {
        n: (text or "").encode() for n, text in enumerate(texts[:6])
    } | {7: None}
    assert len(resolved) == 7 and corpus.get_conflicting_column_values(resolved) == {
        corpus.CONFLICTING_COLUMNS
    }
