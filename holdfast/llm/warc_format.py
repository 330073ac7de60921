"""Encode, locate and parse WARC 1.1 records, each compressed as a separate gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

# The start of a gzip member: the magic number followed by the deflate method byte.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_END_OF_HEADERS = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 8192
_VERSION = b"WARC/1."


@dataclass(frozen=True)
class Member:
    """The byte range ``[start, end)``: a record, or a corrupt range if ``headers`` is empty."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip one record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    record = b"".join([raw_headers, _END_OF_HEADERS, block, _END_OF_HEADERS])
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a WARC or HTTP message's headers (names lowercased, start line skipped) and body."""
    raw_headers, _, body = message.partition(_END_OF_HEADERS)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


class ArchiveReader:
    """A reader for arbitrary byte ranges of an open WARC file of ``size`` bytes."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file = file
        self._size = size

    def members_starting_in(self, start: int, end: int) -> Iterator[Member]:
        """Yield the members that start in ``[start, end)``. The last may extend past ``end``."""
        offset = self._known_boundary(start)
        while offset < end:
            member = self._record_at(offset)
            if member is None:
                next_record = self._first_record(offset + 1, self._size)
                member = Member(
                    offset, next_record.start if next_record else self._size
                )
            if member.start >= start:
                yield member
            offset = member.end

    def _known_boundary(self, start: int) -> int:
        """Return a verified record boundary at or shortly before ``start``, falling back to 0.

        Scanning from before the range distinguishes corruption at its start from the tail of the
        previous record. An archive nested in a payload may be stored uncompressed and cause false
        matches, so a candidate is accepted only if it begins a chain of contiguous records.
        """
        lookback_bytes = _READ_BYTES
        while start > lookback_bytes:
            record = self._first_record(start - lookback_bytes, start + 1)
            if record and self._begins_a_chain(record):
                return record.start
            lookback_bytes *= 4
        return 0

    def _begins_a_chain(self, first: Member) -> bool:
        """Check that contiguous records reach EOF or span more than one stored deflate block."""
        record: Member | None = first
        while record and record.end < min(
            self._size, first.start + _MAX_STORED_BLOCK_BYTES + 1
        ):
            record = self._record_at(record.end)
        return record is not None

    def _first_record(self, start: int, end: int) -> Member | None:
        """Scan the range for the gzip magic bytes and return the first valid record, if any."""
        for offset in range(start, end, _READ_BYTES):
            self._file.seek(offset)
            window = self._file.read(
                min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            match_index = -1
            while (match_index := window.find(_GZIP_MAGIC, match_index + 1)) >= 0:
                if record := self._record_at(offset + match_index):
                    return record
        return None

    def _record_at(self, start: int) -> Member | None:
        """Parse the record at ``start``; return None on an invalid checksum, header or length."""
        self._file.seek(start)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._file.read(_READ_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        headers, body = split_message(bytes(content))
        length = headers.get("content-length", "")
        if "warc-type" not in headers or not length.isdecimal():
            return None
        if len(body) < int(length) or body[int(length) :].strip(b"\r\n"):
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return Member(start, end, headers, body[: int(length)])
