"""Encode and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 16
MAX_HEADER_BYTES = 1 << 24
COMPRESSION_LEVEL = 4


class CorruptArchive(ValueError):
    """Raised when a record fails decompression, length framing or digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose gzip member starts at ``offset``. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body if the content block is an HTTP message, otherwise the whole block."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def compute_digest(content: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def encode_record(headers: dict[str, object], block: bytes) -> bytes:
    """Encode one gzip member, omitting null headers and percent-encoding control characters."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    )
    escaped_lines = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    header_bytes = "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def read_records(stream: BinaryIO, chunk_size: int = READ_BYTES) -> Iterator[Record]:
    """Stream and verify records, holding only one in memory at a time."""
    reader = _GzipMemberReader(stream, chunk_size)
    while (offset := reader.begin()) is not None:
        try:
            record = Record(offset, *_read_headers_and_block(reader))
            _verify(record)
        except (ValueError, zlib.error) as error:
            raise CorruptArchive(f"record at byte {offset}: {error}") from error
        yield record


class _GzipMemberReader:
    """Decompresses one gzip member at a time, never beyond the requested number of bytes."""

    def __init__(self, stream: BinaryIO, chunk_size: int):
        self._stream = stream
        self._read_bytes = chunk_size
        self._pending = b""
        self._position = 0

    def begin(self) -> int | None:
        """Start the next member and return its offset, or None at end of file."""
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return self._position - len(self._pending) if self._fill() else None

    def read(self, limit: int) -> bytes:
        """Read up to ``limit`` bytes. Returns empty only once the member's checksum is verified."""
        while not self._inflater.eof:
            has_input = self._fill()
            decompressed = self._inflater.decompress(self._pending, limit)
            inflater = self._inflater
            self._pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            if decompressed:
                return decompressed
            if not (has_input or inflater.eof):
                raise ValueError("the file ends inside the record")
        return b""

    def _fill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(self._read_bytes)
            self._position += len(self._pending)
        return bool(self._pending)


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    content = bytearray()
    while BLANK_LINE not in content:
        chunk = reader.read(READ_BYTES)
        if not chunk or len(content) > MAX_HEADER_BYTES:
            raise ValueError("the header doesn't end")
        content += chunk
    header_bytes, _, content = content.partition(BLANK_LINE)
    headers = _parse_header(header_bytes.decode(errors="replace"))

    length = int(headers["content-length"])
    end = length + len(BLANK_LINE)
    while len(content) <= end and (chunk := reader.read(READ_BYTES)):
        content += chunk
    if content[length:] != BLANK_LINE:
        raise ValueError("Content-Length doesn't match the record")
    return headers, bytes(content[:length])


def _parse_header(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError("the header lacks its version or its Content-Length")
    return headers


def _verify(record: Record) -> None:
    content_by_header = {"warc-block-digest": record.block}
    # Revisit and truncated records lack the full payload, so their payload digest can't be checked.
    if (
        record.headers.get("warc-type") != "revisit"
        and "warc-truncated" not in record.headers
    ):
        content_by_header["warc-payload-digest"] = record.payload
    for header in content_by_header.keys() & record.headers.keys():
        algorithm, _, expected = record.headers[header].partition(":")
        actual = compute_digest(
            content_by_header[header], algorithm.lower().replace("-", "")
        )
        actual_encodings = (actual.rstrip("="), base64.b32decode(actual).hex().upper())
        if expected.upper().rstrip("=") not in actual_encodings:
            raise ValueError(f"{header} doesn't match")
