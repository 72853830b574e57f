"""Parse and serialize web archive records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when a stream contains malformed or truncated WARC records."""


class Record:
    """A raw WARC record: the header section (``head``), ending in a blank line, and the content ``block``."""

    def __init__(self, head: bytes, block: bytes):
        self.head, self.block = head, block
        self.headers = parse_headers(head)

    def __bytes__(self) -> bytes:
        return self.head + self.block + RECORD_END

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For non-HTTP records, the entire block is the payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return parse_headers(head), payload


def format_head(first_line: str, headers: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in headers.items()), "", ""]
    ).encode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_head("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + RECORD_END
    )


def parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, framed by Content-Length rather than by delimiters."""
    while first_line := stream.readline(_MAX_HEADER_BYTES):
        if not first_line.strip():
            continue
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record begins with {first_line[:20]!r}")
        record = Record(first_line + _read_fields(stream), b"")
        length = record.headers.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError(f"A record gives its length as {length!r}")
        record.block = _read_exactly(stream, int(length))
        yield record


def _read_fields(stream: BinaryIO) -> bytes:
    fields = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(fields)):
        fields += line
        if line in (b"\r\n", b"\n"):
            return bytes(fields)
    raise CorruptArchiveError("The headers of a record do not end")


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, since a corrupt length may far exceed the available data."""
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), _READ_BYTES))):
            raise CorruptArchiveError("A record is cut off")
        block += chunk
    return bytes(block)
