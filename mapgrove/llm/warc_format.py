"""Parse and serialize individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = "\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 2**24


class WarcRecord(NamedTuple):
    """A record at a byte ``offset`` in the uncompressed archive. ``problem`` holds the error if parsing failed."""

    offset: int
    fields: dict[str, str]
    block: bytes = b""
    problem: str | None = None


def read_records(content: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive.

    Each corrupt section is reported once, and parsing resumes at the next record.
    """
    stream = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
    offset, in_corrupt_section = 0, False
    try:
        while line := stream.readline():
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(stream, offset)
                in_corrupt_section = record.problem is not None
                yield record
            elif line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield WarcRecord(offset, {}, problem="not a record")
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield WarcRecord(offset, {}, problem="damaged compression")


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty fields and adding the digest and length of ``block``."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, RECORD_END.encode()])


def parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers, preserving the case of names. Values of repeated headers are joined with commas."""
    fields = {}
    for line in (
        _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace"))
        .replace("\r", "")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def lowercase_keys(fields: Mapping[str, str]) -> dict[str, str]:
    return {name.lower(): value for name, value in fields.items()}


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify ``data`` against a hex or base32 digest. Return None if it is missing or uses an unsupported algorithm."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _read_record(stream: BinaryIO, offset: int) -> WarcRecord:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = parse_fields(b"".join(header_lines))
    block_start = stream.tell()
    content_length = lowercase_keys(fields).get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", content_length):
        return WarcRecord(offset, fields, problem="no content length")
    # Read in bounded chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks, remaining = [], int(content_length)
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining or not RECORD_END.encode().startswith(stream.read(len(RECORD_END))):
        stream.seek(block_start)
        return WarcRecord(offset, fields, problem="wrong content length")
    return WarcRecord(offset, fields, b"".join(chunks))
