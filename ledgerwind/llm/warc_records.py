"""Parse and serialize WARC (ISO 28500) records, and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

Headers = Sequence[tuple[str, str]]

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x08\x0A-\x1F\x7F]")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_MAX_INFLATED_BYTES = 256 * 1024 * 1024


def header(headers: Headers, name: str) -> str | None:
    """Return the first value of the named header (case-insensitive), or ``None`` if it is absent."""
    name = name.lower()
    for key, value in headers:
        if key.lower() == name:
            return value
    return None


def digest(content: bytes) -> str:
    """Return the content's digest in the conventional WARC format, ``sha1:<base32>``."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def digest_matches(expected_digest: str | None, content: bytes) -> bool | None:
    """Check content against a base32 or hex digest. Return ``None`` for a missing digest or unsupported algorithm."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read headers up to the next blank line, preserving order and duplicates. Folded lines are joined."""
    headers = []
    while line := stream.readline().decode(errors="backslashreplace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip(" \t")))
    return headers


def _drop_content_length(headers: Headers) -> Headers:
    return [field for field in headers if field[0].lower() != "content-length"]


class Record(NamedTuple):
    """A WARC record. ``Content-Length`` is dropped from ``headers`` on read and computed from ``block`` on write."""

    headers: Headers
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record, percent-encoding control characters in headers to prevent header injection."""
        lines = map(": ".join, _drop_content_length(self.headers))
        escaped_lines = (
            _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
            for line in lines
        )
        header_text = "\r\n".join(
            ["WARC/1.1", *escaped_lines, f"Content-Length: {len(self.block)}", "", ""]
        )
        return b"".join([header_text.encode(), self.block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` on malformed or truncated input."""
    while line := stream.readline(64):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record cannot begin with {line!r}")
        headers = _read_headers(stream)
        length = header(headers, "Content-Length") or ""
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"record {header(headers, 'WARC-Record-ID')} is cut off or has no length"
            )
        yield Record(_drop_content_length(headers), block)


def _decode_chunked(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding.

    Crawlers often store a dechunked body but keep the original header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, position):
        position = min(len(body), match.end() + int(match[1], 16))
        chunks.append(body[match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_deflate(body: bytes, limit: int) -> bytes:
    """Decompress a gzip- or zlib-wrapped body, falling back to the raw deflate that some servers send."""
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(body, limit)
    except zlib.error:
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(body, limit)


def _decompress_gzip(body: bytes, limit: int) -> bytes:
    """Decompress all gzip members. If the body is truncated or mislabelled, recover the data in its first stream."""
    try:
        return gzip.GzipFile(fileobj=io.BytesIO(body)).read(limit)
    except (EOFError, gzip.BadGzipFile):
        return _decompress_deflate(body, limit)


def _decompress_zstandard(body: bytes, limit: int) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(body, read_across_frames=True)
        .read(limit)
    )


_DECOMPRESSORS = {
    "gzip": _decompress_gzip,
    "x-gzip": _decompress_gzip,
    "deflate": _decompress_deflate,
    "zstd": _decompress_zstandard,
}


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return body
    if encoding not in _DECOMPRESSORS:
        raise ValueError(f"unsupported content coding {encoding}")
    try:
        content = _DECOMPRESSORS[encoding](body, _MAX_INFLATED_BYTES + 1)
    except (zlib.error, zstandard.ZstdError) as error:
        raise ValueError(f"damaged {encoding} body") from error
    if len(content) > _MAX_INFLATED_BYTES:
        raise ValueError(f"the body inflates to more than {_MAX_INFLATED_BYTES} bytes")
    return content


class HttpResponse(NamedTuple):
    """A parsed HTTP response. ``payload`` is the raw body as sent, which is what the payload digest covers."""

    status: int
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> HttpResponse:
        stream = io.BytesIO(block)
        if not (status_match := _STATUS_LINE_PATTERN.match(stream.readline())):
            raise ValueError("not an HTTP response")
        return cls(int(status_match[1]), _read_headers(stream), stream.read())

    def content(self) -> bytes:
        """Return the body with transfer and content encodings decoded. Raises ``ValueError`` if decoding fails."""
        is_chunked = (
            "chunked" in (header(self.headers, "Transfer-Encoding") or "").lower()
        )
        body = _decode_chunked(self.payload) if is_chunked else self.payload
        for encoding in reversed(
            (header(self.headers, "Content-Encoding") or "")
            .lower()
            .replace(",", " ")
            .split()
        ):
            body = _decompress_body(body, encoding)
        return body
