"""Serialize and parse WARC records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t\r]*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_LENGTH = re.compile(r"[0-9]{1,9}")

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class MalformedRecordError(ValueError):
    """Raised when data does not conform to the WARC or HTTP format."""


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its block from archive chunks of any size."""
    stream = io.BufferedReader(_ConcatenatedStream(pieces))
    for line in stream:
        if line.strip():
            yield _parse_record(line, stream)


def split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    return (
        b"".join(
            b"%x\r\n%b\r\n" % (len(chunk), chunk)
            for chunk in split_bytes(payload, chunk_bytes)
        )
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP response, decoding it if chunked. Chunk extensions and trailers are skipped."""
    head, separator, body = message.partition(2 * _CRLF)
    if not separator or not head.startswith(b"HTTP/"):
        raise MalformedRecordError("not an HTTP response")
    if not _CHUNKED.search(head):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + len(_CRLF)
        if body[offset - len(_CRLF) : offset] != _CRLF:
            break
        chunks.append(body[size_match.end() : size_match.end() + size])
    raise MalformedRecordError("broken chunk framing")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over byte chunks. Each chunk is fetched only once the previous one is consumed."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _parse_record(first_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(b"WARC/"):
        raise MalformedRecordError("not a WARC record")
    headers, name = {}, ""
    while (
        line := (raw_line := stream.readline()).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    if not raw_line:
        raise MalformedRecordError("cut-off record")
    if not _LENGTH.fullmatch(length := headers.get("content-length", "")):
        raise MalformedRecordError("no content length")
    if len(block := stream.read(int(length))) < int(length):
        raise MalformedRecordError("cut-off record")
    return headers, block
