"""Serialize and parse WARC 1.1 records (ISO 28500) and HTTP chunked transfer encoding (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

# Exceptions that can be raised when reading a corrupt archive.
CORRUPTION_ERRORS = (ValueError, EOFError, OverflowError, gzip.BadGzipFile, zlib.error)

_CRLF = b"\r\n"
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + _CRLF * 2
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Gzip archives are decompressed as a stream."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {version_line[:40]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(_CRLF).decode(errors="replace"):
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        length = int(headers.get("content-length", ""))
        block = stream.read(min(max(length, 0), 2**31 - 1))
        if len(block) != length or stream.read(4) != _CRLF * 2:
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not have its stated length"
            )
        yield headers, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    headers, separator, body = message.partition(_CRLF * 2)
    if not separator:
        raise ValueError("The HTTP header does not end")
    if not _IS_CHUNKED.search(headers):
        return body
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        end = chunk_header.end() + size
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    raise ValueError(f"Broken chunk at byte {position}")
