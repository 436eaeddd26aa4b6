"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked", re.IGNORECASE | re.MULTILINE
)


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join([header, _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (lowercase keys) and block. Raise ``ValueError`` if malformed."""
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("Expected the start of a record.")
        fields, name = {}, ""
        for line in stream:
            if line.isspace():
                break
            line = line.decode(errors="replace")
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = int(fields.get("content-length", ""))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("The file ends inside a record.")
        yield fields, block


def build_http_header() -> bytes:
    """Return the status line and headers of a chunked 200 OK HTML response."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    header, separator, body = message.partition(_BLANK_LINE)
    if not _IS_CHUNKED.search(header):
        return body if separator else None
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        chunk_size = int(size_match[1], 16)
        if chunk_size == 0:
            return b"".join(chunks)
        end = size_match.end() + chunk_size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return None
