"""Serialise and parse individual WARC records."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields, which the standard allows and other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
GZIP_LEVEL = 1

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 32 << 10
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


class Capture(NamedTuple):
    """A single page fetch, parsed from a response or revisit record."""

    page_id: int | None
    url: str
    captured_at: datetime
    record_type: str
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    payload: bytes | None


def build_page_record(
    crawl: str,
    page: Mapping,
    digest: str,
    n_bytes: int,
    payload: bytes | None,
    original: Mapping | None,
    is_shareable: bool,
) -> bytes:
    """Serialise a page as a gzip member: a revisit if it has an ``original``, else a response.

    A response that may be revisited gets a deterministic ID derived from the crawl and the digest,
    so that any task can refer to it.
    """
    shared_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{crawl}#{digest}")
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{(shared_id if is_shareable and not original else uuid.uuid4()).urn}>",
        "WARC-Date": _format_warc_date(page),
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{shared_id.urn}>",
            "WARC-Refers-To-Date": _format_warc_date(original),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": n_bytes,
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (payload or b"")
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _head("WARC/1.1", warc_headers) + block + _BLANK_LINE, GZIP_LEVEL, _GZIP_FORMAT
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(parts)
        offset += length - len(buffer)


def parse_capture(record: bytes) -> Capture | None:
    """Parse a response or revisit record; return ``None`` for other record types."""
    warc_headers, body = _split_headers(record)
    content_length = _number(warc_headers, "Content-Length")
    if (
        not record.startswith(b"WARC/")
        or content_length is None
        or body[content_length:] != _BLANK_LINE
    ):
        raise ValueError("a gzip member must hold exactly one whole WARC record")
    record_type = warc_headers.get("warc-type")
    block = body[:content_length]
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    if record_type == "response":
        n_bytes = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    elif record_type == "revisit":
        n_bytes = _number(http_headers, "Content-Length")
        payload = None
        digest = (
            warc_headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
        )
    else:
        return None
    url = warc_headers["warc-target-uri"].strip("<>")
    captured_at = datetime.fromisoformat(warc_headers["warc-date"])
    page_id = _number(warc_headers, PAGE_ID)
    refers_to = _number(warc_headers, REFERS_TO_PAGE_ID)
    return Capture(
        page_id, url, captured_at, record_type, n_bytes, digest, refers_to, payload
    )


def _format_warc_date(page: Mapping) -> str:
    captured_at = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        microseconds=page["micros"]
    )
    return captured_at.isoformat().replace("+00:00", "Z")


def _format_target_uri(page: Mapping) -> str:
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def _head(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _number(headers: Mapping[str, str], name: str) -> int | None:
    value = headers.get(name.lower())
    return None if value is None else int(value)
