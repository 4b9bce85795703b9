"""Serialize and parse WARC 1.1 records (ISO 28500), and build URL sort keys for indexing."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import urlsplit

_BLANK_LINE = b"\r\n\r\n"
# Legacy servers use bare LF line endings, and some crawlers leave extra blank lines between records.
_END_OF_FIELDS = re.compile(rb"\n\r?\n")
_BETWEEN_RECORDS = re.compile(rb"[\r\n]*")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
_INFLATE_BYTES = 2**14
# A gzip member ends with its uncompressed size as a little-endian uint32, so up to this size its last byte is zero.
_MEMBER_BYTES = 2**24 - 1
_DEFAULT_PORTS = {"http": 80, "https": 443}


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or contains data other than WARC records."""


class WarcRecord(NamedTuple):
    """A parsed record. ``offset`` and ``length`` give the byte range in the file needed to read it independently."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def split_message(data: bytes, start: int = 0) -> tuple[dict[str, str], int]:
    """Parse the message at ``start`` and return its header fields, keyed by lowercase name, and its body offset."""
    if not (separator := _END_OF_FIELDS.search(data, start)):
        return {}, len(data)
    header = _FOLDED_LINE.sub(
        " ", data[start : separator.start()].decode(errors="replace")
    )
    lines = (line.partition(":") for line in header.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, _, value in lines
    }, separator.end()


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a single record. The last byte of the result is always zero."""
    record = (
        message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    starts = range(0, len(record), _MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + _MEMBER_BYTES], 6, mtime=0)
        for start in starts
    )


def iter_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed or gzipped archive."""
    if not archive.startswith(_GZIP_MAGIC):
        position = 0
        while record := _parse_next_record(archive, position):
            yield record
            position = record.offset + record.length
        remaining = archive[position:]
    else:
        position, remaining = 0, b""
        for end, content in _iter_gzip_members(archive):
            remaining, consumed = remaining + content, 0
            while record := _parse_next_record(remaining, consumed):
                yield record._replace(offset=position, length=end - position)
                consumed = record.offset + record.length
            if not (remaining := remaining[consumed:].lstrip(b"\r\n")):
                position = end
    if remaining.strip():
        raise MalformedArchiveError(f"The record at byte {position} is cut short.")


def _parse_next_record(data: bytes, start: int) -> WarcRecord | None:
    """Parse the next record at or after ``start``, or return None if no complete record remains."""
    start = _BETWEEN_RECORDS.match(data, start).end()
    fields, body_offset = split_message(data, start)
    if not fields:
        return None
    if not (
        data.startswith(b"WARC/", start)
        and fields.get("content-length", "").isdecimal()
    ):
        raise MalformedArchiveError(
            f"{data[start : start + 20]!r} does not start a WARC record with a length."
        )
    end = body_offset + int(fields["content-length"])
    length = end + len(_BLANK_LINE) - start
    return (
        WarcRecord(start, length, fields, data[body_offset:end])
        if start + length <= len(data)
        else None
    )


def _iter_gzip_members(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the end offset and decompressed content of each gzip member."""
    position = 0
    while position < len(archive):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        parts = []
        while not decompressor.eof:
            if not (chunk := archive[position : position + _INFLATE_BYTES]):
                raise MalformedArchiveError("The last gzip member is cut short.")
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield position, b"".join(parts)


def url_key(url: str | None) -> str:
    """The URL in sort-friendly form: ``https://www.Example.com/a?y=1&x=2#top`` gives ``com,example)/a?x=2&y=1``.

    What is no URL with a host is only lower-cased, and no URL at all gives the empty key.
    """
    url = (url or "").lower()
    try:
        parts = urlsplit(url)
        port = (
            ""
            if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return url
    if not parts.hostname:
        return url
    host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", parts.hostname).strip(".").split("."))
    )
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{host}{port}){parts.path or '/'}{'?' if query else ''}{query}"
