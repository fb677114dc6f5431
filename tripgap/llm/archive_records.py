"""Streaming record I/O for web archives: ARC versions 1 and 2, and WARC 1.1."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Header line fields by ARC format version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "media_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "media_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_MAX_LINE_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 16
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\d[^\n]*\n(?:[^\r\n][^\n]*\n)*+\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or its declared lengths do not match the record boundaries."""


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` is the header's byte offset in the uncompressed file; ``date`` is in WARC format."""

    offset: int
    url: str
    ip: str
    date: str
    media_type: str
    content: bytes


def open_decompressed(source: BinaryIO) -> BinaryIO:
    """Open an archive as a byte stream, decompressing it if it consists of gzip members."""
    stream = io.BufferedReader(source, _BUFFER_BYTES)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP content is all payload."""
    header_match = _HTTP_HEADER_PATTERN.match(content)
    return (
        (header_match[0], content[header_match.end() :])
        if header_match
        else (b"", content)
    )


def _to_warc_date(timestamp: str) -> str:
    """Convert an ARC timestamp to WARC format, or return ``UNKNOWN_DATE`` if it is invalid.

    The input is padded or truncated because early crawlers omitted trailing fields or added fractional seconds.
    """
    timestamp = timestamp[:14] + "00000101000000"[len(timestamp) :]
    try:
        return (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}").isoformat() + "Z"
        )
    except ValueError:
        return UNKNOWN_DATE


def _read_exactly(stream: BinaryIO, length: str, location: str) -> bytes:
    if not (length.isascii() and length.isdigit()):
        raise CorruptArchiveError(f"The record {location} declares no length.")
    # A corrupt length could trigger a huge allocation, so each read at most doubles the buffer.
    content = stream.read(min(int(length), _MAX_LINE_BYTES))
    while len(content) < int(length):
        if not (chunk := stream.read(min(int(length) - len(content), len(content)))):
            raise CorruptArchiveError(
                f"The record {location} is shorter than its declared {length} bytes."
            )
        content += chunk
    return content


def _parse_arc_header(line: str, version: int, location: str) -> dict[str, str]:
    """Parse an ARC header from the right, since old crawlers left spaces in URLs and after ``;`` in media types."""
    field_names = ARC_FIELDS[version]
    values = re.sub(r"; +(?=[A-Za-z]+=)", ";", line).rsplit(" ", len(field_names) - 1)
    if len(values) < len(field_names):
        raise CorruptArchiveError(
            f"The line {location} is no header of ARC version {version}."
        )
    return dict(zip(field_names, values))


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield each record in an ARC file.

    Each ``filedesc:`` record sets the version for subsequent records, so concatenated files are supported.
    """
    version, offset = None, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        start, offset, location = offset, offset + len(line), f"at byte {offset}"
        if not (header := line.decode(errors="replace").strip("\r\n ")):
            continue
        content = _read_exactly(stream, header.rpartition(" ")[2], location)
        offset += len(content)
        if header.startswith("filedesc:"):
            version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
        if version is None:
            raise CorruptArchiveError(f"No known ARC version is declared {location}.")
        fields = _parse_arc_header(header, version, location)
        yield ArcRecord(
            start,
            fields["url"],
            fields["ip"],
            _to_warc_date(fields["date"]),
            fields["media_type"],
            content,
        )


def encode_warc_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a WARC record as a separate gzip member to allow random access. Empty headers are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, compression_level, wbits=31)


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in a WARC file. Header names are lowercased."""
    record_number = 0
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        record_number = record_number + 1
        headers = {}
        name = None
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"Record {record_number} does not begin with a WARC version."
            )
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        yield headers, _read_exactly(
            stream, headers.get("content-length", ""), f"number {record_number}"
        )
