"""Read and write individual WARC records. Headers are parsed eagerly and content blocks are read lazily."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

# The named fields of WARC 1.1.
STANDARD_HEADERS = """
    WARC-Type WARC-Record-ID WARC-Date Content-Length Content-Type WARC-Concurrent-To WARC-Block-Digest
    WARC-Payload-Digest WARC-IP-Address WARC-Refers-To WARC-Refers-To-Target-URI WARC-Refers-To-Date WARC-Target-URI
    WARC-Truncated WARC-Warcinfo-ID WARC-Filename WARC-Profile WARC-Identified-Payload-Type WARC-Segment-Number
    WARC-Segment-Origin-ID WARC-Segment-Total-Length
    """.split()

# Guard against decompression bombs: a few kilobytes of gzip from a malicious server can expand to gigabytes.
MAX_INFLATED_BYTES = 2**27

# A gzip header with one extra field, "ML", that holds the length of the whole member. Other readers ignore it.
_SIZED_GZIP_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_SIZED_GZIP_HEADER_BYTES = len(_SIZED_GZIP_HEADER) + 8
_HEADER_BUFFER_BYTES = 1024


class WarcFormatError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid record."""


@dataclass(frozen=True)
class WarcRecord:
    """A record's file offset and its headers keyed by column name. `read_block` is valid until the next record is read."""

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def column_name(header: str) -> str:
    """Convert a header to a column name: `WARC-Target-URI` becomes `target_uri`, and `WARC-Type` becomes `record_type`."""
    name = header.strip().lower().removeprefix("warc-").replace("-", "_")
    return "record_type" if name == "type" else name


def column_to_header_name(column: str) -> str:
    """Convert a column name to a header. Non-standard columns map to extension fields: `page_id` becomes `Page-Id`."""
    standard_matches = (
        header for header in STANDARD_HEADERS if column_name(header) == column
    )
    return next(standard_matches, re.sub("[^A-Za-z0-9]", "-", column).title())


def format_date(timestamp: datetime) -> str:
    """Format a timestamp as a WARC date header value in UTC."""
    return timestamp.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, percent-encoding control characters in its header values."""
    lines = [
        f"{name}: "
        + re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value))
        for name, value in {**headers, "Content-Length": len(block)}.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member that stores its own length, so readers can skip it without decompressing."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    )
    return (
        _SIZED_GZIP_HEADER
        + struct.pack("<Q", _SIZED_GZIP_HEADER_BYTES + len(body))
        + body
    )


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped file that begin in `[start, end)`. `start` must be a record boundary.

    Unread blocks are skipped with a seek, or decompressed and discarded if their gzip member has no stored length.
    """
    file.seek(start)
    is_gzipped = file.read(2) == _SIZED_GZIP_HEADER[:2]
    file.seek(start)
    if not is_gzipped:
        while start < end and (headers := _read_headers(file)):
            length, block_start = int(headers["content_length"]), file.tell()
            if block_start + length > end:
                raise WarcFormatError("A record is cut short")
            yield WarcRecord(
                start, headers, lambda length=length: _read_exactly(file, length)
            )
            file.seek(block_start + length)
            start = file.seek(
                block_start + length + re.match(rb"[\r\n]*", file.read(8)).end()
            )
        return

    while start < end:
        file.seek(start)
        head = file.read(_SIZED_GZIP_HEADER_BYTES)
        member = _GzipMemberReader(file, head)
        records = _iter_member_records(
            io.BufferedReader(member, _HEADER_BUFFER_BYTES), start
        )
        if head.startswith(_SIZED_GZIP_HEADER):
            yield next(records)
            start += int.from_bytes(head.removeprefix(_SIZED_GZIP_HEADER), "little")
            if start > end:
                raise WarcFormatError("A record is cut short")
        else:
            yield from records
            start = member.end


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw body."""
    separator = re.search(rb"\r?\n\r?\n", block)
    head, body = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return head.decode(errors="replace"), body


def decode_body(http_headers: str, body: bytes) -> tuple[bytes, str | None]:
    """Decode chunked and gzip or deflate encodings. Return the body and the encoding that could not be decoded, if any.

    A body that does not match its declared encoding, or would decompress beyond `MAX_INFLATED_BYTES`, is returned in
    full with that encoding still applied.
    """
    decoders = {
        "transfer-encoding:.*(chunked)": _decode_chunked_body,
        "content-encoding:.*(gzip|deflate)": _decompress_body,
    }
    for pattern, decode in decoders.items():
        if encoding_match := re.search(f"(?im)^{pattern}", http_headers):
            try:
                body = decode(body)
            except (ValueError, OverflowError):
                return body, encoding_match[1].lower()
    unsupported_match = re.search(
        r"(?im)^content-encoding:[ \t]*(?!.*(?:gzip|deflate|identity))(\S+)",
        http_headers,
    )
    return body, unsupported_match and unsupported_match[1].lower()


class _GzipMemberReader(io.RawIOBase):
    """A stream over a single gzip member that decompresses on demand."""

    def __init__(self, file: BinaryIO, head: bytes) -> None:
        self._file, self._pending = file, head
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    @property
    def end(self) -> int:
        """The file offset at which the member ends. Only valid once the member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._file.read(len(buffer))
            data = self._inflater.decompress(compressed, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise WarcFormatError("A gzip member is cut short")
        return 0


def _iter_member_records(stream: BinaryIO, offset: int) -> Iterator[WarcRecord]:
    while headers := _read_headers(stream):
        remaining_bytes = int(headers["content_length"])

        def read_block() -> bytes:
            nonlocal remaining_bytes
            block, remaining_bytes = _read_exactly(stream, remaining_bytes), 0
            return block

        yield WarcRecord(offset, headers, read_block)
        while remaining_bytes:
            remaining_bytes -= len(_read_exactly(stream, min(remaining_bytes, 2**20)))


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at EOF. Values of repeated headers are joined with commas."""
    line = stream.readline(_HEADER_BUFFER_BYTES)
    while line.isspace():
        line = stream.readline(_HEADER_BUFFER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcFormatError(f"Expected a record but found {line[:40]!r}")
    headers, name = {}, None
    while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if header_line[0] in " \t" and name:
            headers[name] += " " + header_line.strip()
        else:
            header, _, value = header_line.partition(":")
            name = column_name(header)
            headers[name] = (
                f"{headers[name]}, {value.strip()}"
                if name in headers
                else value.strip()
            )
    if not headers.get("content_length", "").isdecimal():
        raise WarcFormatError("A record has no valid Content-Length")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) != length:
        raise WarcFormatError("A record is cut short")
    return data


def _decompress_body(body: bytes) -> bytes:
    """Decompress deflate data, which servers may send with a gzip header, a zlib header or no header."""
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        with suppress(zlib.error):
            content = decompressor.decompress(body, MAX_INFLATED_BYTES)
            # Raw deflate has no header or checksum, so accept it only if the stream ends exactly where the body does.
            if decompressor.eof and (wbits > 0 or not decompressor.unused_data):
                return content
    raise ValueError("The body is too large, cut short or not deflate data")


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while chunk_size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(_read_exactly(stream, chunk_size))
        stream.readline()
    return b"".join(chunks)
