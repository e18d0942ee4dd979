"""WARC record serialization and parsing, with content blocks read lazily.

Archives may be uncompressed or gzipped. Each record is written as a separate gzip member with its size
in the conventional ``sl`` extra field, so a reader can skip it after decompressing only the header.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Magic, deflate, FEXTRA flag, zero MTIME and XFL, unknown OS, and a 12-byte extra field with subfield id "sl".
_MEMBER_HEADER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"sl", 8)
)
_SIZE_FIELDS_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_MEMBER_HEADER_PREFIX) + struct.calcsize(_SIZE_FIELDS_FORMAT)
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_HEADER_BYTES = 512
_READ_BYTES = 1 << 16


class Record:
    """A WARC record with headers keyed by lowercase name. Its block is readable only until the scan advances."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        self.headers = headers
        self.unread = int(headers.get("content-length", -1))
        if self.unread < 0:
            raise ValueError("a record has no valid Content-Length")
        self._stream = stream

    def read(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP header section (None for non-HTTP blocks) and the raw payload as transferred."""
        block = self._stream.read(self.unread)
        if len(block) < self.unread:
            raise ValueError("a record is cut off")
        self.unread = 0
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        separator = _HTTP_HEAD_END.search(block)
        return (
            (block[: separator.start()], block[separator.end() :])
            if separator
            else (block, b"")
        )


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize one record, omitting null headers and percent-encoding control characters in the rest."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = (
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress ``record`` into a gzip member whose header stores the member's size."""
    trailer = struct.pack(_SIZE_FIELDS_FORMAT, zlib.crc32(record), len(record))
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + trailer
    return (
        _MEMBER_HEADER_PREFIX
        + struct.pack(
            _SIZE_FIELDS_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
        )
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive. Unread blocks are skipped, by seeking where possible."""
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while offset < file_size:
        prefix = file.read(_MEMBER_HEADER_BYTES)
        file.seek(offset)
        has_size_field = (
            len(prefix) == _MEMBER_HEADER_BYTES
            and prefix[:4] == _MEMBER_HEADER_PREFIX[:4]
            and prefix[10:16] == _MEMBER_HEADER_PREFIX[10:]
        )
        if not has_size_field:
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            return
        member_size, _ = struct.unpack_from(
            _SIZE_FIELDS_FORMAT, prefix, len(_MEMBER_HEADER_PREFIX)
        )
        if not _MEMBER_HEADER_BYTES < member_size <= file_size - offset:
            raise ValueError("a record is cut off")
        member = io.BufferedReader(_GzipMemberReader(file, member_size), _HEADER_BYTES)
        if headers := _read_headers(member):
            yield Record(headers, member)
        offset = file.seek(offset + member_size)


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    while headers := _read_headers(stream):
        record = Record(headers, stream)
        yield record
        if record.unread:
            stream.seek(record.unread - 1, io.SEEK_CUR)
            if not stream.read(1):
                raise ValueError("a record is cut off")


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, joining folded lines and repeated fields. Return None at EOF."""
    while (line := stream.readline(_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers: dict[str, str] = {}
    name = None
    while text := (line := stream.readline()).decode(errors="replace").rstrip("\r\n"):
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not line or not headers:
        raise ValueError("a record is cut off")
    return headers


class _GzipMemberReader(io.RawIOBase):
    """Raw stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._left = file, size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._left, _READ_BYTES))
                self._left -= len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if decompressed or not compressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0
