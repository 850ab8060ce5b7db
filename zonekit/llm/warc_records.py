"""Encode WARC records as gzip members and read the records that start in a file split."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# A gzip member with deflate compression starts with these bytes.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 8 << 10
_BUFFER_BYTES = 1 << 20


class Member(NamedTuple):
    """A byte range: a record, or corrupt data if headers is None. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


class Archive:
    """A reader for an open ``.warc.gz`` file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_at = b"", 0

    def owned(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records and corrupt ranges that start in ``[start, end)``, each read in full.

        Reading all splits of a file yields exactly the same members as reading it sequentially.
        """
        for member in self._walk(self._foothold(start)):
            if member.offset >= end:
                return
            if member.offset >= start:
                yield member
            if member.end >= end:
                return

    def _foothold(self, start: int) -> int:
        """Find a sync point: the offset of a top-level record at or before ``start``.

        A payload may be a nested archive that deflate stores verbatim, so its records look valid.
        A contiguous run of records longer than the maximum stored block cannot be inside a payload.
        """
        lookback = _CHUNK_BYTES
        while lookback < start:
            candidate = self._next_record(start - lookback, start + 1)
            if candidate and self._runs_on(candidate):
                return candidate.offset
            lookback *= 4
        return 0

    def _runs_on(self, candidate: Member) -> bool:
        member = candidate
        while member:
            if (
                member.end == self._size
                or member.end - candidate.offset > _MAX_STORED_BLOCK_BYTES
            ):
                return True
            member = self._record_at(member.end)
        return False

    def _walk(self, offset: int) -> Iterator[Member]:
        while offset < self._size:
            member = self._record_at(offset)
            if member is None:
                next_record = self._next_record(offset + 1, self._size)
                member = Member(
                    offset, next_record.offset if next_record else self._size
                )
            yield member
            offset = member.end

    def _next_record(self, start: int, end: int) -> Member | None:
        """Scan a range for the gzip magic bytes and return the first valid record, if any."""
        for offset in range(start, end, _CHUNK_BYTES):
            chunk = self._read(
                offset, min(_CHUNK_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, chunk):
                if member := self._record_at(offset + candidate.start()):
                    return member
        return None

    def _record_at(self, offset: int) -> Member | None:
        """Return the record at ``offset`` if its gzip/WARC headers, length and CRC are valid."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        data = bytearray()
        pos = offset
        header = None
        while not inflater.eof:
            chunk = self._read(pos, _CHUNK_BYTES)
            pos += len(chunk)
            try:
                data += inflater.decompress(chunk)
                header = header or _parse_header(data)
            except (zlib.error, ValueError):
                return None
            if not chunk or (header and len(data) > header[1].stop + len(_BLANK_LINE)):
                return None
        if header is None or data[header[1].stop :] != _BLANK_LINE:
            return None
        return Member(
            offset, pos - len(inflater.unused_data), header[0], bytes(data[header[1]])
        )

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._buffer_at or end > self._buffer_at + len(self._buffer):
            self._buffer_at = offset
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
        return self._buffer[offset - self._buffer_at : end - self._buffer_at]


def _parse_header(data: bytearray) -> tuple[dict[str, str], slice] | None:
    """Return a record's headers and content block slice, or None if the header is incomplete."""
    header_end = data.find(_BLANK_LINE)
    if not b"WARC/".startswith(data[:5]) or (
        header_end < 0 and len(data) > _MAX_HEADER_BYTES
    ):
        raise ValueError("not a WARC record")
    if header_end < 0:
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", data[:header_end].decode(errors="replace"))
    fields = (line.split(":", 1) for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, value in fields}
    if "warc-type" not in headers or not headers.get("content-length", "").isdecimal():
        raise ValueError("a WARC record needs a type and a length")
    block_start = header_end + len(_BLANK_LINE)
    return headers, slice(block_start, block_start + int(headers["content-length"]))
