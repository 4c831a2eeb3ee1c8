"""Executor-side encoding and parsing of WARC 1.1 records, uncompressed or as one gzip member each."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_INITIAL_READ_BYTES = 4096

# Matches a version line and any number of header fields. Leading whitespace marks a continuation line.
_HEADER_LINES = re.compile(rb"WARC/1\.\d\r\n((?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+)")


@dataclass(frozen=True)
class Record:
    """A parsed record: header fields keyed by lowercase name, content block, and exclusive end file offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def base32(digest: bytes) -> str:
    """Encode a digest as Base32, the format used in WARC header fields."""
    return base64.b32encode(digest).decode()


def encode(fields: Mapping[str, object], block: bytes, gzip_level: int | None) -> bytes:
    """Serialize one record. Fields set to None are omitted; the others must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class Split:
    """A byte range of an archive. Records that start in the range may extend past its end."""

    def __init__(self, file: pa.NativeFile, is_gzip: bool, start: int, end: int):
        self._file = file
        self._is_gzip = is_gzip
        self._start = start
        self._end = end
        self._size = file.size()
        self._data = file.read_at(end - start + _INITIAL_READ_BYTES, start)

    def magic_offsets(self) -> list[int]:
        """Return the candidate record offsets in the range, found by scanning for magic bytes."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        matches = re.compile(re.escape(magic)).finditer(
            self._data, 0, self._end - self._start + len(magic) - 1
        )
        return [self._start + match.start() for match in matches]

    def successor(self, offset: int) -> int | None:
        """Return the offset after the record at `offset`, or None if no well-formed record starts there."""
        if self._is_gzip:
            record = self.record(offset)
            return record and record.end
        framing = self._plain_framing(offset)
        return framing and framing[2] + len(_BLANK_LINE)

    def record(self, offset: int) -> Record | None:
        """Return the record at `offset`, or None if no well-formed record starts there."""
        if self._is_gzip:
            return self._gzip_record(offset)
        if (framing := self._plain_framing(offset)) is None:
            return None
        fields, start, end = framing
        return Record(fields, self._read(start, end - start), end + len(_BLANK_LINE))

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self._start
        if offset >= self._size or buffer_offset + size <= len(self._data):
            return self._data[buffer_offset : buffer_offset + size]
        return self._file.read_at(min(size, self._size - offset), offset)

    def _plain_framing(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Return the header fields and the block's start and end offsets, without reading the block."""
        read_size = _INITIAL_READ_BYTES
        while (
            match := _HEADER_LINES.match(prefix := self._read(offset, read_size))
        ) and len(prefix) == read_size:
            if b"\n" in prefix[match.end() :]:
                break
            read_size *= 4
        if (framing := _parse_header(prefix)) is None:
            return None
        fields, start, end = framing
        is_terminated = self._read(offset + end, len(_BLANK_LINE)) == _BLANK_LINE
        return (fields, offset + start, offset + end) if is_terminated else None

    def _gzip_record(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        read_size = _INITIAL_READ_BYTES
        try:
            while not decompressor.eof and (data := self._read(offset, read_size)):
                chunks.append(decompressor.decompress(data))
                offset, read_size = offset + len(data), 2 * read_size
        except zlib.error:
            return None
        member = b"".join(chunks)
        if (
            not decompressor.eof
            or (framing := _parse_header(member)) is None
            or member[framing[2] :] != _BLANK_LINE
        ):
            return None
        fields, start, end = framing
        return Record(fields, member[start:end], offset - len(decompressor.unused_data))


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    match = _HEADER_LINES.match(data)
    if match is None or not data.startswith(b"\r\n", match.end()):
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", match[1].decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return fields, match.end() + 2, match.end() + 2 + int(fields["content-length"])
