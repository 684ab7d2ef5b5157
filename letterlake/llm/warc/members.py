"""Locate and decode the WARC records that start within a byte range of a gzip-compressed archive."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

# Deflate only preserves bytes verbatim in stored (uncompressed) blocks, which are always smaller than this.
STORED_BLOCK_BYTES = 2**16

FETCH_BYTES = 2**20
INFLATE_BYTES = 2**13


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class GzipMember:
    """A valid gzip member and the records it contains. Writers are expected to emit one record per member."""

    start: int
    end: int
    records: list[WarcRecord]


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the `Name: value` fields after the first line of a WARC or HTTP header, joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_records(content: bytes) -> list[WarcRecord]:
    """Parse decompressed content into records, returning an empty list if any is malformed or truncated."""
    records, start = [], 0
    while content.startswith(VERSION_PREFIX, start):
        header_end = content.find(BLANK_LINE, start)
        fields = parse_header_fields(content[start : max(header_end, start)])
        length = fields.get("content-length", "")
        block_start = header_end + len(BLANK_LINE)
        if (
            "warc-type" not in fields
            or not length.isdecimal()
            or block_start + int(length) > len(content)
        ):
            return []
        records.append(
            WarcRecord(fields, content[block_start : block_start + int(length)])
        )
        start = block_start + int(length) + len(BLANK_LINE)
    return records


class ArchiveReader:
    """Buffered random-access reader for a single archive file."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.window, self.window_start = b"", 0

    def members_starting_in(self, start: int, end: int) -> Iterator[GzipMember]:
        """Iterate over the members that start in `[start, end)`. Adjacent ranges yield each member exactly once."""
        return (
            member
            for member in self._members(self._entry_point(start, end), end)
            if member.start >= start
        )

    def _entry_point(self, start: int, end: int) -> int:
        """Find an offset to start reading from that is not inside a record.

        A payload may contain a nested archive whose members look like top-level ones. If the first member found is
        ambiguous, search backwards until reaching a confirmed top-level member or the start of the file.
        """
        search_start, step = start, STORED_BLOCK_BYTES
        while search_start > 0:
            first_member = next(self._members(search_start, end), None)
            if first_member is None:
                return end
            if self._is_outermost(first_member):
                return first_member.start
            search_start, step = search_start - step, 2 * step
        return 0

    def _is_outermost(self, first_member: GzipMember) -> bool:
        """Check whether contiguous members extend from this one to EOF or beyond the maximum stored block size."""
        member = first_member
        while member and member.end < min(
            first_member.start + STORED_BLOCK_BYTES, self.size
        ):
            member = self._member_at(member.end)
        return member is not None

    def _members(self, position: int, end: int) -> Iterator[GzipMember]:
        """Scan for the gzip magic bytes, yielding each valid member and resuming the scan at its end."""
        while position < min(end, self.size):
            magic_offset = self._read(position, INFLATE_BYTES + len(GZIP_MAGIC)).find(
                GZIP_MAGIC
            )
            if magic_offset != 0:
                position += magic_offset if magic_offset > 0 else INFLATE_BYTES
            elif member := self._member_at(position):
                yield member
                position = member.end
            else:
                position += 1

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at `start`, or None unless it passes its checksum and holds complete WARC records."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                return None
            position += len(compressed)
        records = _parse_records(bytes(content))
        return (
            GzipMember(start, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, position: int, num_bytes: int) -> bytes:
        end = min(position + num_bytes, self.size)
        if position < self.window_start or end > self.window_start + len(self.window):
            self.window, self.window_start = (
                self.file.read_at(FETCH_BYTES, position),
                position,
            )
        return self.window[position - self.window_start : end - self.window_start]
