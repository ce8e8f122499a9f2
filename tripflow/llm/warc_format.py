"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt files.

An archive is a sequence of records, each either uncompressed or inside a gzip member. When a check
fails, the scanner resumes at the next gzip signature or version line that starts valid data. Every
byte of a file therefore belongs to either a validated record or a reported gap.
"""

from __future__ import annotations

import base64
import copy
import gzip
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice

import pyarrow as pa

READ_BYTES = 4 * 1024 * 1024
STEP_BYTES = 16 * 1024
MAX_HEADER_BYTES = 1024 * 1024
BLANK_LINE = b"\r\n\r\n"

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_START_MARKER_PATTERN = re.compile(_GZIP_SIGNATURE + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Entry:
    """A record (``block`` and ``fields`` with lowercase keys) or a gap (reason in ``damage``).

    ``offset`` and ``length`` give the byte range in the file. Inside a gzip member they refer to
    the member, and ``inner_offset`` and ``inner_length`` give the range in its decompressed data.
    """

    offset: int
    length: int
    fields: Mapping[str, str] | None = None
    block: bytes = b""
    damage: str | None = None
    inner_offset: int | None = None
    inner_length: int | None = None

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP headers."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class CorruptRecordError(Exception):
    """Raised for an invalid record or gzip member. The message names the failed check."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzip_member(fields: Mapping[str, str], block: bytes, level: int = 3) -> bytes:
    """Serialize a record as its own gzip member, adding the content length and block digest."""
    integrity = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in {**fields, **integrity}.items()
    )
    record = b"".join([b"WARC/1.1", lines.encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, level, mtime=0)


def scan_archive(file: pa.NativeFile, max_record_bytes: int) -> Iterator[Entry]:
    """Yield an open archive's records and gaps in order, with one record in memory at a time."""
    return _Scanner(file, max_record_bytes).scan(
        _START_MARKER_PATTERN, _Scanner.member_or_record
    )


class _Inflater:
    """Streaming gzip decompressor that tracks its file ``position`` and the bytes ``produced``."""

    def __init__(self, read: Callable[[int, int], bytes], position: int) -> None:
        self._read = read
        self._zlib = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self.position, self.produced = position, 0

    def copy(self) -> _Inflater:
        clone = copy.copy(self)
        clone._zlib = self._zlib.copy()
        return clone

    def read(self, length: int) -> bytes:
        """Read ``length`` bytes, or fewer at the member's end, where zlib checks CRC and size."""
        chunks, end = [], self.produced + length
        while self.produced < end and not self._zlib.eof:
            compressed = self._read(self.position, STEP_BYTES)
            if not compressed:
                raise CorruptRecordError("truncated")
            try:
                chunks.append(self._zlib.decompress(compressed, end - self.produced))
            except zlib.error as error:
                raise CorruptRecordError("bad_gzip") from error
            unconsumed = (
                self._zlib.unused_data if self._zlib.eof else self._zlib.unconsumed_tail
            )
            self.position += len(compressed) - len(unconsumed)
            self.produced += len(chunks[-1])
        return b"".join(chunks)


class _GzipMemberReader:
    """File-like reader for the decompressed content of a validated gzip member.

    Only the first chunk is cached. The rest is decompressed again on read, because no record
    may be returned until the CRC at the end of the member has been checked.
    """

    def __init__(self, read: Callable[[int, int], bytes], offset: int) -> None:
        self._read, self._offset = read, offset
        inflater = _Inflater(read, offset)
        self._head = inflater.read(READ_BYTES)
        while inflater.read(READ_BYTES):
            pass
        self.stored_length = inflater.position - offset
        self._size = inflater.produced
        # Seek points at the start of recent reads: recovery backtracks by a few reads at most.
        self._marks: deque[_Inflater] = deque(maxlen=8)

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        if offset + length <= len(self._head):
            return self._head[offset : offset + length]
        while self._marks and self._marks[-1].produced > offset:
            self._marks.pop()
        inflater = (
            self._marks[-1].copy()
            if self._marks
            else _Inflater(self._read, self._offset)
        )
        while inflater.read(min(offset - inflater.produced, READ_BYTES)):
            pass
        self._marks.append(inflater.copy())
        return inflater.read(length)


class _Scanner:
    def __init__(
        self, file: pa.NativeFile | _GzipMemberReader, max_record_bytes: int
    ) -> None:
        self._file = file
        self._size = file.size()
        self._limit = max_record_bytes
        self._buffer, self._buffered_at = b"", 0

    def scan(
        self, start: re.Pattern, parse: Callable[[_Scanner, int], Iterable[Entry]]
    ) -> Iterator[Entry]:
        offset, gap = 0, None
        while offset < self._size:
            try:
                entries = parse(self, offset)
            except CorruptRecordError as error:
                gap = gap or Entry(offset, 0, damage=str(error))
                offset = self._find(start, offset + 1)
                continue
            if gap:
                yield replace(gap, length=offset - gap.offset)
            for entry in entries:
                yield entry
            offset, gap = offset + entry.length, None
        if gap:
            yield replace(gap, length=self._size - gap.offset)

    def member_or_record(self, offset: int) -> Iterable[Entry]:
        if self._read(offset, len(_GZIP_SIGNATURE)) != _GZIP_SIGNATURE:
            return self.record(offset)
        member = _GzipMemberReader(self._read, offset)
        entries = _Scanner(member, self._limit).scan(_VERSION_LINE, _Scanner.record)
        # Gaps are never consecutive, so a member with valid records has one in its first two entries.
        first_entries = list(islice(entries, 2))
        if all(entry.damage for entry in first_entries):
            reason = first_entries[0].damage if first_entries else "no_version_line"
            raise CorruptRecordError(
                "too_large" if member.size() > self._limit else reason
            )
        return (
            Entry(
                offset,
                member.stored_length,
                e.fields,
                e.block,
                e.damage,
                e.offset,
                e.length,
            )
            for e in chain(first_entries, entries)
        )

    def record(self, offset: int) -> list[Entry]:
        fields, header_length = self._header(offset)
        block_start = offset + header_length
        block_length = int(fields["content-length"])
        end = block_start + block_length + len(BLANK_LINE)
        if end > self._size:
            raise CorruptRecordError("truncated")
        if block_length > self._limit:
            raise CorruptRecordError("too_large")
        block = self._read(block_start, block_length)
        if self._read(block_start + block_length, len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptRecordError("wrong_length")
        if not _matches_digest(block, fields.get("warc-block-digest", "")):
            raise CorruptRecordError("wrong_digest")
        return [Entry(offset, end - offset, fields, block)]

    def _header(self, offset: int) -> tuple[dict[str, str], int]:
        chunk = self._read(offset, STEP_BYTES)
        if not _VERSION_LINE.match(chunk):
            raise CorruptRecordError("no_version_line")
        if BLANK_LINE not in chunk:
            chunk = self._read(offset, MAX_HEADER_BYTES)
        header, terminator, _ = chunk.partition(BLANK_LINE)
        if not terminator:
            raise CorruptRecordError(
                "truncated" if len(chunk) < MAX_HEADER_BYTES else "bad_header"
            )
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        fields = {}
        for name, colon, value in (line.partition(":") for line in lines):
            # A required field is duplicated when a truncated header runs into the next record's.
            if not colon or name.lower() in _REQUIRED_FIELDS & fields.keys():
                raise CorruptRecordError("bad_header")
            fields[name.lower()] = value.strip()
        has_length = re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
        if not (has_length and fields.keys() >= _REQUIRED_FIELDS):
            raise CorruptRecordError("bad_header")
        return fields, len(header) + len(BLANK_LINE)

    def _find(self, start: re.Pattern, offset: int) -> int:
        for position in range(offset, self._size, STEP_BYTES):
            if match := start.search(
                self._read(position, STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return position + match.start()
        return self._size

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if (
            not self._buffered_at
            <= offset
            <= self._buffered_at + len(self._buffer) - length
        ):
            read_size = min(max(length, READ_BYTES), self._size - offset)
            self._buffer, self._buffered_at = (
                self._file.read_at(read_size, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffered_at : offset - self._buffered_at + length
        ]


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check the block against a base32 or hex digest. Unknown algorithms pass unchecked."""
    algorithm, _, expected = digest_header.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return expected.rstrip("=") in encoded_digests
