"""Write web pages as WARC 1.1 files, and split WARC files into records while tolerating corruption."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundplan import storage
from groundplan.functions.arrow import counts_to_offsets
from groundplan.llm.batches import Batches, map_partitions
from groundplan.llm.corpus import text_or_empty
from groundplan.session import materialize

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 4096
_MAX_HEADER_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(_WARC_MAGIC))
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_TARGET_URI = re.compile(rb"\r\nwarc-target-uri:[ \t]*<?([^\r\n>]*)", re.IGNORECASE)
_BLOCK_DIGEST = re.compile(
    rb"\r\nwarc-block-digest:[ \t]*sha256:([0-9a-f]{64})\r\n", re.IGNORECASE
)


def resource_record(page_id: int | None, url: bytes, html: bytes, date: str) -> bytes:
    """Build an uncompressed resource record. Its id is derived from its content, so reruns write identical bytes."""
    target_uri, digest = (
        quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        hashlib.sha256(html).hexdigest(),
    )
    header = (
        "WARC/1.1\r\nWARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {date} {digest}').urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {target_uri}\r\nWARC-Block-Digest: sha256:{digest}\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}"
    )
    return header.encode() + _BLANK_LINE + html + _BLANK_LINE


def _write_archives(
    batches: Batches, folder: str, staging: str, date: str, archive_bytes: int
) -> Batches:
    pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
    page = next(pages, None)
    while page:
        staged_path = f"{staging}/{storage.unique_name()}"
        hasher = hashlib.sha256()
        page_ids = []
        lengths = []
        with storage.create_file(staged_path) as raw, pa.BufferedOutputStream(
            raw, _READ_BYTES
        ) as file:
            while page and file.tell() < archive_bytes:
                member = zlib.compress(resource_record(*page, date), level=1, wbits=31)
                file.write(member)
                hasher.update(member)
                page_ids.append(page[0])
                lengths.append(len(member))
                page = next(pages, None)
        filename = f"{hasher.hexdigest()[:32]}.warc.gz"
        storage.publish_file(staged_path, f"{folder}/{filename}")
        locations = {
            "archive": [filename] * len(page_ids),
            "offset": counts_to_offsets(lengths)[:-1],
            "length": lengths,
        }
        yield pa.record_batch({"page_id": pa.array(page_ids, pa.int64()), **locations})


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 256 << 20
) -> DataFrame:
    """Write one gzip member per page, and return the index: ``page_id``, ``archive``, ``offset`` and ``length``.

    Every row, including duplicates, becomes one record that is never split across files. Null HTML is written as empty,
    and a missing URL as ``about:blank``. Files are named by content hash, so task retries are idempotent.
    """
    folder = storage.qualify_path(pages.sparkSession, folder)
    df = pages.select(
        col("page_id").cast("long"),
        *(text_or_empty(name).cast("binary") for name in ("url", "html")),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with storage.staging_folder(folder) as staging:
        write = partial(
            _write_archives,
            folder=folder,
            staging=staging,
            date=date,
            archive_bytes=archive_bytes,
        )
        schema = "page_id long, archive string, offset long, length long"
        return materialize(
            map_partitions(df.toDF("page_id", "url", "html"), write, schema)
        )


class Extent(NamedTuple):
    """A byte range of a file. ``state`` is ``sound`` or ``bad_digest`` for a record, and ``unreadable`` otherwise."""

    offset: int
    length: int
    digest: bytes
    state: str
    url: str | None


class _RecordValidator:
    """Validates one record incrementally from its uncompressed bytes, without buffering the content block."""

    def __init__(self) -> None:
        self.header = b""
        self.tail = b""
        self.block = hashlib.sha256()
        self.length = self.unread = None

    def feed(self, data: bytes) -> None:
        if self.length is None:
            header, separator, data = (self.header + data).partition(_BLANK_LINE)
            self.header = header + separator
            if not separator and len(header) <= _MAX_HEADER_BYTES:
                return
            if not (
                separator
                and header.startswith(_WARC_MAGIC)
                and (length_match := _CONTENT_LENGTH.search(self.header))
            ):
                raise ValueError("no record header")
            self.unread = int(length_match[1])
            self.length = len(self.header) + self.unread + len(_BLANK_LINE)
        self.block.update(data[: self.unread])
        self.tail, self.unread = self.tail + data[self.unread :], max(
            self.unread - len(data), 0
        )
        if not _BLANK_LINE.startswith(self.tail):
            raise ValueError("the record does not end where it says")

    def outcome(self) -> tuple[str, str | None]:
        if self.tail != _BLANK_LINE:
            raise ValueError("the record is cut off")
        digest_match = _BLOCK_DIGEST.search(self.header)
        uri_match = _TARGET_URI.search(self.header)
        is_valid = (
            not digest_match
            or digest_match[1].decode().lower() == self.block.hexdigest()
        )
        return "sound" if is_valid else "bad_digest", uri_match and uri_match[1].decode(
            errors="replace"
        )


class ArchiveReader:
    """Reads a WARC file, either uncompressed or with one gzip member per record, through a fixed-size buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._buffer = b""
        self._buffer_start = 0

    def _read(self, start: int, count: int) -> bytes:
        if start < self._buffer_start or min(
            start + count, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(min(_READ_BYTES, self._size - start), start),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + count
        ]

    def _chunks(
        self, start: int, stop: int, chunk_size: int = _MAX_HEADER_BYTES
    ) -> Iterator[bytes]:
        stop = min(stop, self._size)
        return (
            self._read(offset, min(chunk_size, stop - offset))
            for offset in range(start, stop, chunk_size)
        )

    def _record_at(self, start: int) -> tuple[int, str, str | None]:
        validator, stop = _RecordValidator(), start
        if self._read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            decompressor = zlib.decompressobj(wbits=31)
            for chunk in self._chunks(start, self._size, _INFLATE_BYTES):
                validator.feed(decompressor.decompress(chunk))
                stop += len(chunk) - len(decompressor.unused_data)
                if decompressor.eof:
                    return stop, *validator.outcome()
            raise ValueError("the member is cut off")
        validator.feed(
            b"".join(self._read(start, _MAX_HEADER_BYTES).partition(_BLANK_LINE)[:2])
        )
        stop += validator.length or 0
        for chunk in self._chunks(start + len(validator.header), stop):
            validator.feed(chunk)
        return stop, *validator.outcome()

    def _next_record(self, start: int) -> tuple[int, int, str, str | None]:
        """Return the bounds, state and URL of the first readable record from ``start``, or an empty range at EOF."""
        while start < self._size:
            try:
                return start, *self._record_at(start)
            except (ValueError, zlib.error):
                magic_match = _RECORD_START.search(
                    self._read(start, _MAX_HEADER_BYTES + len(_WARC_MAGIC)), 1
                )
                start += magic_match.start() if magic_match else _MAX_HEADER_BYTES
        return self._size, self._size, "unreadable", None

    def _extent(self, start: int, stop: int, state: str, url: str | None) -> Extent:
        hasher = hashlib.sha256()
        for chunk in self._chunks(start, stop):
            hasher.update(chunk)
        return Extent(start, stop - start, hasher.digest(), state, url)

    def extents(self) -> Iterator[Extent]:
        """Yield the records and the unreadable ranges between them, covering every byte exactly once."""
        position = 0
        while position < self._size:
            start, stop, state, url = self._next_record(position)
            if position < start:
                yield self._extent(position, start, "unreadable", None)
            if start < stop:
                yield self._extent(start, stop, state, url)
            position = stop
