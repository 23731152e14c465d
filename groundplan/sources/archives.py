"""Download ZIP archives and stream their members on the executors. Failures are isolated per input."""

from __future__ import annotations

import hashlib
import io
import lzma
import shutil
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from http.client import HTTPException
from itertools import groupby
from urllib.error import HTTPError
from urllib.request import urlopen
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, when

from groundplan import storage
from groundplan.functions.arrow import arrow_column_function, map_files
from groundplan.session import get_task_count

FETCH_TIMEOUT_SECONDS = 300
FIRST_ERROR_STATUS = 400
DOWNLOAD_KEY = ("url", "day", "fetched_at")

_CHUNK_BYTES = 1 << 20
# Members of at least this size are extracted individually; smaller ones are batched with adjacent members.
_LARGE_MEMBER_BYTES = 16 << 20
_SMALL_MEMBER_BATCH_SIZE = 256
_DOWNLOAD_SCHEMA = "url string, day string, fetched_at timestamp"
# Exceptions that the standard library raises for corrupt or unsupported archives.
_ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class CorruptMemberError(Exception):
    """Raised when an archive member cannot be extracted or fails its checksum."""


def _try_open_zip(file: io.IOBase | pa.NativeFile) -> ZipFile | None:
    try:
        return ZipFile(file)
    except _ZIP_ERRORS:
        return None


@contextmanager
def _open_landed(location: str) -> Iterator[ZipFile | None]:
    with storage.open_file(location) as file:
        yield _try_open_zip(
            io.BytesIO(file.read()) if file.size() <= _CHUNK_BYTES else file
        )


def _list_members(archive: ZipFile) -> list[dict]:
    entries = enumerate(archive.infolist(), 1)
    return [
        {"member_no": member_no, "member": entry.filename, "n_bytes": entry.file_size}
        for member_no, entry in entries
        if not entry.filename.endswith("/")
    ]


def _unpack(archive: ZipFile, entry: ZipInfo) -> Iterator[bytes]:
    try:
        with archive.open(entry) as member:
            while chunk := member.read(_CHUNK_BYTES):
                yield chunk
    except _ZIP_ERRORS as error:
        raise CorruptMemberError(str(error)) from error


def classify_download_outcome(is_zip: Column) -> Column:
    """Map ``http_status`` and ``is_zip`` to ``no_response``, ``http_error``, ``bad_archive`` or ``ok``."""
    status = col("http_status")
    http_failure = when(status.isNull(), "no_response").when(
        status >= FIRST_ERROR_STATUS, "http_error"
    )
    return http_failure.when(is_zip, "ok").otherwise("bad_archive")


@arrow_column_function("int")
def count_entries(content: pa.Array) -> pa.Array:
    """Count the entries in each archive, including folders; null if it cannot be opened as a ZIP."""
    archives = (_try_open_zip(io.BytesIO(value.as_py() or b"")) for value in content)
    return pa.array(
        [len(archive.infolist()) if archive else None for archive in archives],
        pa.int32(),
    )


def verify_members(downloads: DataFrame) -> DataFrame:
    """Return one row per file in each readable ``content`` archive, with its integrity check result in ``intact``."""

    def verify_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            archive = _try_open_zip(io.BytesIO(row.pop("content") or b""))
            for member in _list_members(archive) if archive else []:
                is_intact = False
                with suppress(CorruptMemberError):
                    is_intact = all(
                        _unpack(archive, archive.infolist()[member["member_no"] - 1])
                    )
                yield row | member | {"intact": is_intact}

    schema = f"{_DOWNLOAD_SCHEMA}, member_no int, member string, n_bytes long, intact boolean"
    return map_files(
        downloads.select(*DOWNLOAD_KEY, "content"), verify_partition, schema
    )


def _download(url: str, file: pa.NativeFile, timeout: float) -> dict:
    try:
        with urlopen(url, timeout=timeout) as response:
            shutil.copyfileobj(response, file, _CHUNK_BYTES)
            return {"http_status": response.status or 200}
    except HTTPError as error:
        return {"http_status": error.code, "detail": str(error)}
    except (OSError, HTTPException, ValueError) as error:
        return {"http_status": None, "detail": str(error)}


def land_archives(
    archives: DataFrame, landing_dir: str, timeout: float = FETCH_TIMEOUT_SECONDS
) -> DataFrame:
    """Write each archive to shared storage and return its ``status``, ``location`` and ``members``.

    ``archives`` must have ``url`` and ``day`` columns. If it also holds a recorded response (``fetched_at``,
    ``http_status`` and ``content``), that response is used; otherwise every URL is downloaded.
    """
    if "content" not in archives.columns:
        requests = (
            archives.select("url", "day")
            .repartition(get_task_count(archives.sparkSession), "url")
            .distinct()
        )
        archives = requests.withColumn("fetched_at", current_timestamp())

    def land_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            row["location"] = f"{landing_dir}/{storage.unique_name()}.zip"
            with storage.create_file(row["location"]) as file:
                if "content" in row:
                    file.write(row.pop("content") or b"")
                else:
                    row |= _download(row["url"], file, timeout)
            with _open_landed(row["location"]) as archive:
                yield row | {"members": _list_members(archive) if archive else None}

    members_type = "array<struct<member_no: int, member: string, n_bytes: long>>"
    schema = f"{_DOWNLOAD_SCHEMA}, http_status int, detail string, location string, members {members_type}"
    return map_files(archives, land_partition, schema).withColumn(
        "status", classify_download_outcome(isnotnull("members"))
    )


def unpack_members(members: DataFrame, staging: str) -> DataFrame:
    """Deduplicate the given members of landed archives and extract each to its own file under ``staging``.

    Valid members get a ``staged`` location, a size and a ``sha256``; corrupt ones get an error message in ``detail``.
    The members of a large archive are distributed across tasks.
    """

    def extract_member(archive: ZipFile, member_no: int) -> dict:
        staged_path = f"{staging}/{storage.unique_name()}"
        digest = hashlib.sha256()
        try:
            with storage.create_file(staged_path) as file:
                for chunk in _unpack(archive, archive.infolist()[member_no - 1]):
                    digest.update(chunk)
                    file.write(chunk)
                return {
                    "staged": staged_path,
                    "n_bytes": file.tell(),
                    "sha256": digest.hexdigest(),
                }
        except CorruptMemberError as error:
            return {"detail": str(error)}

    def extract_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for location, member_rows in groupby(rows, key=lambda row: row["location"]):
            with _open_landed(location) as archive:
                yield from (
                    row | extract_member(archive, row["member_no"])
                    for row in member_rows
                )

    batch_id_sql = f"if(n_bytes >= {_LARGE_MEMBER_BYTES}, -member_no, member_no div {_SMALL_MEMBER_BATCH_SIZE})"
    partitioned = (
        members.selectExpr(
            *DOWNLOAD_KEY,
            "location",
            "member_no",
            "member",
            "path",
            f"{batch_id_sql} AS share",
        )
        .repartition(get_task_count(members.sparkSession), *DOWNLOAD_KEY, "share")
        .dropDuplicates([*DOWNLOAD_KEY, "share", "member_no"])
        .sortWithinPartitions("location", "member_no")
    )
    result_schema = "staged string, n_bytes long, sha256 string, detail string"
    return map_files(
        partitioned,
        extract_partition,
        f"{_DOWNLOAD_SCHEMA}, member_no int, member string, path string, {result_schema}",
    )
