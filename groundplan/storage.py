"""File access that works the same on the driver and the executors, for any file system PyArrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, so that Spark and Python tasks resolve it to the same file system."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_location(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Split a qualified location into its file system and path. The path is not URL-decoded."""
    if location.startswith(("/", "file:")):
        return arrow_fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip(
            "/"
        )
    scheme, _, rest = location.partition("://")
    authority, _, path = rest.partition("/")
    file_system, root = _get_filesystem(_ARROW_SCHEMES.get(scheme, scheme), authority)
    return file_system, f"{root.rstrip('/')}/{path}"


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def list_folder(
    folder: str, recursive: bool = False
) -> list[tuple[str, arrow_fs.FileInfo]]:
    """List a folder as (relative path, file info) pairs. Return an empty list if the folder does not exist."""
    file_system, path = resolve_location(folder)
    selector = arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    return [
        (info.path[len(path) :].lstrip("/"), info)
        for info in file_system.get_file_info(selector)
    ]


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = resolve_location(location)
    return file_system.get_file_info(path).type != arrow_fs.FileType.NotFound


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_location(location)
    return file_system.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent folders as needed."""
    file_system, path = resolve_location(location)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def publish_file(staged: str, target: str) -> None:
    """Move a staged file to its final location. Idempotent, so task retries are safe."""
    file_system, target_path = resolve_location(target)
    file_system.create_dir(posixpath.dirname(target_path))
    try:
        file_system.move(resolve_location(staged)[1], target_path)
    except FileNotFoundError:
        if not exists(target):
            raise


def unique_name() -> str:
    """Return a name that is unique across runs and task attempts."""
    return uuid.uuid4().hex


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Create a unique hidden staging folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/_staging-{unique_name()}"
    file_system, path = resolve_location(folder)
    file_system.create_dir(path)
    try:
        yield folder
    finally:
        file_system.delete_dir(path)
