"""Expose the raw zone as a DataFrame with one row per file.

``path`` is relative to the zone root. File bytes are either inline in ``content`` or at ``location`` on shared
storage, where tasks read only the byte ranges they need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from groundplan import storage
from groundplan.functions.arrow import map_files
from groundplan.functions.text import file_extension, parent_folder, file_stem
from groundplan.session import materialize_counting, get_task_count


def _list_folders(folders: Iterator[dict], root: str) -> Iterator[dict]:
    for folder in folders:
        for name, info in storage.list_folder(f"{root}/{folder['path']}"):
            yield {"path": f"{folder['path']}/{name}", "is_file": info.is_file}


def list_files(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Recursively list the files in a zone, or in the snapshot for ``day``.

    The driver lists only the top level. The folders of each deeper level are distributed across tasks, which list
    them one at a time. Top-level metadata entries, whose names start with an underscore, are skipped.
    """
    root = storage.qualify_path(spark, folder)
    root_entries = [
        (name, info.is_file)
        for name, info in storage.list_folder(root)
        if not name.startswith("_")
    ]
    root_entries = [
        entry for entry in root_entries if day is None or entry[0] == f"day={day}"
    ]
    levels = [spark.createDataFrame(root_entries, "path string, is_file boolean")]
    n_folders = len(root_entries)
    while n_folders:
        folders = (
            levels[-1]
            .filter("NOT is_file")
            .repartition(min(n_folders, get_task_count(spark)))
        )
        entries = map_files(
            folders, partial(_list_folders, root=root), "path string, is_file boolean"
        )
        entries, n_folders = materialize_counting(entries, "NOT is_file")
        levels.append(entries)
    return files_from_paths(reduce(DataFrame.union, levels).filter("is_file"), root)


def files_from_paths(paths: DataFrame, folder: str) -> DataFrame:
    """Return each relative ``path`` with its qualified ``location`` under ``folder``, repartitioned by path."""
    spark = paths.sparkSession
    location = concat(lit(f"{storage.qualify_path(spark, folder)}/"), "path").alias(
        "location"
    )
    return (
        paths.select("path")
        .repartition(get_task_count(spark), "path")
        .select("path", location)
    )


def raw_files(
    spark: SparkSession, raw: str | DataFrame, day: str | None = None
) -> DataFrame:
    """Return the files of a raw zone, given as a folder or a DataFrame, with their path components as columns."""
    files = raw if isinstance(raw, DataFrame) else list_files(spark, raw, day)
    if day is not None:
        files = files.filter(col("path").startswith(f"day={day}/"))
    return with_path_parts(files)


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add the ``folder``, ``stem`` and ``extension`` of each ``path``."""
    return files.withColumns(
        {
            "folder": parent_folder("path"),
            "stem": file_stem("path"),
            "extension": file_extension("path"),
        }
    )
