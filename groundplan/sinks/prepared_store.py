"""The prepared zone: Parquet snapshots under ``day=<day>/commit=<version>/district_key=<district>``.

District names are arbitrary strings, so the partition key is a sanitized name and the files store the original.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import StringType, StructField, StructType

from groundplan import storage
from groundplan.functions.text import has_text, to_safe_filename
from groundplan.schemas import PREPARED_RECORDS
from groundplan.session import materialize, get_task_count, tuned
from groundplan.sinks.versions import (
    VERSION_COLUMN,
    CommitLog,
    empty_table,
    next_version,
)

logger = logging.getLogger(__name__)

_DISTRICT_KEY = "district_key"
_ROWS_PER_FILE = 5_000_000
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Spark's default file open cost (4 MB) far exceeds the size of most districts, so each task would get only a few files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def validate_day(day: str) -> str:
    """Return ``day`` if it is a valid snapshot name (eight digits, yyyyMMdd); otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"A day is written as yyyyMMdd, got {day!r}")
    return day


class PreparedStore:
    """Reads and atomically overwrites daily snapshots. Readers see only the latest committed version of each day."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType = PREPARED_RECORDS
    ) -> None:
        self.spark, self.schema = spark, schema
        self.folder = storage.qualify_path(spark, folder)

    def _log(self, day: str) -> CommitLog:
        return CommitLog(f"{self.folder}/day={validate_day(day)}")

    def days(self) -> list[str]:
        """Return the days that have a partition folder, in ascending order."""
        names = (name for name, _ in storage.list_folder(self.folder))
        return sorted(
            name.removeprefix("day=") for name in names if name.startswith("day=")
        )

    def superseded(self) -> list[str]:
        """Return the folders of superseded snapshots, which a retention policy can expire."""
        return [folder for day in self.days() for folder in self._log(day).superseded()]

    def read(
        self, days: Sequence[str] | None = None, district: str | None = None
    ) -> DataFrame:
        """Read the given days (all by default). If ``district`` is set, only its partitions are scanned.

        A day with no commits is read from the Parquet files directly in its folder, for example one file per
        district written by another tool.
        """
        version_paths, unversioned_paths = [], []
        for log in map(self._log, self.days() if days is None else days):
            if committed_versions := log.versions():
                version_paths += filter(
                    storage.exists, [log.location(committed_versions[-1])]
                )
            elif any(
                name.endswith(".parquet") for name, _ in storage.list_folder(log.folder)
            ):
                unversioned_paths.append(f"{log.folder}/*.parquet")
        df = self.read_files(version_paths, district)
        return (
            df.unionByName(self.read_files(unversioned_paths, district))
            if unversioned_paths
            else df
        )

    def read_files(
        self, paths: Sequence[str], district: str | None = None
    ) -> DataFrame:
        """Read the given files or folders of the store, inferring the day from their paths."""
        if not paths:
            return empty_table(self.spark, self.schema)
        schema = StructType([*self.schema, StructField(_DISTRICT_KEY, StringType())])
        # By default, Spark launches one task per district just to list its folder.
        with tuned(
            self.spark, {_LISTING_PARALLELISM_SETTING: str(get_task_count(self.spark))}
        ):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*paths)
            )
        if district is not None:
            partition_filter = isnull(_DISTRICT_KEY) | (
                col(_DISTRICT_KEY) == to_safe_filename(lit(district))
            )
            df = df.filter(partition_filter).filter(col("district") == district)
        return df.select(*self.schema.names)

    def replace_days(self, df: DataFrame, days: Sequence[str]) -> int:
        """Overwrite each of ``days`` with its rows from ``df``, even if there are none. Other days are unchanged.

        Rows with a null or blank district are dropped; their count is logged and returned.
        """
        if not days:
            return 0
        logs = [self._log(day) for day in days]
        version = next_version(logs)
        observation = Observation()
        staged = df.select(
            *self.schema.names, lit(version).alias(VERSION_COLUMN)
        ).filter(col("day").isin(*days))
        # Rebalancing coalesces a small district into one file and splits a large one across tasks.
        staged = staged.hint("rebalance", "day", "district")
        staged = staged.observe(
            observation, count_if(~has_text("district")).alias("n")
        ).filter(has_text("district"))
        writer = staged.withColumn(_DISTRICT_KEY, to_safe_filename("district")).write
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(
            "day", VERSION_COLUMN, _DISTRICT_KEY
        )
        # A few rows can still produce many files, so parallelize even small snapshots across all cores.
        with tuned(
            df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
        ):
            writer.parquet(self.folder, mode="append")
        for log in logs:
            log.commit(version)
        if n_dropped := observation.get["n"]:
            logger.warning(
                "%d rows were dropped because they name no district", n_dropped
            )
        return n_dropped


def materialize_records(records: DataFrame) -> DataFrame:
    """Call :func:`materialize` on a store's records so that each district's files are opened only once.

    Small files are packed into one task up to the session's partition size; large files are split as usual.
    """
    with tuned(records.sparkSession, _SMALL_FILE_SETTINGS):
        return materialize(records)


def list_snapshot_days(*tables: DataFrame) -> list[str]:
    """Return the distinct snapshot days across all tables, in ascending order (at most one per calendar day)."""
    days = tables[0].select("day")
    for table in tables[1:]:
        days = days.union(table.select("day"))
    return sorted(row.day for row in days.distinct().collect())
