"""End-to-end pipeline: ingest, prepare and load one day, then build a report from the written records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from groundplan.plans.ingest.unpack import IngestResult, ingest_archives
from groundplan.plans.load.warehouse import Warehouse, load_entities
from groundplan.plans.prepare.snapshots import PrepareResult, prepare_snapshot
from groundplan.plans.reports.land_use import build_district_report
from groundplan.schemas import CURRENT_DAY
from groundplan.session import new_work_folder
from groundplan.sinks.prepared_store import materialize_records
from groundplan.sources.raw_zone import files_from_paths
from groundplan.sources.tables import read_table


@dataclass(frozen=True)
class RefreshResult:
    """The district ``report`` and the result of each stage, including its rejected inputs."""

    report: DataFrame
    ingested: IngestResult
    prepared: PrepareResult
    loads: list[dict]


def refresh_from_archives(
    archives: DataFrame,
    work_dir: str,
    day: str = CURRENT_DAY,
    synced_at: datetime | None = None,
    strict: bool = False,
) -> RefreshResult:
    """Refresh ``raw``, ``prepared`` and ``warehouse`` under ``work_dir`` from one day's archives.

    Every stage is atomic and idempotent, so an interrupted run can be completed by retrying the same call.
    """
    spark = archives.sparkSession
    ingested = ingest_archives(
        archives.filter(col("day") == day), f"{work_dir}/raw", strict=strict
    )
    files = files_from_paths(ingested.files, f"{work_dir}/raw")
    prepared = prepare_snapshot(
        spark, files, f"{work_dir}/prepared", day, strict=strict
    )
    records = materialize_records(prepared.records)
    loads = load_entities(
        records, Warehouse(spark, f"{work_dir}/warehouse"), day, synced_at=synced_at
    )
    return RefreshResult(build_district_report(records), ingested, prepared, loads)


def run_refresh_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new work folder from the current day of ``archive_downloads``, and return the district report."""
    archives = read_table(spark, data_dir, "archive_downloads")
    return refresh_from_archives(archives, new_work_folder(spark, "refresh")).report
