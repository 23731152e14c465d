"""The ingest job: fetch archives and extract the building and parcel layer files into the raw zone."""

from __future__ import annotations

import errno
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from groundplan import storage
from groundplan.functions.arrow import map_files
from groundplan.functions.text import sanitize_path, snapshot_folder, file_stem
from groundplan.operators.ordering import keep_max_per_key
from groundplan.plans.failures import report_failures
from groundplan.schemas import LAYERS
from groundplan.session import (
    materialize,
    new_work_folder,
    run_concurrently,
    get_task_count,
)
from groundplan.sinks.versions import VersionedTable
from groundplan.sources.archives import DOWNLOAD_KEY, land_archives, unpack_members
from groundplan.sources.tables import read_table

_LEDGER_SCHEMA = "path string, url string, day string, fetched_at timestamp, member_no int, n_bytes long, sha256 string"
_PRECEDENCE = ["fetched_at", "url", "member_no"]
_FAILURE_KEY = [*DOWNLOAD_KEY, "member_no"]
# Errors caused by a member's name, e.g. a collision with an existing directory. Any other error fails the task.
_PATH_ERRNOS = (
    errno.EEXIST,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
    errno.ENAMETOOLONG,
)


@dataclass(frozen=True)
class IngestResult:
    """All ``files`` now in the raw zone, with their lineage, and this run's ``failures``."""

    files: DataFrame
    failures: DataFrame


def open_raw_ledger(spark: SparkSession, raw_dir: str) -> VersionedTable:
    """Return the ledger table that maps each raw zone file to its source archive member."""
    return VersionedTable(
        spark, f"{raw_dir}/_ledger", StructType.fromDDL(_LEDGER_SCHEMA), keys=["path"]
    )


def _filter_members_by_stem(downloads: DataFrame, stems: Sequence[str]) -> DataFrame:
    members = downloads.filter("status = 'ok'").selectExpr(
        *DOWNLOAD_KEY, "location", "inline(members)"
    )
    path = concat(snapshot_folder(), sanitize_path("member"))
    return members.filter(file_stem("member").isin(*stems)).withColumn("path", path)


def _publish(staged_files: DataFrame, raw_dir: str) -> DataFrame:
    def publish_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                storage.publish_file(row["staged"], f"{raw_dir}/{row['path']}")
            except OSError as error:
                if error.errno not in _PATH_ERRNOS:
                    raise
                row["detail"] = errno.errorcode[error.errno]
            yield row

    return map_files(
        staged_files, publish_files, f"{_LEDGER_SCHEMA}, member string, detail string"
    )


def _build_failure_rows(
    downloads: DataFrame, unpacked: DataFrame, published: DataFrame
) -> DataFrame:
    """Return one row per failed member and one row, with ``member_no`` 0, per failed download."""
    failures = downloads.filter("status != 'ok'").selectExpr(
        *DOWNLOAD_KEY,
        "0 AS member_no",
        "string(NULL) AS member",
        "status AS problem",
        "detail",
    )
    for members, problem in (
        (unpacked, "damaged_member"),
        (published, "unusable_name"),
    ):
        failed_members = members.filter("detail IS NOT NULL")
        failures = failures.union(
            failed_members.select(*_FAILURE_KEY, "member", lit(problem), "detail")
        )
    return failures.distinct()


def ingest_archives(
    archives: DataFrame,
    raw_dir: str,
    stems: Sequence[str] = LAYERS,
    strict: bool = False,
) -> IngestResult:
    """Extract the members matching ``stems`` to ``<raw_dir>/day=<day>/``, preserving their directory structure.

    ``archives`` has ``url`` and ``day`` columns and may include the responses; see :func:`land_archives`. Members are
    deduplicated by path, within and across runs, keeping the latest ``fetched_at`` and breaking ties by the greatest
    URL, then the highest ``member_no``. Files are published atomically, and reruns skip those already published.
    """
    spark = archives.sparkSession
    raw_dir = storage.qualify_path(spark, raw_dir)
    ledger = open_raw_ledger(spark, raw_dir)
    precedence = f"struct({', '.join(_PRECEDENCE)})"
    existing = ledger.read().selectExpr("path", f"{precedence} AS in_place")

    with storage.staging_folder(raw_dir) as staging_dir:
        downloads = materialize(land_archives(archives, staging_dir))
        candidates = _filter_members_by_stem(downloads, stems).join(
            existing, "path", "left"
        )
        unpacked = materialize(
            unpack_members(
                candidates.filter(f"NOT {precedence} <=> in_place"), staging_dir
            )
        )

        latest = keep_max_per_key(
            unpacked.filter("staged IS NOT NULL"), ["path"], _PRECEDENCE
        )
        latest = latest.join(existing, "path", "left").filter(
            f"in_place IS NULL OR {precedence} > in_place"
        )
        published = materialize(
            _publish(
                latest.drop("in_place").repartition(get_task_count(spark), "path"),
                raw_dir,
            )
        )

    failures, failures_dir = (
        _build_failure_rows(downloads, unpacked, published),
        f"{raw_dir}/_failures",
    )
    _, failures = run_concurrently(
        spark,
        lambda: ledger.upsert(published.filter("detail IS NULL")),
        lambda: report_failures(
            failures, failures_dir, "downloads or members failed", strict, _FAILURE_KEY
        ),
    )
    return IngestResult(ledger.read(), failures)


def run_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``archive_downloads`` into a new raw zone and list the files written."""
    raw_dir = f"{new_work_folder(spark, 'ingest')}/raw"
    result = ingest_archives(read_table(spark, data_dir, "archive_downloads"), raw_dir)
    return result.files.select("path", "url", "n_bytes", "sha256")
