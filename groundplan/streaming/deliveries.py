"""Streaming jobs that ingest and monitor incoming deliveries. Each returns its query and target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from groundplan.functions.geometry import is_usable
from groundplan.functions.text import parent_folder, has_text
from groundplan.plans.ingest.unpack import ingest_archives, open_raw_ledger
from groundplan.schemas import LAYERS
from groundplan.session import new_work_folder
from groundplan.sinks.versions import VersionedTable
from groundplan.sources.raw_zone import with_path_parts
from groundplan.sources.tables import stream_table
from groundplan.streaming.runner import (
    await_final_table,
    stream_upsert_aggregate,
    start,
)

_REQUIRED_EXTENSIONS = ("shp", "shx", "dbf", "prj")
_SECONDS_PER_DAY = 86_400


def stream_ingest_archives(
    downloads: DataFrame, raw_dir: str, every: str | None = None
) -> tuple[StreamingQuery, VersionedTable]:
    """Extract incoming archives into the raw zone. Its ledger prevents late downloads from overwriting newer files."""
    query = start(
        downloads,
        raw_dir,
        lambda batch_df, _: ingest_archives(batch_df, raw_dir),
        every,
    )
    return query, open_raw_ledger(downloads.sparkSession, raw_dir)


def stream_dataset_readiness(
    files: DataFrame, folder: str, every: str | None = None
) -> tuple[StreamingQuery, VersionedTable]:
    """Track how many of each dataset's eight required files have arrived, and when the dataset became complete."""
    required_files = with_path_parts(files).filter(
        f"stem IN {LAYERS} AND extension IN {_REQUIRED_EXTENSIONS}"
    )
    first_arrival_exprs = [
        f"min(modified_at) FILTER (WHERE stem = '{stem}' AND extension = '{extension}')"
        for stem in LAYERS
        for extension in _REQUIRED_EXTENSIONS
    ]
    readiness = (
        required_files.groupBy("folder")
        .agg(expr(f"array_compact(array({', '.join(first_arrival_exprs)})) AS landed"))
        .selectExpr(
            "folder",
            "size(landed) AS n_present",
            "array_min(landed) AS first_at",
            f"if(size(landed) = {len(first_arrival_exprs)}, array_max(landed), NULL) AS ready_at",
        )
    )
    return stream_upsert_aggregate(readiness, folder, ["folder"], every)


def stream_delivery_monitor(
    buildings: DataFrame,
    folder: str,
    every: str | None = None,
    late_after_days: int = 30,
) -> tuple[StreamingQuery, VersionedTable]:
    """Count total, late and invalid building rows per dataset and UTC arrival day."""
    deadline = f"(unix_date(to_date(day, 'yyyyMMdd')) + {late_after_days}) * {_SECONDS_PER_DAY}L"
    counts = (
        buildings.withColumn("is_usable", is_usable("geometry"))
        .groupBy(window("received_at", "1 day").start.alias("window_start"), "dataset")
        .agg(
            count("*").alias("n_rows"),
            expr(f"count_if(unix_seconds(received_at) >= {deadline}) AS n_late"),
            count_if(~has_text("oid")).alias("n_no_identifier"),
            expr("count_if(srid IS NULL) AS n_no_system"),
            expr("count_if(NOT is_usable) AS n_bad_geometry"),
        )
    )
    return stream_upsert_aggregate(counts, folder, ["window_start", "dataset"], every)


def run_stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``archive_downloads`` into a new raw zone and return a summary per folder."""
    downloads = stream_table(spark, data_dir, "archive_downloads")
    files = await_final_table(
        *stream_ingest_archives(downloads, f"{new_work_folder(spark, 'ingest')}/raw")
    )
    return files.groupBy(parent_folder("path").alias("folder")).agg(
        count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def run_stream_dataset_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``raw_files`` and return the final readiness table."""
    files = stream_table(spark, data_dir, "raw_files")
    return await_final_table(
        *stream_dataset_readiness(files, new_work_folder(spark, "readiness"))
    )


def run_stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``building_features`` and return the final monitoring table."""
    buildings = stream_table(spark, data_dir, "building_features")
    return await_final_table(
        *stream_delivery_monitor(buildings, new_work_folder(spark, "monitor"))
    )
