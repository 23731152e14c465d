"""Report download status and archive contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, length

from groundplan.functions.text import file_extension, file_stem
from groundplan.schemas import LAYERS
from groundplan.session import materialize, new_work_folder
from groundplan.sinks.versions import save_table
from groundplan.sources.archives import (
    FIRST_ERROR_STATUS,
    count_entries,
    classify_download_outcome,
    verify_members,
)
from groundplan.sources.tables import read_table


def summarise_download_status(downloads: DataFrame) -> DataFrame:
    """Return the number of download attempts and the latest outcome for each URL and day."""
    attempts = downloads.select(
        "url",
        "day",
        "fetched_at",
        "http_status",
        length("content").cast("long").alias("n_bytes"),
        count_entries("content").alias("n_entries"),
    ).withColumn("status", classify_download_outcome(isnotnull("n_entries")))
    outcome_sql = "struct(fetched_at AS last_fetched_at, status, n_bytes, if(status = 'ok', n_entries, NULL) AS n_members)"
    return (
        attempts.distinct()
        .groupBy("url", "day")
        .agg(count("*").alias("n_attempts"), expr(f"max({outcome_sql}) AS last"))
        .select("url", "day", "n_attempts", "last.*")
    )


def report_downloads(downloads: DataFrame, refetch_dir: str) -> DataFrame:
    """Return :func:`summarise_download_status` and save the URLs whose latest attempt failed for the next ingest."""
    status = materialize(summarise_download_status(downloads))
    save_table(
        status.filter("status != 'ok'").select("url", "day", "status", "n_attempts"),
        refetch_dir,
    )
    return status


def list_archive_members(downloads: DataFrame) -> DataFrame:
    """List the files in each downloaded archive, with flags for ingest relevance, integrity and path traversal."""
    members = verify_members(
        downloads.filter(col("http_status") < FIRST_ERROR_STATUS)
    ).distinct()
    return members.select(
        "url",
        "day",
        "fetched_at",
        "member_no",
        "member",
        file_stem("member").alias("stem"),
        file_extension("member").alias("extension"),
        "n_bytes",
        file_stem("member").isin(*LAYERS).alias("wanted"),
        "intact",
        expr(
            "startswith(member, '/') OR array_contains(split(member, '/'), '..') AS unsafe"
        ),
    )


def run_download_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of ``archive_downloads`` and write the list of downloads to retry."""
    return report_downloads(
        read_table(spark, data_dir, "archive_downloads"),
        new_work_folder(spark, "refetch"),
    )


def run_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive members in ``archive_downloads``."""
    return list_archive_members(read_table(spark, data_dir, "archive_downloads"))
