"""Export prepared records as GeoParquet, as JSON, or as a paginated listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, count, sort_array

from groundplan import storage
from groundplan.functions.geometry import as_text, geometry_kind
from groundplan.operators.layers import with_extent
from groundplan.operators.ordering import with_position
from groundplan.plans.reports.listing import (
    LISTING_COLUMNS,
    LISTING_ORDER,
    get_distinct_records,
)
from groundplan.session import new_work_folder
from groundplan.sinks.geoparquet import write_district_files
from groundplan.sinks.prepared_store import PreparedStore
from groundplan.sinks.versions import CommitLog, next_version, save_table
from groundplan.sources.tables import read_table


def get_latest_export_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed export in ``folder``, if any. Other tools can read it directly."""
    commit_log = CommitLog(storage.qualify_path(spark, folder))
    return next(map(commit_log.location, reversed(commit_log.versions())), None)


def export_district_geoparquet(prepared: DataFrame, folder: str) -> DataFrame:
    """Write one GeoParquet file per day and district, then read them back and return per-file statistics.

    Each export is a new version, so :func:`get_latest_export_path` never exposes files from earlier or aborted runs.
    """
    commit_log = CommitLog(storage.qualify_path(prepared.sparkSession, folder))
    version = next_version([commit_log])
    write_district_files(prepared, commit_log.location(version))
    commit_log.commit(version)
    return (
        with_extent(
            PreparedStore(prepared.sparkSession, commit_log.location(version)).read()
        )
        .groupBy("day", "district")
        .agg(
            count("*").alias("n_rows"),
            F.sum("building_area").alias("total_building_area"),
            array_join(
                sort_array(collect_set(geometry_kind(col("geometry")))), ","
            ).alias("geometry_types"),
            F.min("xmin").alias("min_lon"),
            F.min("ymin").alias("min_lat"),
            F.max("xmax").alias("max_lon"),
            F.max("ymax").alias("max_lat"),
        )
    )


def export_json(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as UTF-8 JSON Lines with explicit nulls, and return the rows read back."""
    commit_log = CommitLog(storage.qualify_path(df.sparkSession, folder))
    version = next_version([commit_log])
    df.write.json(
        commit_log.location(version), encoding="UTF-8", ignoreNullFields=False
    )
    commit_log.commit(version)
    return df.sparkSession.read.json(
        commit_log.location(version), df.schema, mode="FAILFAST"
    )


def export_records_json(prepared: DataFrame, folder: str) -> DataFrame:
    """Export every prepared row with its geometry as WKT, for consumers that cannot read Parquet."""
    return export_json(prepared.withColumn("geometry", as_text("geometry")), folder)


def export_listing_pages(
    prepared: DataFrame, folder: str, page_size: int = 100
) -> DataFrame:
    """Write the full listing with ``position`` and ``page``. The output is sorted, so reading one page is cheap."""
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    numbered = with_position(get_distinct_records(prepared), LISTING_ORDER)
    pages = numbered.selectExpr(
        "position", f"position div {page_size} AS page", *LISTING_COLUMNS
    )
    return save_table(pages.withColumn("geometry", as_text("geometry")), folder)


def run_export_district_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``prepared_records`` as GeoParquet to a new folder, and return per-file statistics."""
    prepared = read_table(spark, data_dir, "prepared_records")
    return export_district_geoparquet(prepared, new_work_folder(spark, "geoparquet"))


def run_export_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``prepared_records`` as JSON to a new folder, and return the rows read back."""
    return export_records_json(
        read_table(spark, data_dir, "prepared_records"), new_work_folder(spark, "json")
    )


def run_export_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listing of ``prepared_records`` to a new folder, and return each record's position and page."""
    pages = export_listing_pages(
        read_table(spark, data_dir, "prepared_records"),
        new_work_folder(spark, "listing"),
    )
    record_columns = (
        "district",
        "building_identifier",
        "parcel_identifier",
        "building_area",
        "num_floors",
        "type",
    )
    return pages.select("position", "page", *record_columns)
