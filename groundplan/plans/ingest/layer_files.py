"""Discover, validate and read the shapefile layers of a raw zone, which may be a folder or a table of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, when

from groundplan.functions.arrow import expand_struct
from groundplan.functions.geometry import measures
from groundplan.functions.systems import resolve_datum_shift, system_name
from groundplan.operators.layers import LON_LAT_BBOX_COLUMNS, with_lon_lat
from groundplan.plans.failures import report_failures
from groundplan.schemas import BUILDING_LAYER, LAYERS, PARCEL_LAYER
from groundplan.session import materialize, new_work_folder
from groundplan.sources.raw_zone import raw_files
from groundplan.sources.shapefiles import (
    IS_READABLE,
    validate_layers,
    read_records,
    required_fields_sql,
)
from groundplan.sources.tables import read_table


def discover_datasets(spark: SparkSession, raw_zone: str | DataFrame) -> DataFrame:
    """Recursively list the folders with a ``.shp`` file, flagging those with both a building and a parcel layer."""
    return (
        raw_files(spark, raw_zone)
        .filter("extension = 'shp'")
        .groupBy("folder")
        .agg(
            count("*").alias("n_shapefiles"),
            F.expr(
                f"max(path) FILTER (WHERE stem = '{BUILDING_LAYER}') AS building_path"
            ),
            F.expr(f"max(path) FILTER (WHERE stem = '{PARCEL_LAYER}') AS parcel_path"),
        )
        .selectExpr(
            "*", "building_path IS NOT NULL AND parcel_path IS NOT NULL AS paired"
        )
    )


def scan_shapefiles(
    spark: SparkSession, raw_zone: str | DataFrame, stem: str, report_dir: str
) -> DataFrame:
    """Read all layers with the given file stem into a typed table. Unreadable layers are listed in ``report_dir``."""
    files = raw_files(spark, raw_zone)
    layers = materialize(validate_layers(files, [stem]))
    unreadable = layers.filter(f"NOT {IS_READABLE}").select("folder", "stem", "status")
    report_failures(unreadable, report_dir, "layers cannot be read")
    return read_records(files, layers.filter(IS_READABLE), [stem]).drop("stem")


def audit_layer_files(spark: SparkSession, raw_zone: str | DataFrame) -> DataFrame:
    """Return each layer's status and, if it is readable, its total, deleted and null-geometry record counts."""
    files = raw_files(spark, raw_zone)
    layers = materialize(validate_layers(files))
    active_counts = (
        read_records(files, layers.filter(IS_READABLE), stems=[])
        .groupBy("folder", "stem")
        .agg(
            count("*").alias("n_live"),
            F.expr("count_if(geometry IS NULL) AS n_shapeless"),
        )
    )
    count_exprs = {
        "n_records": "n_records",
        "n_deleted": "n_records - coalesce(n_live, 0)",
        "n_null_shapes": "coalesce(n_shapeless, 0)",
    }
    return layers.join(active_counts, ["folder", "stem"], "left").selectExpr(
        "folder",
        "stem",
        "status",
        *(
            f"if({IS_READABLE}, {expr}, NULL) AS {name}"
            for name, expr in count_exprs.items()
        ),
    )


def layer_schema_drift(spark: SparkSession, raw_zone: str | DataFrame) -> DataFrame:
    """Return each distinct field definition per stem, with the count and share of readable layers that use it."""
    layers = validate_layers(raw_files(spark, raw_zone)).filter(IS_READABLE)
    fields_sql = "array_distinct(transform(fields, f -> struct(f.field, f.field_type, f.width, f.decimals)))"
    schema_counts = materialize(
        layers.groupBy("stem", F.expr(f"{fields_sql} AS declared")).count()
    )
    # Safe to broadcast: one row for each of the two stems.
    totals = broadcast(
        schema_counts.groupBy("stem").agg(F.sum("count").alias("n_readable"))
    )
    group_keys = ["stem", "field", "field_type", "width", "decimals"]
    return (
        schema_counts.selectExpr("stem", "count", "inline(declared)")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("n_layers"))
        .join(totals, "stem")
        .selectExpr(
            *group_keys,
            "n_layers",
            "n_layers / n_readable AS share",
            f"array_contains({required_fields_sql()}, field) AS standard",
        )
    )


def reproject_any_system(spark: SparkSession, raw_zone: str | DataFrame) -> DataFrame:
    """Reproject every readable layer to WGS 84 from the projection and datum declared in its ``.prj`` file.

    Returns one row per record. Its ``status`` is either ``converted`` or the reason it has no geometry: no_system,
    unsupported_system, unknown_datum, no_shape or bad_shape.
    """
    files = raw_files(spark, raw_zone)
    crs_error_sql = """CASE WHEN prj IS NULL THEN 'no_system' WHEN system IS NULL THEN 'unsupported_system'
        WHEN shift IS NULL THEN 'unknown_datum' END"""
    layers = (
        validate_layers(files)
        .filter(IS_READABLE)
        .withColumn("shift", resolve_datum_shift())
    )
    layers = layers.withColumns(
        {
            "system_name": system_name(),
            "method": col("system.method"),
            "datum_shifted": F.expr("shift != ''"),
            "obstacle": F.expr(crs_error_sql),
            "system": when(
                isnotnull("shift"), col("system").withField("to_wgs84", col("shift"))
            ),
        }
    )
    crs_columns = ["system_name", "method", "datum_shifted"]
    records = read_records(
        files, materialize(layers), LAYERS, [*crs_columns, "obstacle", "system"]
    )
    reprojected = with_lon_lat(
        records.selectExpr("*", "geometry IS NULL AS is_shapeless")
    )
    status_sql = "CASE WHEN is_shapeless THEN 'no_shape' WHEN geometry IS NULL THEN 'bad_shape' ELSE 'converted' END"
    return reprojected.withColumnsRenamed(LON_LAT_BBOX_COLUMNS).selectExpr(
        "folder",
        "stem",
        "record_no",
        "oid",
        *crs_columns,
        f"coalesce(obstacle, {status_sql}) AS status",
        "geometry",
        *LON_LAT_BBOX_COLUMNS.values(),
    )


def _scan_with_geometry_summary(
    spark: SparkSession, data_dir: str, stem: str, area_columns: list[str]
) -> DataFrame:
    raw_zone = read_table(spark, data_dir, "raw_files")
    records = scan_shapefiles(
        spark, raw_zone, stem, new_work_folder(spark, "unreadable")
    )
    attributes = [column for column in records.columns if column != "geometry"]
    return records.select("*", expand_struct(measures("geometry"))).selectExpr(
        *attributes,
        "geometry",
        "n_polygons",
        "n_holes",
        "n_points",
        *area_columns,
        "xmin AS min_x",
        "ymin AS min_y",
    )


def run_scan_building_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the building layers of ``raw_files``, with a summary of each footprint."""
    return _scan_with_geometry_summary(spark, data_dir, BUILDING_LAYER, ["area"])


def run_scan_parcel_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parcel layers of ``raw_files``, with a summary of each geometry."""
    return _scan_with_geometry_summary(
        spark, data_dir, PARCEL_LAYER, ["area", "largest_area"]
    )


def run_discover_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the datasets in ``raw_files``."""
    return discover_datasets(spark, read_table(spark, data_dir, "raw_files"))


def run_audit_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the layers of ``raw_files``."""
    return audit_layer_files(spark, read_table(spark, data_dir, "raw_files"))


def run_layer_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the layers of ``raw_files``."""
    return layer_schema_drift(spark, read_table(spark, data_dir, "raw_files"))


def run_reproject_any_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the layers of ``raw_files`` to WGS 84."""
    return reproject_any_system(spark, read_table(spark, data_dir, "raw_files"))
