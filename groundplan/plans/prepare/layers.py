"""Jobs that measure a single decoded layer, reproject it, or conform it to the entity tables' data types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, lit, when

from groundplan.functions.arrow import evaluate_once
from groundplan.functions.geometry import (
    as_multipolygon,
    measures,
    points_of,
    promote_to_multipolygon,
)
from groundplan.functions.text import has_text, parse_date
from groundplan.operators.layers import (
    LON_LAT_BBOX_COLUMNS,
    split_reprojected,
    with_coordinate_system,
)
from groundplan.operators.ordering import keep_max_per_key
from groundplan.plans.failures import report_failures
from groundplan.session import new_work_folder, run_concurrently
from groundplan.sinks.versions import save_table
from groundplan.sources.tables import read_table


def _save_with_quarantine(
    accepted: DataFrame, rejected: DataFrame, folder: str
) -> list[DataFrame]:
    return run_concurrently(
        accepted.sparkSession,
        lambda: save_table(accepted, folder),
        lambda: report_failures(
            rejected, f"{folder}/_quarantine", "features were quarantined"
        ),
    )


def measure_footprints(buildings: DataFrame) -> DataFrame:
    """Compute area, perimeter, centroid, and polygon and hole counts per raw footprint; null for unusable geometries."""
    measured = buildings.select("feature_id", measures("geometry").alias("measured"))
    fields = ("area", "perimeter", "centroid_x", "centroid_y", "n_polygons", "n_holes")
    return measured.select("feature_id", *(f"measured.{name}" for name in fields))


def reproject_layer(
    features: DataFrame, coordinate_systems: DataFrame, folder: str
) -> DataFrame:
    """Reproject the features to longitude/latitude and write them, quarantining those that cannot be reprojected."""
    reprojected, rejected = split_reprojected(
        with_coordinate_system(features, coordinate_systems)
    )
    reprojected = reprojected.select(*features.columns).withColumnRenamed(
        "srid", "source_srid"
    )
    return _save_with_quarantine(reprojected, rejected, folder)[0]


def load_parcel_outlines(
    parcels: DataFrame, coordinate_systems: DataFrame, folder: str
) -> DataFrame:
    """Write a table of each parcel's latest outline from the parcel layer, so that vacant parcels are included.

    Rows without an identifier, a usable geometry or a known coordinate system are counted and quarantined.
    """
    reprojected, rejected = split_reprojected(
        with_coordinate_system(parcels.filter("oid IS NOT NULL"), coordinate_systems)
    )
    null_key_rows = parcels.filter("oid IS NULL").withColumn(
        "reason", lit("no_identifier")
    )
    outlines = reprojected.selectExpr(
        "oid AS identifier",
        "day AS source_day",
        "geometry",
        "flaeche AS area",
        "lagebeztxt AS location_text",
        "flstkennz AS cadastral_identifier",
        "gemarkung AS district",
        "gemeinde AS municipal",
        "feature_id",
    )
    latest = keep_max_per_key(
        outlines, ["identifier"], ["source_day", "feature_id"]
    ).drop("feature_id")
    latest = latest.withColumn("geometry", promote_to_multipolygon(col("geometry")))
    return _save_with_quarantine(latest, null_key_rows.unionByName(rejected), folder)[0]


def conform_building_layer(
    buildings: DataFrame, coordinate_systems: DataFrame, folder: str
) -> DataFrame:
    """Write valid rows to a typed table, quarantine the rest, and return every row with its ``status``.

    An invalid date is set to null and flagged, but the row is not rejected.
    """
    status = (
        when(~has_text("oid"), "no_identifier")
        .when(isnull("conformed"), "bad_geometry")
        .when(isnull("system"), "unknown_system")
        .otherwise("accepted")
    )
    validated = with_coordinate_system(buildings, coordinate_systems)
    validated = validated.select(
        "*", evaluate_once(as_multipolygon("geometry"), "conformed")
    ).withColumn("status", status)

    def conform_schema(df: DataFrame, geometry_sql: str) -> DataFrame:
        return df.withColumn("building_date", parse_date("aktualit")).selectExpr(
            "feature_id",
            "status",
            "oid AS identifier",
            "funktion AS type",
            "anzahlgs AS num_floors",
            "building_date",
            "aktualit IS NOT NULL AND building_date IS NULL AS bad_date",
            f"{geometry_sql} AS geometry",
            "srid",
        )

    accepted, quarantined = _save_with_quarantine(
        conform_schema(validated.filter("status = 'accepted'"), "conformed"),
        validated.filter("status != 'accepted'").select(*buildings.columns, "status"),
        folder,
    )
    return accepted.union(conform_schema(quarantined, "binary(NULL)")).drop("srid")


def run_measure_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute footprint measures for ``building_features``."""
    return measure_footprints(read_table(spark, data_dir, "building_features"))


def run_reproject_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject and write ``parcel_features``, and return one row per vertex of the written layer."""
    parcels, coordinate_systems = (
        read_table(spark, data_dir, name)
        for name in ("parcel_features", "coordinate_systems")
    )
    reprojected = reproject_layer(
        parcels, coordinate_systems, new_work_folder(spark, "reprojected")
    )
    return reprojected.select(
        "feature_id", inline(points_of("geometry"))
    ).withColumnsRenamed({"x": "lon", "y": "lat"})


def run_load_parcel_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outline table for ``parcel_features`` and return it with polygon counts and bounding boxes."""
    parcels, coordinate_systems = (
        read_table(spark, data_dir, name)
        for name in ("parcel_features", "coordinate_systems")
    )
    outlines = load_parcel_outlines(
        parcels, coordinate_systems, new_work_folder(spark, "outlines")
    )
    measured = outlines.select("*", measures("geometry").alias("measured"))
    bbox_exprs = (
        f"measured.{field} AS {alias}" for field, alias in LON_LAT_BBOX_COLUMNS.items()
    )
    return measured.selectExpr(*outlines.columns, "measured.n_polygons", *bbox_exprs)


def run_conform_building_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and write ``building_features``."""
    buildings, coordinate_systems = (
        read_table(spark, data_dir, name)
        for name in ("building_features", "coordinate_systems")
    )
    return conform_building_layer(
        buildings, coordinate_systems, new_work_folder(spark, "conformed")
    )
