"""Clip parcel geometries to web map tiles, so that a map can render the registry without loading whole districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id

from groundplan.functions.arrow import expand_struct
from groundplan.functions.tiles import (
    TILE_EXTENT,
    WEB_MERCATOR_LIMIT,
    tile_strip,
    to_world_tile,
)
from groundplan.operators.layers import split_reprojected, with_coordinate_system
from groundplan.operators.overlay import rebuild_simple_rings
from groundplan.plans.failures import report_failures
from groundplan.schemas import CURRENT_DAY
from groundplan.session import materialize, new_work_folder
from groundplan.sinks.versions import save_table
from groundplan.sources.tables import read_table

_PARCEL_COLUMNS = ["feature_id", "oid", "district"]
_TILE_KEY = ["zoom", "tile_x", "tile_y"]


def _clip_to_tiles(parcels: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Clip to tile columns, then rows, so a long diagonal parcel is not tested against every tile in its bbox."""
    projected = parcels.select(
        *_PARCEL_COLUMNS, expand_struct(to_world_tile("geometry"))
    )
    with_zoom = projected.selectExpr(
        "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
    )
    tile_range_sql = ", ".join(
        f"floor({bound} * pow(2, zoom) / {TILE_EXTENT})" for bound in ("xmin", "xmax")
    )
    strips = with_zoom.selectExpr(
        "*", f"explode(sequence({tile_range_sql})) AS tile_x"
    ).select(
        *_PARCEL_COLUMNS,
        "zoom",
        "tile_x",
        expand_struct(tile_strip("geometry", "zoom", "tile_x", axis=0)),
    )
    tile_range_sql = ", ".join(
        f"floor({bound} / {TILE_EXTENT})" for bound in ("ymin", "ymax")
    )
    tiles = strips.selectExpr(
        "*",
        "is_tangled AS was_tangled",
        f"explode(sequence({tile_range_sql})) AS tile_y",
    ).select(
        *_TILE_KEY,
        *_PARCEL_COLUMNS,
        "was_tangled",
        expand_struct(tile_strip("geometry", lit(0), "tile_y", axis=1)),
    )
    tiles = tiles.filter("area > 0").withColumn(
        "is_tangled", col("is_tangled") | col("was_tangled")
    )
    clipped = materialize(tiles.withColumn("piece", monotonically_increasing_id()))
    non_simple = clipped.filter("is_tangled")
    repaired = rebuild_simple_rings(
        non_simple.selectExpr("piece AS feature_id", "geometry")
    ).toDF("piece", "geometry")
    return clipped.filter("NOT is_tangled").unionByName(
        non_simple.drop("geometry").join(repaired, "piece")
    )


def export_parcel_tiles(
    parcels: DataFrame,
    coordinate_systems: DataFrame,
    folder: str,
    day: str = CURRENT_DAY,
    min_zoom: int = 14,
    max_zoom: int = 16,
) -> DataFrame:
    """Write one day's parcels clipped to XYZ tiles, in tile coordinates from 0 to 4096, increasing east and south.

    The output is sorted by zoom and tile, so reading one tile is cheap. An aborted export leaves the previous one
    intact. Parcels that fail reprojection or exceed the Web Mercator bounds are listed in ``_skipped`` with the reason.
    """
    if not 0 <= min_zoom <= max_zoom <= 30:
        raise ValueError(
            f"Zoom levels must ascend from 0 to at most 30, got {min_zoom} and {max_zoom}"
        )
    snapshot = parcels.filter(col("day") == day).withColumnRenamed(
        "gemarkung", "district"
    )
    with_crs = with_coordinate_system(
        snapshot.select(*_PARCEL_COLUMNS, "srid", "geometry"), coordinate_systems
    )
    reprojected, failed = split_reprojected(with_crs)
    is_in_bounds = greatest(-col("ymin"), "ymax") <= WEB_MERCATOR_LIMIT
    skipped = failed.select(*_PARCEL_COLUMNS, "reason").union(
        reprojected.filter(~is_in_bounds).select(*_PARCEL_COLUMNS, lit("beyond_map"))
    )
    report_failures(skipped, f"{folder}/_skipped", "parcels were left off the map")

    clipped = _clip_to_tiles(
        reprojected.filter(is_in_bounds), min_zoom, max_zoom
    ).selectExpr(
        "zoom",
        "int(pmod(tile_x, shiftleft(1L, zoom))) AS tile_x",
        "int(tile_y) AS tile_y",
        *_PARCEL_COLUMNS,
        "geometry",
        "area AS piece_area",
    )
    return save_table(clipped.orderBy(*_TILE_KEY, "feature_id"), folder)


def run_export_parcel_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export tiles for the current day of ``parcel_features`` to a new folder, and return the saved table."""
    parcels, coordinate_systems = (
        read_table(spark, data_dir, name)
        for name in ("parcel_features", "coordinate_systems")
    )
    return export_parcel_tiles(
        parcels, coordinate_systems, new_work_folder(spark, "tiles")
    )
